"""Numbering and sampling without a global sort in one task.

- ``assign_dense_ids`` numbers rows 0..N-1 in a given order: range partitioning sorts the
  rows across tasks, each task numbers its own rows, and per-task offsets (one row per task)
  turn local positions into global ones.
- ``daily_sample`` draws, per day, ``min(n, N)`` distinct positions with a generator seeded by
  ``seed + yyyymmdd``; only the drawn positions (days x n rows) are produced and joined to the
  numbered rows, so no day x row pairs are ever formed.
- ``stratified_split`` picks each class's test rows by the smallest seeded hashes.  Hash
  buckets give per-class cumulative counts, so only the one boundary bucket of each class is
  ranked row by row; a class holding a third of all rows never lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.session import cut_lineage


def assign_dense_ids(df: DataFrame, order_cols: Sequence[str], id_col: str = "entity_id") -> DataFrame:
    """Add ``id_col`` = 0-based position of each row in ``order_cols`` order.

    The numbering is the global rank, so it does not depend on how the input is partitioned.
    ``order_cols`` should identify rows uniquely; the positioned rows are checkpointed so the
    counts and the numbering read the same materialised order.
    """
    order = [F.col(c) for c in order_cols]
    positioned = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    per_task = positioned.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    offsets = per_task.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    # One row per task: small by construction, so it is broadcast.
    return (
        positioned.join(F.broadcast(offsets), "__pid")
        .withColumn(id_col, (F.col("__offset") + F.col("__pos") - F.col("__first")).cast("bigint"))
        .drop("__pid", "__pos", "__n", "__first", "__offset")
    )


def daily_sample(
    spark: SparkSession,
    numbered: DataFrame,
    days: DataFrame,
    n: int,
    seed: int,
    id_col: str = "entity_id",
    day_col: str = "run_date",
) -> DataFrame:
    """Rows of ``numbered`` (with dense ids 0..N-1) drawn for each day of ``days``.

    Each day's draw depends only on the seed, the day and N.  The drawn positions are computed
    per day inside tasks and then equi-joined to the numbered rows.
    """
    population = numbered.count()
    k = min(n, population)

    # Self-contained (numpy and pandas only) so executors need nothing else installed.
    def draw(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            days = list(pdf[day_col])
            for d in days:  # one frame per day, so memory does not grow with the days
                rng = np.random.default_rng(seed + int(d.strftime("%Y%m%d")))
                drawn = np.sort(rng.choice(population, size=k, replace=False)) if k > 0 else np.empty(0)
                yield pd.DataFrame({day_col: [d] * len(drawn), id_col: drawn.astype("int64")})

    schema = T.StructType([T.StructField(day_col, T.DateType()), T.StructField(id_col, T.LongType())])
    picks = days.select(day_col).distinct().mapInPandas(draw, schema)
    return numbered.join(picks, id_col)


def holdout_quotas(class_counts: dict, test_share: float) -> dict:
    """Per-class test sizes summing to ceil(test_share * n), by largest remainder."""
    total = sum(class_counts.values())
    if total == 0:
        return {c: 0 for c in class_counts}
    test_size = math.ceil(test_share * total - 1e-12)
    exact = {c: test_size * k / total for c, k in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = test_size - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), str(c)))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label_col: str,
    id_col: str,
    test_share: float = 0.2,
    seed: int = 42,
    buckets_bits: int = 16,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') so each class keeps its share in the test part.

    The test part has exactly ceil(test_share * n) rows.  Rows are ordered by a seeded hash
    of their id, so the split is repeatable and independent of partitioning.
    """
    counts = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(counts, test_share)
    quota_rows = [(k, int(q)) for k, q in quotas.items()]
    label_type = df.schema[label_col].dataType
    spark = df.sparkSession
    quota_df = spark.createDataFrame(quota_rows, T.StructType([T.StructField(label_col, label_type), T.StructField("__quota", T.LongType())]))

    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(id_col))).withColumn(
        "__bucket", F.shiftright(F.col("__h"), 64 - buckets_bits)
    )
    # Per-class bucket counts: at most classes x 2^bits rows.
    per_bucket = hashed.groupBy(label_col, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(label_col).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        per_bucket.withColumn("__cum", F.sum("__n").over(w))
        .join(F.broadcast(quota_df), label_col)
        .withColumn("__before", F.col("__cum") - F.col("__n"))
    )
    # The boundary bucket of each class is the one where the running count first reaches the quota.
    boundary = cum.where((F.col("__before") < F.col("__quota")) & (F.col("__cum") >= F.col("__quota"))).select(
        label_col, F.col("__bucket").alias("__edge"), (F.col("__quota") - F.col("__before")).alias("__take")
    )
    labelled = hashed.join(F.broadcast(boundary), label_col, "left")
    inside = labelled.where(F.col("__bucket") == F.col("__edge"))
    rank = F.row_number().over(Window.partitionBy(label_col, "__bucket").orderBy("__h", id_col))
    edge_rows = inside.withColumn(
        "split", F.when(rank <= F.col("__take"), F.lit("test")).otherwise(F.lit("train"))
    )
    others = labelled.where(F.col("__edge").isNull() | (F.col("__bucket") != F.col("__edge"))).withColumn(
        "split",
        F.when(F.col("__edge").isNotNull() & (F.col("__bucket") < F.col("__edge")), F.lit("test")).otherwise(F.lit("train")),
    )
    cols = [*df.columns, "split"]
    return others.select(*cols).unionByName(edge_rows.select(*cols))
