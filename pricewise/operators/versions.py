"""Choosing one version per key of a feed that can repeat or correct rows.

Each key is grouped once.  ``min_by`` / ``max_by`` per column keep fixed-width aggregation
buffers, so Spark plans a hash aggregate with a map-side partial step instead of a sort;
the shuffle is hash-partitioned on the full key, so a day that holds a large share of all
rows still spreads over every reducer through ``house_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_version(df: DataFrame, keys: Sequence[str], order_col: str, pick, *more: Column) -> DataFrame:
    values = [c for c in df.columns if c not in keys and c != order_col]
    aggs = [pick(F.col(c), F.col(order_col)).alias(c) for c in values]
    aggs.append((F.min if pick is F.min_by else F.max)(order_col).alias(order_col))
    found = df.groupBy(*keys).agg(*aggs, *more)
    return found.select(*df.columns, *found.columns[len(df.columns) :])


def first_version(df: DataFrame, keys: Sequence[str], order_col: str = "created_at") -> DataFrame:
    """One row per key: the version with the smallest ``order_col``.

    Rows that are equal in key and ``order_col`` must be copies of each other (the feed
    promises this), so which copy wins does not matter.
    """
    return _pick_version(df, keys, order_col, F.min_by)


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str = "created_at", first_at: str | None = None) -> DataFrame:
    """One row per key: the version with the greatest ``order_col``.

    With ``first_at``, a column of that name holds the smallest ``order_col`` of the key.
    """
    return _pick_version(df, keys, order_col, F.max_by, *([F.min(order_col).alias(first_at)] if first_at else []))


def key_conflicts(df: DataFrame, keys: Sequence[str], compare: Sequence[str], order_col: str = "created_at") -> DataFrame:
    """Keys that arrived in more than one distinct version, with the columns that differ.

    Rows equal in key and ``order_col`` are copies, so the versions of a key are its distinct
    ``order_col`` values.  A column differs when its versions hold two different values or a
    mix of NULL and values; NaN equals NaN.  The distinct count makes Spark shuffle twice, first
    by key and ``order_col``, then by key.  Each shuffle carries rows already combined per task, so
    a key with very many copies stays small, which one shuffle of all rows by key would not give.
    Callers that do not use ``n_versions`` are spared the first of them.
    """
    def differs(c: str) -> Column:
        col = F.col(c)
        mixed_null = (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
        return (~F.min(col).eqNullSafe(F.max(col))) | mixed_null

    grouped = df.groupBy(*keys).agg(
        F.count_distinct(order_col).alias("n_versions"),
        F.min(order_col).alias("first_created_at"),
        F.max(order_col).alias("last_created_at"),
        *[differs(c).alias(f"__d_{c}") for c in compare],
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in sorted(compare)]),
        lambda x: x.isNotNull(),
    )
    return grouped.where(F.col("first_created_at") < F.col("last_created_at")).select(
        *keys,
        F.col("n_versions").cast("bigint").alias("n_versions"),
        "first_created_at",
        "last_created_at",
        changed.alias("changed_columns"),
    )
