"""Mixing sources to target weights by whole documents.

Each source gets a target share of words.  Whole passes over a source come first; the rest of
its budget is a subset-sum problem, which needs only the number of documents of each exact
length: proportional counts fill most of it, a bounded-knapsack table fits what remains.  The
documents behind each count are then drawn by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.batches import prepare_session

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
TABLE_WORDS = 1 << 16
# Up to this many (source, length) pairs, about 20 MB, the plan goes to all tasks and no text is shuffled.
BROADCAST_PAIRS = 200_000
RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(lengths: DataFrame) -> DataFrame:
    """Target words of each source, from (source, size, documents).

    ``WEIGHTS`` go round the sources in code point order, null last, and share ``TOTAL_SHARE`` of
    all words.  No target exceeds ``MOST_PASSES`` times its source; what that cuts off goes to the
    others by weight.  The level at which they settle is the largest one reached by giving the
    sources that fill up first their full size.
    """
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(place, F.lit(len(WEIGHTS))) + 1)
    full = MOST_PASSES * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy(full / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum(TOTAL_SHARE * F.col("source_size")).over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = sizes.withColumn("weight", weight).withColumn("level", level)
    target = F.least(full.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def fit_counts(sizes: np.ndarray, available: np.ndarray, budget: int, table_words: int = TABLE_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget``
    from below.  No more than ``available`` of any length."""
    total = int((sizes * available).sum())
    if total <= budget:
        return available.copy()
    taken = np.array([int(n) * budget // total for n in available.tolist()], np.int64)
    left = budget - int((sizes * taken).sum())
    for k in np.argsort(-sizes, kind="stable"):  # leave about one table of words for the exact fit
        if left <= table_words:
            break
        if sizes[k]:
            more = min(int(available[k] - taken[k]), -(-(left - table_words) // int(sizes[k])), left // int(sizes[k]))
            taken[k] += more
            left -= more * int(sizes[k])
    width = min(left, table_words)
    first = np.full(width + 1, -1, np.int64)  # the item that first reaches each sum
    first[0], items = 0, [(0, 0)]
    for k in np.flatnonzero((sizes > 0) & (sizes <= width) & (available > taken)):
        copies, most = 1, min(int(available[k] - taken[k]), width // int(sizes[k]))
        while most and first[width] < 0:
            copies = min(copies, most)
            step = copies * int(sizes[k])
            reached = np.flatnonzero((first[: width + 1 - step] >= 0) & (first[step:] < 0)) + step
            first[reached] = len(items)
            items.append((k, copies))
            most, copies = most - copies, 2 * copies
    at = int(np.flatnonzero(first >= 0)[-1])
    while at:
        k, copies = items[first[at]]
        taken[k] += copies
        at -= copies * int(sizes[k])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(target // total) if total else 0
    sizes, documents = rows["size"].to_numpy(np.int64), rows["documents"].to_numpy(np.int64)
    extra = fit_counts(sizes, documents, round(target - passes * total)) if passes < MOST_PASSES else 0 * documents
    return rows[["source", "size", "documents", "source_size", "target"]].assign(passes=passes, extra=extra)


def _planned(docs: DataFrame, seed: int) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with ``RESULT_COLUMNS`` beside it, so that no
    column of ``docs`` can clash with them."""
    prepare_session(docs.sparkSession)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1).alias("order")
    sized = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"), order)
    drawn = sized.select("source", "size", "order").checkpoint()
    lengths = drawn.groupBy("source", "size").agg(F.count("*").alias("documents"))
    plan = (
        lengths.join(source_targets(lengths).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .groupBy("source")
        .applyInPandas(
            _fit_source,
            "source string, size bigint, documents bigint, source_size bigint, target double, passes int, extra bigint",
        )
        .checkpoint()
    )
    limits = _last_drawn(drawn, plan.where("extra between 1 and documents - 1"))
    plan = plan.join(limits, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")), "left")
    plan = plan.select(
        F.col("source").alias("of"),
        F.col("size").alias("of_size"),
        "source_size",
        "target",
        "passes",
        F.when(F.expr("extra = documents"), F.lit((1 << 63) - 1)).otherwise(F.coalesce("last", F.lit(-1))).alias("last"),
    ).checkpoint()
    if plan.count() <= BROADCAST_PAIRS:
        plan = F.broadcast(plan)
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")))
        .withColumn("copies", F.col("passes") + (F.col("order") <= F.col("last")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc", *RESULT_COLUMNS)
    )


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` is how often the mix takes the document (0 to 2) and ``taken`` its words, repeats
    counted.  A null source is a source of its own, after all others; null texts have size 0.
    Rows that repeat a doc_id are taken together.  Columns of these five names are replaced; all
    others stay.  Reruns agree; another ``seed`` draws other documents.
    """
    return _planned(docs.drop(*RESULT_COLUMNS), seed).select("doc.*", *RESULT_COLUMNS)


def _last_drawn(drawn: DataFrame, partial: DataFrame) -> DataFrame:
    """Hash of the last document drawn from each length that is drawn in part.

    Counts of hash ranges first find the range that holds it; only that range, a small part of
    even the largest group, is ranked.
    """
    key = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
    wanted = partial.select(F.col("source").alias("of"), F.col("size").alias("of_size"), "extra")
    parts = drawn.join(wanted, key).withColumn("part", F.shiftright("order", 51))
    by_length = Window.partitionBy("of", "of_size")
    before = by_length.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy("of", "of_size", "extra", "part").agg(F.count("*").alias("n"))
    last_part = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(
        "before < extra and extra <= before + n"
    )
    last_part = last_part.select("of", "of_size", F.col("part").alias("at_part"), (F.col("extra") - F.col("before")).alias("rank"))
    return (
        drawn.join(last_part, key & (F.shiftright("order", 51) == F.col("at_part")))
        .withColumn("place", F.row_number().over(Window.partitionBy("of", "of_size").orderBy("order")))
        .where("place = rank")
        .select("of", "of_size", F.col("order").alias("last"))
    )


def repeat_by_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all columns of ``docs``
    as they are."""
    taken = _planned(docs, seed).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
