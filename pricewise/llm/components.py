"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (u, v).

    Alternates two contractions until the edges no longer change: every node links its larger
    neighbours, then its smaller neighbours, to the smallest one it knows.  Each round is a few
    equi-joins and shrinks even long chains quickly; components are never gathered.  Rounds are
    checkpointed in the shared folder, so a lost executor costs one round at most.

    Returns (node, root), one row per node; nodes without edges to others are left out.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("u", "v").where("u <> v")
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = _summary(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(smallest, "u")
        edges = (
            joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _summary(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free checksum: equal summaries mean that a round changed nothing."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]
