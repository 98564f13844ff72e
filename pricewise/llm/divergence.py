"""Audit of how the vocabularies of a language's sources differ.

Per language, terms found in few documents are left out; every source then gives each remaining term
a smoothed share.  Two sources are compared by the squared differences of these shares.  That sum runs
over all terms, but most sources lack most terms, so it is taken over segment trees: the terms of a
language are dealt into shards, each source's counts in a shard form a binary tree, and subtrees with
the same counts are one shared node.  Two trees are walked together level by level; a pair of nodes
that comes up many times is followed and priced once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.batches import prepare_session

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SHARD_TERMS = 4096
MOST_ENTRIES = 200_000
SHARE = 1_000_000_000
_FACTORS = (32_000, 31_250)  # their product is SHARE
# A-Z in lower case, the other letters and all bytes of non-ASCII characters as they are, the rest blank.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per (lang, source), added up over many documents; a null term
    counts the documents themselves."""
    counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> pa.RecordBatch:
        rows = [(*group, term, uses[term], n) for group, (uses, documents) in counts.items() for term, n in documents.items()]
        columns = zip(*rows) if rows else [()] * 5
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        arrays[2] = arrays[2].cast(pa.string())
        counts.clear()
        return pa.record_batch(arrays, ["lang", "source", "term", "uses", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text"))):
            terms = text.translate(_TERM_BYTES).split()
            uses, documents = counts[lang, source]
            uses.update(terms)
            documents.update({None, *terms})
        if sum(len(documents) for _, documents in counts.values()) > MOST_ENTRIES:
            yield flush()
    yield flush()


def _scaled(count: Column, total: Column) -> Column:
    """1 + floor(SHARE * count / total) in whole numbers; in two steps, so that products stay below 2^63."""
    first = count * F.lit(_FACTORS[0])
    return F.lit(1) + F.call_function("div", first, total) * _FACTORS[1] + F.call_function("div", F.pmod(first, total) * _FACTORS[1], total)


def scaled_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same as ``_scaled`` for arrays."""
    first = counts * _FACTORS[0]
    return 1 + first // totals * _FACTORS[1] + first % totals * _FACTORS[1] // totals


def count_trees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Segment trees over the rows of ``counts``: the node of each row's root, the count of each leaf
    node, and the (left, right) nodes below each inner node, level by level from the leaves.

    Equal subtrees are one node, within a row and between rows.  Rows are filled up to a power of
    two with leaves of count -1.
    """
    width = 1 << max(counts.shape[1] - 1, 0).bit_length()
    padded = np.full((len(counts), width), -1, np.int64)
    padded[:, : counts.shape[1]] = counts
    leaves, nodes = np.unique(padded, return_inverse=True)
    nodes, levels = nodes.reshape(padded.shape), []
    while nodes.shape[1] > 1:
        known = int(nodes.max()) + 1
        kinds, above = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
        levels.append((kinds // known, kinds % known))
        nodes = above.reshape(len(counts), -1)
    return nodes[:, 0], leaves, levels


def tree_differences(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Sum over all columns of floor((p - q)^2 / q) for each row (p) against each row (q)."""
    roots, leaves, levels = count_trees(counts)
    differences = np.zeros((len(roots), len(roots)), np.int64)
    for row, root in enumerate(roots):
        other, mine, theirs = np.arange(len(roots)), np.full(len(roots), root), roots
        times = np.ones(len(roots), np.int64)
        for left, right in reversed(levels):
            other, times = np.tile(other, 2), np.tile(times, 2)
            mine, theirs = np.concatenate([left[mine], right[mine]]), np.concatenate([left[theirs], right[theirs]])
            known = int(max(mine.max(), theirs.max())) + 1
            pairs, first, place = np.unique((other * known + mine) * known + theirs, return_index=True, return_inverse=True)
            other, mine, theirs = other[first], mine[first], theirs[first]
            times = np.bincount(place.ravel(), times, len(pairs)).astype(np.int64)  # at most the columns of a shard: exact
        p, q = (scaled_shares(leaves[x] + 1, totals[k]) for x, k in ((mine, row), (theirs, other)))
        price = np.where(leaves[mine] < 0, 0, times * ((p - q) ** 2 // q))
        differences[row] = np.add.reduceat(price, np.flatnonzero(np.diff(other, prepend=-1)))
    return differences


def _compare_shard(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """(lang, source, item, value) for all pairs of a language's sources over one shard of its terms."""
    names = groups["source"].to_pylist()
    row_of = {name: k for k, name in enumerate(names)}
    uses = terms["uses"].combine_chunks() if len(terms) else pa.array([], pa.list_(pa.struct([("source", pa.string()), ("uses", pa.int64())])))
    if isinstance(uses, pa.ChunkedArray):
        uses = uses.chunk(0)
    flat = uses.flatten()
    counts = np.zeros((len(names), len(terms)), np.int64)
    sources = flat.field("source").dictionary_encode()
    rows = np.array([row_of[name] for name in sources.dictionary.to_pylist()], np.int64)
    columns = np.repeat(np.arange(len(terms)), np.diff(uses.offsets.to_numpy()) if len(terms) else 0)
    if len(terms):
        order = np.lexsort((terms["term"].to_numpy(), -terms["all_uses"].to_numpy()))  # rare terms side by side
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts[rows[sources.indices.to_numpy()], place[columns]] = flat.field("uses").to_numpy()
    values = tree_differences(counts, groups["total"].to_numpy()) if len(terms) else np.zeros((len(names),) * 2, np.int64)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array(groups["lang"].to_pylist()[:1] * len(one), pa.string())
    named = np.array(names, object)
    return pa.table({"lang": lang, "source": pa.array(named[one], pa.string()), "item": pa.array(named[other], pa.string()), "value": values[one, other]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the rest of its language.

    Part ``pair`` has every other source of the language, the most different first; part ``term`` the
    ``top_terms`` terms that the source uses more than its language as a whole.  Terms are runs of
    letters and non-ASCII characters, A-Z in lower case; those in fewer than ``least_documents``
    documents of a language are left out.  Null texts, languages and sources count as empty; each row
    is a document; sources without terms are compared too.  Exact whole numbers for up to 10^14 words
    a language.  A task holds ``SHARD_TERMS`` terms of all sources of a language.
    """
    prepare_session(docs.sparkSession)
    known = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source"))
    read = docs.select(*known, F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))
    found = read.mapInArrow(_count_terms, "lang string, source string, term string, uses bigint, documents bigint")
    found = found.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")).checkpoint()

    terms = found.where("term is not null").groupBy("lang", "term")
    terms = terms.agg(
        F.sum("uses").alias("all_uses"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "uses")).alias("uses")
    )
    terms = terms.where(F.col("documents") >= least_documents).drop("documents").checkpoint()
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_uses").alias("lang_words"))
    each = terms.select("lang", "term", "all_uses", F.inline("uses"))
    words = each.groupBy("lang", "source").agg(F.sum("uses").alias("words"))
    groups = found.where("term is null").select("lang", "source").join(words, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0).withColumn("total", F.col("words") + F.col("terms")).checkpoint()

    shards = F.greatest(F.ceil(F.col("terms") / SHARD_TERMS), F.lit(1))
    shard = F.pmod(F.xxhash64("term"), shards).alias("shard")
    dealt = terms.join(sizes.select("lang", "terms"), "lang").select("lang", shard, "term", "all_uses", "uses").groupBy("lang", "shard")
    present = groups.select(F.col("lang").alias("lang"), "source", "total", F.explode(F.sequence(F.lit(0).cast("bigint"), shards - 1)).alias("shard"))
    pairs = dealt.cogroup(present.groupBy("lang", "shard")).applyInArrow(_compare_shard, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    share = _scaled(F.col("uses") + 1, F.col("total"))
    usual = _scaled(F.col("all_uses") + 1, F.col("lang_words") + F.col("terms"))
    used = each.join(groups, ["lang", "source"]).withColumns({"p": share, "q": usual}).where("p > q")
    used = used.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ("lang", "source", "part", "item", "value", F.row_number().over(best).alias("rank"))
    top = used.withColumn("part", F.lit("term")).select(*columns).where(F.col("rank") <= top_terms)
    return pairs.select(*columns).unionByName(top)
