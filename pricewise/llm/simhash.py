"""SimHash near-duplicates: exact search for fingerprints within a few bits of each other.

Texts become 64-bit fingerprints.  Equal fingerprints collapse first, so a large group of copies
costs one entry.  The distinct fingerprints form tiles that share the population counts of
their segments.  Two fingerprints whose counts differ by more than the radius cannot be that
close, so only tiles with near counts are compared, exactly, by exclusive-or and bit counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.batches import flat_utf8, prepare_session
from pricewise.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_ROWS = 2048
_LOWER = bytes(range(256)).lower()


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits over the hashes of all word shingles of a text, as an unsigned number."""
    found = text.translate(_LOWER).split()
    if not found:
        return 0
    if len(found) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(found), SEED)
    shingles = zip(*(itertools.islice(found, k, None) for k in range(shingle_words)))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED))
    total, left = np.zeros(64, np.int64), len(found) - shingle_words + 1
    for size in [1 << 14] * (left >> 14) + [left & ((1 << 14) - 1)]:
        part = np.fromiter(itertools.islice(hashes, size), np.uint64, size)
        total += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * total > left, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a BIGINT with the same 64 bits; null counts as empty."""

    @F.arrow_udf("bigint")
    def compute(column: pa.Array) -> pa.Array:
        data, offsets = flat_utf8(column)
        data, spans = data.data, itertools.pairwise(offsets.tolist())
        found = [fingerprint(bytes(data[a:b]), shingle_words) for a, b in spans]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return compute(text)


def spanning_links(values: np.ndarray, others: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all values of two tiles joined by near pairs, one fewer than values.

    Every pair is compared; emitting a spanning forest instead of all near pairs keeps the
    output linear even where thousands of fingerprints are close to each other.
    """
    near = []
    for k in range(0, len(values), 256):
        rows, columns = np.nonzero(np.bitwise_count(values[k : k + 256, None] ^ others[None, :]) <= radius)
        apart = values[k : k + 256][rows] != others[columns]
        near += [np.unique(values[k : k + 256][rows[apart]]), np.unique(others[columns[apart]])]
    left, links = np.unique(np.concatenate(near)) if near else values[:0], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            close = np.bitwise_count(left ^ value) <= radius
            if close.any():
                links += [(int(value), int(x)) for x in left[close]]
                reached += list(left[close])
                left = left[~close]
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, segments: int = 4) -> DataFrame:
    """Links (u, v) that join all distinct ``fingerprint`` values within ``radius`` bits.

    ``segments`` equal parts of the fingerprint have their population counts taken.  More
    segments skip more tile pairs and send each fingerprint to more of them: 4 suits millions
    of distinct fingerprints, 8 billions.
    """
    bits, width = 64 // segments, (64 // segments + 2 * radius).bit_length()
    if 64 % segments or width * segments > 63:
        raise ValueError("segments must divide 64 and be at most 8")
    mask = (1 << bits) - 1
    counts = [
        F.bit_count(F.shiftrightunsigned("fingerprint", bits * k).bitwiseAND(F.lit(mask))) + radius
        for k in range(segments)
    ]
    cell = sum((F.shiftleft(c.cast("bigint"), width * k) for k, c in enumerate(counts)), F.lit(0).cast("bigint"))
    cells = fingerprints.select("fingerprint", cell.alias("cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = (
        cells.join(sizes, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part"))
        .agg(F.collect_list("fingerprint").alias("values"))
    )
    steps = [sum(d << (width * k) for k, d in enumerate(step)) for step in _half_ball(segments, radius)]
    near = tiles.select(
        F.col("part").alias("near_part"),
        F.col("values").alias("others"),
        F.col("cell").alias("near_cell"),
        F.explode(F.array(*[F.lit(s).cast("bigint") for s in steps])).alias("step"),
    )
    pairs = near.join(tiles, near.near_cell + near.step == tiles.cell).where("step <> 0 or part <= near_part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in batch.columns:
                flat = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                sides.append((flat, np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])))
            (a, i), (b, j) = sides
            links = []
            for k in range(batch.num_rows):
                links += spanning_links(a[i[k] : i[k + 1]], b[j[k] : j[k + 1]], radius)
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["u", "v"])

    return pairs.select("values", "others").mapInArrow(compare, "u bigint, v bigint")


def _half_ball(segments: int, radius: int) -> list[tuple[int, ...]]:
    """Integer steps of at most ``radius`` in all, one of each opposite pair, zero included."""
    steps = itertools.product(range(-radius, radius + 1), repeat=segments) if segments <= 4 else _sparse(segments, radius)
    return sorted({s for s in steps if sum(map(abs, s)) <= radius and next((d for d in s if d), 1) > 0})


def _sparse(segments: int, radius: int) -> set[tuple[int, ...]]:
    ball = {(0,) * segments}
    for _ in range(radius):
        ball |= {s[:k] + (s[k] + d,) + s[k + 1 :] for s in ball for k in range(segments) for d in (-1, 1)}
    return ball


def _first_of_groups(prints: DataFrame, radius: int, segments: int) -> DataFrame:
    """(fingerprint, first, group_first) of every distinct fingerprint of ``prints`` (fingerprint,
    entry): its own smallest entry and the smallest one of its whole group."""
    distinct = prints.groupBy("fingerprint").agg(F.min("entry").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, radius, segments)).checkpoint()
    linked = roots.join(distinct, roots.node == distinct.fingerprint)
    smallest = linked.groupBy("root").agg(F.min("first").alias("group_first"))
    grouped = roots.join(smallest, "root").select(F.col("node").alias("fingerprint"), "group_first")
    return distinct.join(grouped, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("group_first", "first").alias("group_first")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, segments: int = 4
) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id reachable over links of at most ``radius`` differing
    bits, null if the group has none.  Null and empty texts have fingerprint zero and are linked
    like any other.  Repeated rows give repeated rows; an empty table gives an empty result; other
    columns are ignored.
    """
    prepare_session(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    # Both sides of the last join are plain shuffles, so that adaptive execution can split the
    # fingerprint of a large group of copies.
    labels = _first_of_groups(prints.withColumnRenamed("doc_id", "entry"), radius, segments).checkpoint()
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", F.col("group_first").alias("component_id"))


def keep_first_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, segments: int = 4
) -> DataFrame:
    """The documents with exactly one row of each near-duplicate group left.

    It is the row with the smallest doc_id; a null one comes last.  Different texts under one
    doc_id are documents of their own.  All columns of ``docs`` are kept as they are.
    """
    prepare_session(docs.sparkSession)
    doc_id, text_hash = F.coalesce("doc_id", F.lit((1 << 63) - 1)), F.xxhash64("text")
    entry = F.struct(doc_id.alias("id"), text_hash.alias("text_hash")).alias("entry")
    prints = docs.select(entry, fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    kept = _first_of_groups(prints, radius, segments).where("first = group_first").select("first.*")
    rows = docs.select(F.struct("*").alias("doc"), doc_id.alias("id"), text_hash.alias("text_hash"))
    one_each = Window.partitionBy("id", "text_hash").orderBy("id")
    rows = rows.join(kept, ["id", "text_hash"], "left_semi").withColumn("copy", F.row_number().over(one_each))
    return rows.where("copy = 1").select("doc.*")
