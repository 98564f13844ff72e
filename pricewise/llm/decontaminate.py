"""Benchmark decontamination by pigeonhole edit matching.

A passage within ``k`` edits of a test item leaves at least one of any ``k + 1`` pieces of the
item untouched.  Each item is cut that way; rolling hashes find exact hits of the pieces in whole
texts, and Myers' bit-parallel edit distance verifies the surroundings of each hit.  Short items
allow no edits: they are looked up as whole words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import blocks, prepare_session, span_hashes, window_hashes

EDIT_RATE = 0.06
LEAST_BYTES = 17  # where EDIT_RATE first allows an edit
LONG_BYTES = 40
BLOCK_ITEMS = 20_000
_FILTER_BITS = 22
# First bytes of characters that are words or signs by themselves: Chinese and Japanese ones,
# symbols and punctuation beyond ASCII.  Thai, Lao, Burmese and Khmer share theirs with others.
_ALONE = np.isin(np.arange(256), [0xC2, *range(0xE2, 0xEA), 0xEF, 0xF0])
_UNSPACED = [(0xE0, 0xB8, 0xBB), (0xE1, 0x80, 0x82), (0xE1, 0x9E, 0x9F)]
_SEPARATORS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts with every run of ASCII white space and punctuation made one space."""
    gap = _SEPARATORS[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    starts = offsets[:-1][np.diff(offsets) > 0]
    keep[starts] = ~gap[starts]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(gap, np.uint8(0x20), data)[keep], kept[offsets]


def word_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a word may start or end before each byte of plain texts, and after the last one."""
    alone = _ALONE[data]
    for first, low, high in _UNSPACED:
        alone[:-1] |= (data[:-1] == first) & (data[1:] >= low) & (data[1:] <= high)
    inner = (data & 0xC0) == 0x80
    characters = np.flatnonzero(~inner)
    apart = (alone | (data == 0x20))[characters]
    edges = np.zeros(len(data) + 1, bool)
    edges[characters] = apart
    edges[characters[1:]] |= apart[:-1]
    edges[offsets] = True
    return edges


def edit_distance_within(pattern: int, masks: dict[int, int], length: int, text: bytes, most: int) -> int:
    """Least edit distance of the pattern to any part of ``text``, or ``most + 1`` if larger.

    Myers' algorithm: one column of the edit matrix is two bit vectors; Python's integers hold
    patterns of any length.
    """
    full, top = pattern, 1 << (length - 1)
    up, down, score, best = full, 0, length, length
    for byte in text:
        match = masks.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        plus = down | ~(diagonal | up) & full
        minus = up & diagonal
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
            best = min(best, score)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up = (minus | ~(diagonal | plus)) & full
        down = plus & diagonal & full
    return min(best, most + 1)


@dataclass
class ItemIndex:
    """Test items of one block and the exact pieces to look for."""

    ids: list[int]
    texts: list[bytes]
    budgets: list[int]
    anchor: int  # length of the piece starts that the scan compares
    table: np.ndarray  # which anchor hashes occur, by their top bits
    hashes: np.ndarray  # sorted anchor hashes, with the piece behind each
    pieces: np.ndarray  # item, offset, length, hash of the whole piece

    @classmethod
    def build(cls, ids: Sequence[int], texts: pa.Array, rate: float, least: int, below: float) -> ItemIndex | None:
        items = []
        for first, data, offsets in blocks(texts):
            data, offsets = plain(data, offsets)
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                if least <= b - a < below:
                    items.append((ids[first + k], data[a:b].tobytes().rstrip()))
        if not items:
            return None
        budgets = [int(len(text) * rate) for _, text in items]
        spans = []
        for item, ((_, text), budget) in enumerate(zip(items, budgets)):
            cuts = np.linspace(0, len(text), budget + 2).astype(int)
            spans += [(item, a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]
        spans = np.array(spans, np.int64)
        base = np.concatenate([[0], np.cumsum([len(text) for _, text in items])])
        data = np.frombuffer(b"".join(text for _, text in items), np.uint8)
        starts, anchor = base[spans[:, 0]] + spans[:, 1], int(spans[:, 2].min())
        whole = span_hashes(data, starts, starts + spans[:, 2])
        hashes = span_hashes(data, starts, starts + anchor)
        order = np.argsort(hashes, kind="stable")
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        pieces = np.column_stack([spans, whole.view(np.int64)])[order]
        return cls([i for i, _ in items], [t for _, t in items], budgets, anchor, table, hashes[order], pieces)

    def search(self, texts: pa.Array) -> list[list[dict[str, int]]]:
        """For each text the items that it contains within their edit budgets."""
        found: list[dict[int, int]] = [{} for _ in range(len(texts))]
        masks: dict[int, dict[int, int]] = {}
        for first, data, offsets in blocks(texts):
            data, offsets = plain(data, offsets)
            seen = set()
            for row, item, at in self._hits(data, offsets):
                text, budget = self.texts[item], self.budgets[item]
                if found[first + row].get(item, budget + 1) == 0 or (row, item, at // (budget + 1)) in seen:
                    continue
                seen.add((row, item, at // (budget + 1)))
                begin = max(at - 2 * budget, int(offsets[row]))
                window = data[begin : min(at + len(text) + 2 * budget, int(offsets[row + 1]))].tobytes()
                if text in window:
                    distance = 0
                else:
                    if item not in masks:
                        masks[item] = {c: sum(1 << k for k, x in enumerate(text) if x == c) for c in set(text)}
                    distance = edit_distance_within((1 << len(text)) - 1, masks[item], len(text), window, budget)
                if distance <= budget:
                    found[first + row][item] = min(distance, found[first + row].get(item, distance))
        return [[{"item_id": self.ids[i], "distance": d} for i, d in sorted(row.items())] for row in found]

    def _hits(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, where the item would start) of each exact piece hit, once each."""
        (windows,) = window_hashes(data, [self.anchor])
        at = np.flatnonzero(self.table[windows >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, windows[at], side) for side in ("left", "right"))
        at, low, many = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return iter(())
        piece = np.repeat(low - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        at = np.repeat(at, many)
        item, offset, length, whole = self.pieces[piece].T
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + length <= offsets[row + 1]
        at, item, offset, length, whole, row = (x[inside] for x in (at, item, offset, length, whole, row))
        same = span_hashes(data, at, at + length).view(np.int64) == whole
        return zip(*(x[same].tolist() for x in (row, item, at - offset)))


@dataclass
class ShortItemIndex:
    """Short test items of one block by length, with sorted hashes and the item behind each."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: Sequence[int], texts: pa.Array, least: int) -> ShortItemIndex | None:
        found: dict[int, list[tuple[int, int]]] = {}
        for first, data, offsets in blocks(texts):
            data, offsets = plain(data, offsets)
            ends = offsets[1:] - ((np.diff(offsets) > 0) & (np.append(data, 0)[offsets[1:] - 1] == 0x20))
            short = np.flatnonzero((np.diff(offsets) < least) & (ends > offsets[:-1]))
            for k, value in zip(short, span_hashes(data, offsets[short], ends[short]).tolist()):
                found.setdefault(int(ends[k] - offsets[k]), []).append((value, ids[first + k]))
        if not found:
            return None
        return cls({n: (np.array([v for v, _ in sorted(x)], np.uint64), np.array([i for _, i in sorted(x)], np.int64)) for n, x in found.items()})

    def search(self, texts: pa.Array) -> list[list[dict[str, int]]]:
        """For each text the items that it contains word for word."""
        found: list[set[int]] = [set() for _ in range(len(texts))]
        for first, data, offsets in blocks(texts):
            data, offsets = plain(data, offsets)
            edges = word_edges(data, offsets)
            starts = np.flatnonzero(edges[:-1])
            limits = offsets[np.searchsorted(offsets, starts, "right")]
            for length, (hashes, items) in self.by_length.items():
                at = starts[starts + length <= limits]
                at = at[edges[at + length]]
                values = span_hashes(data, at, at + length)
                low, high = (np.searchsorted(hashes, values, side) for side in ("left", "right"))
                for k in np.flatnonzero(high > low):
                    found[first + int(np.searchsorted(offsets, at[k], "right")) - 1].update(items[low[k] : high[k]].tolist())
        return [[{"item_id": i, "distance": 0} for i in sorted(row)] for row in found]


def contained_items(text: Column, index: ItemIndex | ShortItemIndex) -> Column:
    """array<struct(item_id, distance)> of the test items found in each whole text."""

    @F.arrow_udf("array<struct<item_id: bigint, distance: int>>")
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
        return pa.array(index.search(texts), kind)

    return search(F.lower(text))


def item_blocks(
    benchmark: DataFrame, edit_rate: float = EDIT_RATE, least_bytes: int = LEAST_BYTES
) -> Iterator[ItemIndex | ShortItemIndex]:
    """Indexes over at most ``BLOCK_ITEMS`` test items each, so that each fits in every task.

    Items shorter than ``least_bytes`` have an index of their own, without edits, and so have those
    under ``LONG_BYTES``, whose short pieces would slow down the search for longer items.  Null items and
    those without a letter or digit count for nothing.
    """
    prepare_session(benchmark.sparkSession)
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", F.lower("text"))
    rows = rows.toLocalIterator()
    while block := list(itertools.islice(rows, BLOCK_ITEMS)):
        ids, texts = zip(*block)
        items = pa.array(texts, pa.string())
        sizes = ((least_bytes, LONG_BYTES), (max(least_bytes, LONG_BYTES), float("inf")))
        for index in (*(ItemIndex.build(ids, items, edit_rate, *size) for size in sizes), ShortItemIndex.build(ids, items, least_bytes)):
            if index:
                yield index


def contaminated(docs: DataFrame, benchmark: DataFrame, **settings: float) -> DataFrame:
    """(doc_id, item_id, distance) for every document that holds a test item.

    A match may differ from the item by ``edit_rate`` edits per byte, after both are put in
    lower case with punctuation and white space as single spaces; items shorter than
    ``least_bytes`` must occur word for word.  Every block of items is
    compared with all documents.  Null and empty texts hold no item.  Rows that repeat a doc_id
    or an item_id give one pair.
    """
    prepare_session(docs.sparkSession)
    pairs = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, distance int")
    for index in item_blocks(benchmark, **settings):
        hits = docs.select("doc_id", F.explode(contained_items(F.col("text"), index)).alias("hit"))
        pairs = pairs.union(hits.select("doc_id", "hit.item_id", "hit.distance").checkpoint())
    return pairs.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings: float) -> DataFrame:
    """The documents that hold no test item, with all their columns; repeated rows stay.

    Null and empty texts hold none.
    """
    for index in item_blocks(benchmark, **settings):
        docs = docs.where(F.coalesce(F.size(contained_items(F.col("text"), index)), F.lit(0)) == 0)
    return docs
