"""Token ids packed into fixed-width training sequences.

Documents are tokenised and cut losslessly where they exceed one sequence.  Best-fit decreasing
puts each segment, longest first, into the open sequence with the least room that still holds
it; a segment tree over free capacities finds that sequence in a few steps.  Each task packs its
own documents in windows of a bounded number of tokens, so packing needs no shuffle.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from pricewise.llm.batches import prepare_session

SEQUENCE_LENGTH = 2048
WINDOW_TOKENS = 1 << 21
MATRIX_ROWS = 64
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Parquet looks at the size of its pages and row groups only every 100 rows; at 1 MB a row, that is far too late.
PARQUET_CHECKS = ("parquet.page.size.row.check.min", "parquet.block.size.row.check.min")
PACKED_SCHEMA = (
    "n_sequences int, sequence_length int, input_ids binary, position_ids binary, "
    "cumulative_lengths array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


@functools.lru_cache(2)
def byte_pair_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """Content of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class CapacityTree:
    """Open sequences by free capacity; each tree node counts those beneath it."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self._count(capacity, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) with the least capacity of at least ``need``."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: everything beneath the parent is smaller or empty
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.open[capacity].pop()

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of segment numbers; no sequence holds more than ``capacity``."""
    tree, sequences = CapacityTree(capacity), []
    for segment in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fit = tree.take_tightest(lengths[segment])
        if fit is None:
            fit = capacity, len(sequences)
            sequences.append([])
        sequences[fit[1]].append(segment)
        if fit[0] > lengths[segment]:
            tree.add(fit[0] - lengths[segment], fit[1])
    return sequences


def _matrices(docs: list[tuple[int, np.ndarray]], width: int) -> Iterator[dict]:
    segments = [(doc, at, ids[at : at + width]) for doc, ids in docs for at in range(0, len(ids), width)]
    sequences = best_fit_decreasing([len(ids) for _, _, ids in segments], width)
    for first in range(0, len(sequences), MATRIX_ROWS):
        rows = sequences[first : first + MATRIX_ROWS]
        ids, positions = np.zeros((2, len(rows), width), np.int32)
        lengths, doc_ids, offsets = [0], [], []
        for row, members in enumerate(rows):
            end = 0
            for doc, at, part in (segments[k] for k in members):
                ids[row, end : end + len(part)] = part
                positions[row, end : end + len(part)] = np.arange(len(part))
                end += len(part)
                lengths.append(row * width + end)
                doc_ids.append(doc)
                offsets.append(at)
            if end < width:
                positions[row, end:] = np.arange(width - end)
                lengths.append((row + 1) * width)
                doc_ids.append(None)
                offsets.append(None)
        yield {
            "n_sequences": len(rows),
            "sequence_length": width,
            "input_ids": ids.tobytes(),
            "position_ids": positions.tobytes(),
            "cumulative_lengths": lengths,
            "doc_ids": doc_ids,
            "doc_offsets": offsets,
        }


def pack_documents(docs: DataFrame, vocabulary: bytes, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Packed id matrices of all documents, one per row.

    ``input_ids`` and ``position_ids`` are little-endian 32-bit matrices of ``n_sequences`` by
    ``sequence_length``.  ``cumulative_lengths`` starts at 0 and has the end of every segment over
    the matrix in row-major order, ready for variable-length attention; positions restart at each.
    ``doc_ids`` and ``doc_offsets`` say where a segment comes from; padding (id 0) is a segment of
    no document.  Every document ends with an end-of-text id, the first id after the vocabulary,
    so null and empty texts are that id alone.  Repeated rows are packed as often as they occur;
    an empty table gives no rows; other columns are ignored.

    As rows are large, the session's Parquet writers are told to check their sizes at every row.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(vocabulary)
        end, schema = encoding.n_vocab, None
        schema = pa.schema(
            [("n_sequences", pa.int32()), ("sequence_length", pa.int32()), ("input_ids", pa.binary())]
            + [("position_ids", pa.binary()), ("cumulative_lengths", pa.list_(pa.int32()))]
            + [("doc_ids", pa.list_(pa.int64())), ("doc_offsets", pa.list_(pa.int64()))]
        )
        window, tokens = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.array(encoding.encode_ordinary(text.as_py() or "") + [end], np.int32)
                window.append((doc.as_py(), ids))
                tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    for matrix in _matrices(window, sequence_length):
                        yield pa.RecordBatch.from_pylist([matrix], schema)
                    window, tokens = [], 0
        for matrix in _matrices(window, sequence_length):
            yield pa.RecordBatch.from_pylist([matrix], schema)

    prepare_session(docs.sparkSession)
    for setting in PARQUET_CHECKS:
        docs.sparkSession.conf.set(setting, "1")
    return docs.select("doc_id", "text").mapInArrow(pack, PACKED_SCHEMA)


def segments_of(matrix: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, offset, ids) of each document segment of one packed row."""
    ids, ends = np.frombuffer(matrix["input_ids"], np.int32), matrix["cumulative_lengths"]
    for k, doc in enumerate(matrix["doc_ids"]):
        if matrix["doc_offsets"][k] is not None:
            yield doc, matrix["doc_offsets"][k], ids[ends[k] : ends[k + 1]]
