"""Arrow text columns as flat byte arrays.

Python stages receive Arrow batches.  Working on the raw UTF-8 buffer lets NumPy treat all
texts of a batch at once instead of looping over rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import checkpoint_root

BLOCK_BYTES = 1 << 18
BATCH_ROWS = 1000
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def prepare_session(spark: SparkSession) -> None:
    """Make sure that a shared checkpoint folder is set and that texts reach Python in batches
    small enough for executors with little memory beside the heap."""
    checkpoint_root(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(setting, "10000")) > BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def distinct_sample(rows: DataFrame, chance: Column) -> DataFrame:
    """The distinct rows of a sample drawn by a hash of their ``text``.

    Copies of a text are drawn together and then count once, so however common a text is, the
    sample holds about ``chance`` times the number of rows or fewer.
    """
    return rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chance * 1_000_000).distinct()


def flat_utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the ``len(column) + 1`` row offsets into them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    width = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    rows = np.frombuffer(offsets, width, len(column) + 1, column.offset * width.itemsize)
    return np.frombuffer(data or b"", np.uint8), rows.astype(np.int64)


def blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = 4096
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``block_bytes``: first row, their bytes, their offsets.

    A text longer than a block forms a block of its own; no text is ever cut.
    """
    data, offsets = flat_utf8(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), first + block_rows, rows)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that are not ASCII white space."""
    solid = ~SPACE[data]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | cuts[1:-1]
    ends[:-1] &= ~solid[1:] | cuts[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, 2 * BLOCK_BYTES), base)
        table[0] = 1
        _powers[int(base)] = table = np.multiply.accumulate(table)
    return table


def row_of_byte(offsets: np.ndarray) -> np.ndarray:
    """Row number of every byte."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def window_hashes(data: np.ndarray, widths: list[int]) -> Iterator[np.ndarray]:
    """For each width, the hash of the window that starts at each byte (none near the end)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    inverse = _power_table(_INVERSE, len(data) + 1)
    for width in widths:
        count = max(len(data) - width + 1, 0)
        yield mix((sums[width : width + count] - sums[:count]) * inverse[:count])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their top bits can serve as table indexes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of many byte spans, from one running sum over the data."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
