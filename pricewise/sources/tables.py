"""Reading source tables and day-range scans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of source tables."""
    return spark.read.parquet(source_path(folder, name))


def range_scan(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    columns: Sequence[str] | None = None,
    day_col: str = "run_date",
) -> DataFrame:
    """Chosen columns of ``df`` for an inclusive day range (or all days when unbounded).

    The bounds are literals, so the filter reaches the Parquet scan as a pushed filter and,
    on a table partitioned by ``day_col``, prunes whole partitions.  A reversed range is an
    empty result because ``start <= d <= end`` can never hold.
    """
    out = df
    if start is not None:
        out = out.where(F.col(day_col) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(day_col) <= F.lit(end))
    if columns is not None:
        out = out.select(*columns)
    return out
