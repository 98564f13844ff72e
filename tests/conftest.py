"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from pricewise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    extra = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="pricewise-wh-"),
    }
    session = build_session("local[8]", app_name="pricewise-tests", **extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(spark_df, expected, key: list[str] | None = None, rel=1e-9, abs_=1e-9):
    """Compare a Spark result with a DuckDB relation, ignoring row order.

    Rows are fetched as Python values on both sides, so NULL and NaN stay distinct.
    """
    columns = spark_df.columns
    assert columns == list(expected.columns), (columns, list(expected.columns))
    g_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    e_rows = [tuple(_norm(v) for v in r) for r in expected.fetchall()]
    assert len(g_rows) == len(e_rows), (len(g_rows), len(e_rows))
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    def sort_key(r):
        return tuple(str(r[i]) for i in idx)

    g_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    for g, e in zip(g_rows, e_rows):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), (g, e)
