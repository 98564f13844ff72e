"""Streaming keyed loads and the JDBC source/sink, on small made-up feeds and an embedded database."""

from __future__ import annotations

from datetime import date, datetime

from pricewise import recipe
from pricewise.operators.keyed import read_table
from pricewise.plans import ingest
from pricewise.plans.features import FEATURE_ROWS_SQL, feature_rows
from pricewise.plans.warehouse import RAW_SCHEMA
from pricewise.session import fresh_workspace
from pricewise.streaming import keyed_streams as ks
from pricewise.streaming.sources import raw_stream
from tests.conftest import assert_frames_match, duck


def _feed_rows(spark, rows):
    """Made-up raw rows: (day, house, rm, created_at)."""
    base = {c: 1.0 for c in recipe.RAW_FEATURES if c not in recipe.INTEGER_FEATURES}
    data = []
    for day, house, rm, created in rows:
        r = dict(base, run_date=day, house_id=house, chas=0, rad=1, rm=rm, tax=300.0, medv=20.0, created_at=created)
        data.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_streams_ignore_arrival_order_and_resume(spark):
    work = fresh_workspace(spark, "test-stream")
    incoming = f"{work}/incoming"
    d = date(2025, 1, 1)
    t1, t2 = datetime(2025, 1, 1, 1), datetime(2025, 2, 1, 1)
    # The later correction lands in the folder first, the original load second.
    _feed_rows(spark, [(d, 1, 7.0, t2)]).write.parquet(f"{incoming}/a")
    first_table, latest_table = f"{work}/first", f"{work}/latest"
    for table, start in ((first_table, ks.keep_first_versions), (latest_table, ks.keep_latest_features)):
        q = start(raw_stream(spark, f"{incoming}/*", max_files_per_trigger=1), table, f"{table}_ckpt")
        q.awaitTermination()
    _feed_rows(spark, [(d, 1, 5.0, t1), (d, 2, 6.0, t1)]).write.parquet(f"{incoming}/b")
    for table, start in ((first_table, ks.keep_first_versions), (latest_table, ks.keep_latest_features)):
        q = start(raw_stream(spark, f"{incoming}/*", max_files_per_trigger=1), table, f"{table}_ckpt")
        q.awaitTermination()
        # A restart with nothing new changes nothing.
        again = start(raw_stream(spark, f"{incoming}/*", max_files_per_trigger=1), table, f"{table}_ckpt")
        again.awaitTermination()
    first = {r.house_id: r.rm for r in read_table(spark, first_table, RAW_SCHEMA).collect()}
    latest = {r.house_id: (r.rm, r.rm_sq) for r in read_table(spark, latest_table, ks.FEATURE_STATE_SCHEMA).collect()}
    assert first == {1: 5.0, 2: 6.0}
    assert latest == {1: (7.0, 49.0), 2: (6.0, 36.0)}


def test_stream_reports_match_batch(spark, tables):
    assert_frames_match(ks.stream_first_versions_report(spark, tables), duck(tables).sql(ingest.INSERT_IGNORE_SQL), ["run_date", "house_id"])
    latest_sql = FEATURE_ROWS_SQL.replace("ORDER BY created_at", "ORDER BY created_at DESC")
    assert_frames_match(ks.stream_latest_features_report(spark, tables), duck(tables).sql(latest_sql), ["run_date", "house_id"])


def _derby(spark, label):
    return f"jdbc:derby:{fresh_workspace(spark, label).replace('file:', '')}/db;create=true"
