"""Loads and reports in awkward surroundings: stopped writes, folders of files, other time zones."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.operators import keyed, ledger
from pricewise.operators.keyed import read_table, upsert, write_days
from pricewise.plans import ingest, runs, scoring
from pricewise.plans.ledger import Ledger
from pricewise.plans.warehouse import Warehouse
from pricewise.session import fresh_workspace
from pricewise.streaming import keyed_streams
from tests.conftest import assert_frames_match, duck

SCHEMA = "run_date date, house_id bigint, v string, created_at timestamp"


def _rows(spark, values):
    at = datetime(2026, 1, 5)
    return spark.createDataFrame([(date(2026, 1, d), h, v, at) for d, h, v in values], SCHEMA)


WRITES = {
    "insert": lambda spark, path, rows: keyed.insert_ignore(spark, path, rows, recipe.KEYS),
    "upsert": lambda spark, path, rows: upsert(spark, path, rows, recipe.KEYS),
    "overwrite": lambda spark, path, rows: write_days(rows, path, "overwrite"),
}


@pytest.mark.parametrize("stopped", WRITES)
@pytest.mark.parametrize("next_write", WRITES)
def test_stopped_writes_change_nothing_and_never_return(spark, monkeypatch, stopped, next_write):
    path = f"{fresh_workspace(spark, 'test-stop')}/t"
    upsert(spark, path, _rows(spark, [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]), recipe.KEYS)

    def values():
        found = read_table(spark, path, _rows(spark, []).schema).collect()
        return sorted((r.run_date.day, r.house_id, r.v) for r in found)

    stored = values()
    reader = read_table(spark, path)

    def stop(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patched:  # all data files are written, the list of writes is not
        patched.setattr(keyed, "_list_write", stop)
        with pytest.raises(OSError):
            WRITES[stopped](spark, path, _rows(spark, [(1, 2, "old"), (1, 3, "old")]))
    assert values() == stored and len(keyed.unused_writes(spark, path)) == 1
    WRITES[next_write](spark, path, _rows(spark, [(1, 2, "new"), (2, 5, "d")]))
    expected = {
        "insert": [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 5, "d")],
        "upsert": [(1, 1, "a"), (1, 2, "new"), (2, 1, "c"), (2, 5, "d")],
        "overwrite": [(1, 2, "new"), (2, 5, "d")],
    }
    assert values() == expected[next_write]
    assert reader.count() == len(stored)  # a query that began before the write still sees the old rows


def test_streams_read_folder_tables(spark, small_tables):
    folder = fresh_workspace(spark, "test-folder")
    spark.read.parquet(f"{small_tables}/housing_raw.parquet").repartition(5).write.parquet(f"{folder}/housing_raw.parquet")
    found = keyed_streams.stream_first_versions_report(spark, folder)
    assert_frames_match(found, duck(small_tables).sql(ingest.INSERT_IGNORE_SQL), recipe.KEYS)


def test_promotion_time_does_not_depend_on_the_driver(spark, small_tables, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        promotions = Ledger(Warehouse(spark, fresh_workspace(spark, "test-zone")), base=small_tables)
        run = promotions.registry().where("model_path is not null").first().run_id
        promotions.promote(run, now=datetime(2026, 4, 1))
        stored = spark.read.parquet(f"{small_tables}/model_champion.parquet").where("is_active").select("champion_id")
        closed = promotions.champion_history().join(stored, "champion_id")
        ends = {r.t for r in closed.select(F.date_format("active_to", "yyyy-MM-dd HH:mm:ss").alias("t")).collect()}
        assert ends == {"2026-04-01 00:00:00"}
    finally:
        monkeypatch.undo()
        time.tzset()


def test_scoring_view_of_an_empty_table(spark, small_tables):
    wh = Warehouse(spark, fresh_workspace(spark, "test-empty-view"), namespace="tev_")
    wh.ensure()
    view = scoring.scoring_view(wh)
    assert spark.table(view).count() == 0
    rows = scoring.feature_rows(spark, small_tables).limit(50)
    keyed.insert_ignore(spark, wh.path("bronze"), rows.select(*wh.schema("bronze").fieldNames()), recipe.KEYS, order_col=None)
    assert spark.table(view).count() == 50
    before = {d.name for d in spark.catalog.listDatabases()}
    assert scoring.scoring_view_report(spark, small_tables).count() > 0
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_steady_feed_does_not_drift(spark, small_tables):
    features = scoring.feature_rows(spark, small_tables).where("run_date < '2025-07-01' and medv is not null")
    taxed = features.withColumns({c: F.when(F.col("house_id") % 20 > 0, F.col(c)) for c in ("tax_norm",)})
    steady = [taxed.withColumn("run_date", F.lit(day)) for day in (date(2025, 1, 1), date(2025, 1, 2))]
    found = runs.feature_drift(steady[0].union(steady[1]), date(2025, 1, 1), date(2025, 1, 1)).collect()
    assert len(found) == len(recipe.FEATURES) and all(abs(r.z or 0) < 1e-6 and not r.drifted for r in found)


def test_two_given_runs(spark):
    registry = spark.createDataFrame([("a",), ("b",), ("c",)], "run_id string")
    preds = [(r, "m", "medv", date(2026, 1, 1), 1, 10.0, p) for r, p in (("a", 11.0), ("b", 12.0))]
    schema = "run_id string, model_name string, target_col string, run_date date, house_id bigint, y_true double, y_pred double"
    preds = spark.createDataFrame(preds, schema)
    assert ledger.compare_runs(registry, preds, "a", "b")["winner_run_id"] == "a"
    assert ledger.compare_runs(registry, preds, "b", "a")["winner_run_id"] == "a"
    with pytest.raises(LookupError, match="'c'"):
        ledger.compare_runs(registry, preds, "c", "a")
    ids = spark.createDataFrame([(f"x{k:02d}",) for k in range(30)], "run_id string")
    with pytest.raises(LookupError, match="x00.*x29"):
        ledger.lookup_runs(registry, ids)


def test_live_accuracy_matches_sql(spark, tables):
    assert_frames_match(runs.live_accuracy_report(spark, tables), duck(tables).sql(runs.LIVE_ACCURACY_SQL), ["run_date", "champion_run_id"])


def test_plain_session_needs_no_outside_settings(tmp_path):
    """Numbering rows checkpoints; a local session without any Spark defaults can do that."""
    code = (
        "from pricewise.session import build_session\n"
        "from pricewise.operators.sampling import assign_dense_ids\n"
        "print(assign_dense_ids(build_session('local[2]').range(5), ['id']).count())"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=200, check=True)
    assert done.stdout.strip().endswith("5")
