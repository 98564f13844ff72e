"""Day arithmetic, keyed writes, samplers and the daily ingest."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.operators import keyed
from pricewise.operators.keyed import insert_ignore, read_table, stored_days, unused_writes, upsert, write_days
from pricewise.operators.sampling import assign_dense_ids, stratified_split, holdout_quotas
from pricewise.plans import ingest
from pricewise.plans.warehouse import Warehouse
from pricewise.session import fresh_workspace
from tests.conftest import assert_frames_match, duck

KEY = ["run_date", "house_id"]


@pytest.mark.parametrize(
    "job, sql, key",
    [
        (ingest.missing_days_report, ingest.MISSING_DAYS_SQL, ["run_date"]),
        (ingest.pending_days_report, ingest.PENDING_DAYS_SQL, ["run_date"]),
        (ingest.load_audit_report, ingest.LOAD_AUDIT_SQL, None),
        (ingest.high_water_report, ingest.HIGH_WATER_SQL, ["relation"]),
        (ingest.daily_coverage_report, ingest.DAILY_COVERAGE_SQL, ["relation", "run_date"]),
        (ingest.raw_key_conflicts_report, ingest.RAW_KEY_CONFLICTS_SQL, KEY),
        (ingest.insert_ignore_report, ingest.INSERT_IGNORE_SQL, KEY),
        (ingest.snapshot_report, ingest.SNAPSHOT_SQL, ["house_id"]),
        (ingest.entity_id_report, ingest.ENTITY_ID_SQL, ["house_id"]),
    ],
)
def test_report_matches_sql(spark, tables, job, sql, key):
    assert_frames_match(job(spark, tables), duck(tables).sql(sql), key)


@pytest.mark.parametrize(
    "job, sql, key",
    [
        (ingest.raw_key_conflicts_report, ingest.RAW_KEY_CONFLICTS_SQL, KEY),
        (ingest.insert_ignore_report, ingest.INSERT_IGNORE_SQL, KEY),
        (ingest.load_audit_report, ingest.LOAD_AUDIT_SQL, None),
    ],
)
def test_odd_rows(spark, odd_tables, job, sql, key):
    assert_frames_match(job(spark, odd_tables), duck(odd_tables).sql(sql), key)


def _dates(spark, days):
    return spark.createDataFrame([(date(2025, 1, d),) for d in days], "run_date date")


def _kv(spark, rows):
    return spark.createDataFrame(
        [(date(2025, 1, 1), k, v, t) for k, v, t in rows], "run_date date, house_id long, v string, created_at int"
    )


def test_insert_ignore_and_upsert_known_case(spark):
    base = fresh_workspace(spark, "test-keyed")
    a, b = f"{base}/a", f"{base}/b"
    for p in (a, b):
        insert_ignore(spark, p, _kv(spark, [(1, "a", 1), (2, "b", 1)]), KEY)
    incoming = _kv(spark, [(2, "x", 2), (3, "y", 2)])
    insert_ignore(spark, a, incoming, KEY)
    upsert(spark, b, incoming, KEY)
    assert {r.house_id: r.v for r in read_table(spark, a).collect()} == {1: "a", 2: "b", 3: "y"}
    assert {r.house_id: r.v for r in read_table(spark, b).collect()} == {1: "a", 2: "x", 3: "y"}
    # Repeating either write changes nothing.
    insert_ignore(spark, a, incoming, KEY)
    upsert(spark, b, incoming, KEY)
    assert read_table(spark, a).count() == 3
    assert {r.house_id: r.v for r in read_table(spark, b).collect()} == {1: "a", 2: "x", 3: "y"}


def _files_read(df, part=""):
    return {f: os.stat(f.removeprefix("file:").replace("//", "/")).st_mtime_ns for f in df.inputFiles() if part in f}


def test_upsert_leaves_untouched_days_alone(spark):
    path = fresh_workspace(spark, "test-upsert") + "/t"
    rows = spark.createDataFrame(
        [(date(2025, 1, d), 1, "old", 1) for d in (1, 2)], "run_date date, house_id long, v string, created_at int"
    )
    insert_ignore(spark, path, rows, KEY)
    day2 = _files_read(read_table(spark, path), "run_date=2025-01-02")
    upsert(spark, path, spark.createDataFrame([(date(2025, 1, 1), 1, "new", 2)], rows.schema), KEY)
    assert _files_read(read_table(spark, path), "run_date=2025-01-02") == day2 != {}
    assert {r.run_date.day: r.v for r in read_table(spark, path).collect()} == {1: "new", 2: "old"}


def test_one_correction_rewrites_one_bucket(spark):
    path = fresh_workspace(spark, "test-buckets") + "/t"
    schema = "run_date date, house_id long, v string, created_at int"
    rows = [(date(2025, 1, d), h, "old", 1) for d in (1, 2) for h in range(200)]
    spark.conf.set("pricewise.buckets", 8)
    try:
        insert_ignore(spark, path, spark.createDataFrame(rows, schema), KEY)
    finally:
        spark.conf.unset("pricewise.buckets")
    before = _files_read(read_table(spark, path))
    assert len(before) == 16
    written = upsert(spark, path, spark.createDataFrame([(date(2025, 1, 1), 7, "new", 2)], schema), KEY)
    after = _files_read(read_table(spark, path))
    assert len(before.items() & after.items()) == 15 and len(after) == 16
    assert 1 < written["rows_written"] < 60
    found = read_table(spark, path)
    assert found.count() == 400 and [tuple(r) for r in found.where("v = 'new'").select(*KEY).collect()] == [(date(2025, 1, 1), 7)]
    assert {r.n_rows for r in stored_days(spark, path).collect()} == {200}
    write_days(spark.createDataFrame([(date(2025, 1, 2), 3, "only", 3)], schema), path, "overwrite")
    assert read_table(spark, path).where("run_date = '2025-01-02'").count() == 1
    assert len(unused_writes(spark, path)) == 0  # day 1 still needs parts of both earlier writes


def test_dense_ids_cover_range_regardless_of_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000 + 10).alias("house_id")).repartition(13)
    ids = assign_dense_ids(df, ["house_id"]).collect()
    assert sorted(r.entity_id for r in ids) == list(range(1000))
    assert all(r.entity_id == r.house_id - 10 for r in ids)


def test_daily_sample_properties(spark, small_tables):
    got = ingest.daily_sample_report(spark, small_tables)
    again = ingest.daily_sample_report(spark, small_tables)
    n_snapshot = spark.read.parquet(f"{small_tables}/house_snapshot.parquet").count()
    per_day = {r.run_date: r["count"] for r in got.groupBy("run_date").count().collect()}
    assert len(per_day) == 31 and set(per_day.values()) == {min(100, n_snapshot)}
    assert got.select("run_date", "house_id").distinct().count() == got.count()
    assert sorted(map(tuple, got.select("run_date", "house_id").collect())) == sorted(map(tuple, again.select("run_date", "house_id").collect()))
    # Values follow the chosen house.
    snap = spark.read.parquet(f"{small_tables}/house_snapshot.parquet")
    assert got.join(snap, ["house_id", "crim", "medv"], "left_anti").where("crim IS NOT NULL AND medv IS NOT NULL").count() == 0


def test_holdout_quotas_sum_and_bounds():
    q = holdout_quotas({0: 50, 1: 50, 2: 50}, 0.2)
    assert q == {0: 10, 1: 10, 2: 10}
    q = holdout_quotas({0: 1001, 1: 877, 2: 622}, 0.2)
    assert sum(q.values()) == 500


def test_stratified_split_exact_sizes(spark):
    df = spark.range(0, 3001).select(F.col("id").alias("sample_id"), (F.col("id") % 3).cast("int").alias("target"))
    split = stratified_split(df, "target", "sample_id").cache()
    assert split.count() == 3001
    assert split.where("split = 'test'").count() == 601
    per_class = {r.target: r["count"] for r in split.where("split = 'test'").groupBy("target").count().collect()}
    assert all(abs(per_class[c] - 601 * 1000.33 / 3001) <= 1 for c in per_class)
    again = stratified_split(df.repartition(7), "target", "sample_id")
    assert split.where("split = 'test'").select("sample_id").exceptAll(again.where("split = 'test'").select("sample_id")).count() == 0


def test_backfill_and_ingest_are_repeatable(spark, small_tables):
    feed = spark.read.parquet(f"{small_tables}/housing_raw.parquet")
    snap = spark.read.parquet(f"{small_tables}/house_snapshot.parquet")
    wh = Warehouse(spark, fresh_workspace(spark, "test-ingest"))
    first = ingest.daily_ingest(wh, feed, snap, date(2025, 1, 1), date(2025, 3, 31))
    counts = {n: wh.read(n).count() for n in ("raw", "features", "bronze")}
    second = ingest.daily_ingest(wh, feed, snap, date(2025, 1, 1), date(2025, 3, 31))
    assert second["raw"]["days_filled"] == 0 and second["features"]["dates_missing"] == 0
    assert {n: wh.read(n).count() for n in ("raw", "features", "bronze")} == counts
    assert counts["raw"] == counts["features"] == counts["bronze"]
    assert first["raw"]["days_filled"] > 0
    per_day = wh.read("raw").groupBy("run_date").count()
    assert per_day.count() == 90


def test_conform_orders_casts_and_defaults(spark):
    from pricewise.plans.warehouse import RAW_SCHEMA, conform

    df = spark.createDataFrame([(1, "2025-01-02", 5.5)], "house_id int, run_date string, rm double")
    out = conform(df, RAW_SCHEMA, keys=["run_date", "house_id"])
    assert out.columns == RAW_SCHEMA.fieldNames()
    row = out.first()
    assert row.run_date == date(2025, 1, 2) and row.house_id == 1 and row.rm == 5.5 and row.crim is None
    assert row.created_at is not None
    with pytest.raises(ValueError, match="NULL key"):
        conform(spark.createDataFrame([(None, "2025-01-02")], "house_id int, run_date string"), RAW_SCHEMA, keys=["run_date", "house_id"])


def test_snapshot_load_refuses_missing_columns_and_normalises_names(spark, small_tables):
    from pricewise.sources.snapshot import load_snapshot

    snap = spark.read.parquet(f"{small_tables}/house_snapshot.parquet")
    renamed = snap.withColumnRenamed("medv", "Target ").withColumnRenamed("crim", " CRIM")
    path = fresh_workspace(spark, "test-snapshot") + "/snap"
    loaded = load_snapshot(spark, renamed, path)
    assert loaded.rebuilt and loaded.n_rows == snap.count() and "medv" in loaded.columns and "crim" in loaded.columns
    again = load_snapshot(spark, renamed.limit(1), path)
    assert not again.rebuilt and again.n_rows == snap.count()
    with pytest.raises(ValueError, match="lstat"):
        load_snapshot(spark, snap.drop("lstat"), path + "2")


def test_day_range_scan_prunes_partitions(spark, small_tables):
    from pricewise.sources.tables import range_scan

    path = fresh_workspace(spark, "test-prune") + "/raw"
    write_days(spark.read.parquet(f"{small_tables}/housing_raw.parquet"), path, "overwrite")
    scan = range_scan(read_table(spark, path), date(2025, 9, 10), date(2025, 9, 20), ["run_date", "house_id", "rm"])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan and "2025-09-10" in plan and "2025-09-20" in plan
    assert "ReadSchema: struct<house_id:bigint,rm:double>" in plan


def _house_days(spark, houses: int, loaded_at: str):
    values = [F.lit(1.5).alias(c) if c not in recipe.INTEGER_FEATURES else F.lit(1).alias(c) for c in recipe.SNAPSHOT_COLUMNS]
    day = F.date_add(F.lit(date(2025, 1, 1)), (F.col("id") % 3).cast("int")).alias("run_date")
    return spark.range(houses).select(day, F.col("id").alias("house_id"), *values, F.lit(loaded_at).cast("timestamp").alias("created_at"))


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[list[str]]:
    """The columns of all rows that were handed to a rebalance."""
    seen, kind = [], type(spark.range(1))
    hint = kind.hint
    monkeypatch.setattr(kind, "hint", lambda df, name, *more: (name == "rebalance" and seen.append(df.columns), hint(df, name, *more))[1])
    return seen


def test_an_ingest_shuffles_only_raw_rows(spark, shuffled):
    wh = Warehouse(spark, fresh_workspace(spark, "shuffles"))
    feed = _house_days(spark, 30, "2025-01-05 00:00:00")
    ingest.daily_ingest(wh, feed, feed.select("house_id", *recipe.SNAPSHOT_COLUMNS), date(2025, 1, 1), date(2025, 1, 3))
    assert wh.read("bronze").count() == wh.read("features").count() == 30
    assert shuffled and all("created_at" in columns for columns in shuffled)


def test_a_repair_shuffles_no_computed_columns(spark, shuffled):
    wh = Warehouse(spark, fresh_workspace(spark, "repair-shuffles"))
    feed = _house_days(spark, 30, "2025-01-05 00:00:00").union(_house_days(spark, 1, "2025-01-06 00:00:00").withColumn("rm", F.lit(3.0)))
    assert ingest.repair_feature_days(wh, feed)["days_repaired"] == 1
    assert {r["rm_sq"] for r in wh.read("features").where("house_id = 0").collect()} == {9.0}
    assert shuffled and not any("rm_sq" in columns for columns in shuffled)


def test_a_restarted_ingest_shuffles_only_raw_rows(spark, shuffled):
    wh = Warehouse(spark, fresh_workspace(spark, "restart-shuffles"))
    feed = _house_days(spark, 30, "2025-01-05 00:00:00")
    snapshot = feed.select("house_id", *recipe.SNAPSHOT_COLUMNS)
    ingest.daily_ingest(wh, feed, snapshot, date(2025, 1, 1), date(2025, 1, 1), sync=False)
    ingest.daily_ingest(wh, feed, snapshot, date(2025, 1, 1), date(2025, 1, 3))
    assert {r["n_rows"] for name in ("raw", "features", "bronze") for r in wh.days(name).collect()} == {10}
    assert shuffled and all("created_at" in columns for columns in shuffled)


def test_a_feed_is_shuffled_once_however_large_its_days(spark, monkeypatch):
    shuffles, write = [], keyed._write

    def counted(rows, *args, by_day=False, **how):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        shuffles.append(plan.count("Exchange hashpartitioning") + (not by_day))
        return write(rows, *args, by_day=by_day, **how)

    monkeypatch.setattr(keyed, "_write", counted)
    monkeypatch.setattr(keyed, "TASK_ROWS", 10, raising=False)
    path = fresh_workspace(spark, "one-shuffle") + "/t"
    first, later = _house_days(spark, 60, "2025-01-05 00:00:00"), _house_days(spark, 90, "2025-01-06 00:00:00")
    assert insert_ignore(spark, path, first.union(later.where("house_id < 9")), KEY) == {"rows_inserted": 60, "rows_ignored": 9}
    assert shuffles == [1]
    # Stored keys, new ones on stored days, and very many copies of one of them.
    copies = later.where("house_id = 61").crossJoin(spark.range(200)).drop("id")
    assert insert_ignore(spark, path, later.union(copies), KEY) == {"rows_inserted": 30, "rows_ignored": 260}
    stored = read_table(spark, path)
    assert stored.count() == stored.select(KEY).distinct().count() == 90
    assert {r["house_id"] for r in stored.where("created_at < '2025-01-06'").collect()} == set(range(60))
