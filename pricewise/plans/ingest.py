"""Daily ingest: raw feed -> keyed raw table -> feature table -> warehouse (bronze) table.

Every step finds its own work by looking at the target tables, so a rerun after a stop
resumes from what is stored and a repeated run changes nothing:

1. ``load_feed``          insert-ignore the feed into the raw table (first write wins);
2. ``backfill_raw``       fill every wholly missing day with that day's snapshot sample;
3. ``backfill_features``  derive and upsert features for days the feature table lacks;
4. ``incremental_sync``   copy feature rows from the warehouse's high-water day onward,
                          skipping keys it already has.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import engineer_features
from pricewise.functions.timestamps import timestamp_literal, utc_now
from pricewise.operators import days as day_ops
from pricewise.operators.keyed import insert_ignore, upsert, write_days
from pricewise.operators.sampling import assign_dense_ids, daily_sample
from pricewise.operators.versions import key_conflicts, latest_version
from pricewise.plans.warehouse import Warehouse, conform, rows_without_key
from pricewise.session import cut_lineage, fresh_workspace
from pricewise.sources import jdbc
from pricewise.sources.snapshot import load_snapshot
from pricewise.sources.tables import range_scan, read_source
from pricewise.streaming.sources import run_to_end, table_stream


def load_feed(wh: Warehouse, feed: DataFrame, start: date | None = None, end: date | None = None) -> dict:
    """Insert-ignore feed rows (optionally one day range) into the raw table."""
    rows = feed.select(*wh.schema("raw").fieldNames())
    if start is not None:
        rows = rows.where(F.col("run_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("run_date") <= F.lit(end))
    return insert_ignore(wh.spark, wh.path("raw"), rows, recipe.KEYS)


def load_new_files(wh: Warehouse, feed_path: str) -> dict:
    """Insert-ignore the feed files that arrived since the last call; earlier files are not read again.

    Progress is kept in the warehouse folder.  A stopped load goes on where it was.
    """
    loaded: list[dict] = []

    def load(batch: DataFrame, _: int) -> None:
        loaded.append(load_feed(Warehouse(batch.sparkSession, wh.root), batch))

    stream = table_stream(wh.spark, feed_path).writeStream.foreachBatch(load)
    run_to_end(stream.option("checkpointLocation", f"{wh.root}/progress/raw_feed").trigger(availableNow=True).start())
    return {name: sum(batch[name] for batch in loaded) for name in ("rows_inserted", "rows_ignored")}


def sample_days(spark: SparkSession, snapshot: DataFrame, days: DataFrame, n: int, seed: int) -> DataFrame:
    """Snapshot rows drawn for each day: ``min(n, N)`` distinct houses per day.

    Only the ids are numbered and drawn from; the drawn ones then fetch their values.
    """
    numbered = assign_dense_ids(snapshot.select("house_id"), ["house_id"])
    drawn = daily_sample(spark, numbered, days, n, seed).join(snapshot, "house_id")
    return drawn.select("run_date", "house_id", *recipe.SNAPSHOT_COLUMNS)


def backfill_raw(
    wh: Warehouse,
    snapshot: DataFrame,
    start: date,
    end: date,
    n: int = recipe.SAMPLE_SIZE,
    seed: int = recipe.SAMPLE_SEED,
    loaded_at: datetime | None = None,
) -> dict:
    """Fill every day of [start, end] without raw rows with that day's sample.

    Returns the audit: days checked, days filled, rows inserted, the first ten filled days
    and the load time stamped on the new rows.
    """
    spark = wh.spark
    loaded_at = loaded_at or utc_now()
    # Missing days are at most one row per calendar day of the range, so they are listed once.
    missing_days = sorted(r["run_date"] for r in day_ops.missing_days(spark, wh.days("raw"), start, end).collect())
    missing_list, n_missing = missing_days[:10], len(missing_days)
    inserted = 0
    if n_missing:
        missing = spark.createDataFrame([(day,) for day in missing_days], "run_date date")
        sample = sample_days(spark, snapshot, missing, n, seed).withColumn(
            "created_at", timestamp_literal(loaded_at)
        )
        inserted = insert_ignore(spark, wh.path("raw"), sample, recipe.KEYS)["rows_inserted"]
    return {
        "days_checked": max((end - start).days + 1, 0),
        "days_filled": n_missing,
        "rows_inserted": inserted,
        "first_filled_days": missing_list,
        "loaded_at": loaded_at,
    }


def backfill_features(wh: Warehouse, raw: DataFrame, start: date, end: date, raw_days: DataFrame | None = None, by_day: bool = False) -> dict:
    """Derive and upsert features for raw days in range that the feature table lacks.

    A day partly present in the feature table is not pending (gaps are found per day).  ``raw_days``
    saves a pass over ``raw`` when its days are known, ``by_day`` a shuffle when it is read from a keyed table.
    """
    spark = wh.spark
    present = raw if raw_days is None else raw_days
    pending = day_ops.pending_days(present, wh.days("features"), start, end)
    checked = day_ops.days_present(present, start, end).count()
    pending_days = sorted(r["run_date"] for r in pending.collect())
    pending_list, n_pending = pending_days[:10], len(pending_days)
    written = 0
    if n_pending:
        wanted = spark.createDataFrame([(day,) for day in pending_days], "run_date date")
        rows = engineer_features(raw.join(F.broadcast(wanted), "run_date", "left_semi"))
        written = upsert(spark, wh.path("features"), rows, recipe.KEYS, order_col=None, by_day=by_day)["rows_written"]
    return {
        "dates_checked": checked,
        "dates_missing": n_pending,
        "dates_filled": n_pending,
        "rows_written": written,
        "first_pending_days": pending_list,
    }


def incremental_sync(wh: Warehouse, source: DataFrame, start: date, end: date, by_day: bool = False) -> dict:
    """Copy source feature rows from the warehouse high-water day to ``end`` (inclusive).

    Keys already in the warehouse are skipped, and rows older than the high-water day are not
    looked at, so a row missed earlier or corrected later never arrives through this path.
    ``by_day`` saves a shuffle when ``source`` is read from a keyed table.
    """
    high_water = day_ops.high_water_mark(wh.days("bronze"), start).first()["high_water"]
    pulled = source.where((F.col("run_date") >= F.lit(high_water)) & (F.col("run_date") <= F.lit(end)))
    rows = pulled.select(*wh.schema("bronze").fieldNames())
    result = insert_ignore(wh.spark, wh.path("bronze"), rows, recipe.KEYS, order_col=None, by_day=by_day)
    pulled_rows = result["rows_inserted"] + result["rows_ignored"]
    return {
        "status": "synced" if pulled_rows else "noop",
        "high_water": high_water,
        "rows_pulled": pulled_rows,
        "rows_inserted": result["rows_inserted"],
    }


def sync_from_serving(
    wh: Warehouse, url: str, table: str, start: date, end: date, nan_safe: bool = False, properties: dict | None = None
) -> dict:
    """Bring the warehouse feature table up to date from a feature table in a database.

    Only days from the warehouse's high-water day on are read.  Returns the status ('noop' if
    nothing was pulled), the days read, the rows pulled and the rows then stored in the range.
    """
    wh.ensure(["bronze"])
    first = day_ops.high_water_mark(wh.days("bronze"), start).first()["high_water"]
    result = {"status": "noop", "rows_pulled": 0, "rows_inserted": 0}
    if first <= end:
        # Kept once: the database may change between two reads.
        rows = jdbc.range_scan(wh.spark, url, table, first, end, wh.schema("bronze"), nan_safe=nan_safe, properties=properties)
        result = incremental_sync(wh, cut_lineage(rows), start, end)
    stored = range_scan(wh.read("bronze"), start, end).count()
    return {**result, "start": first, "end": end, "rows_in_range": stored}


def load_batches(wh: Warehouse, name: str, batches: dict[str, DataFrame]) -> dict[str, dict]:
    """Load batches of differing layout into a table, in order; a stored key keeps its row.

    Columns are matched by name; those that a batch lacks are NULL.  A batch with any NULL key is
    refused whole and reported with its number of such rows; later batches still load.  Of rows
    that repeat a key within a batch one is stored.
    """
    wh.ensure()
    reports = {}
    for label, batch in batches.items():
        rows = conform(batch, wh.schema(name))
        lacking = rows_without_key(rows, recipe.KEYS)
        if lacking:
            reports[label] = {"status": "refused", "rows_without_key": lacking}
        else:
            loaded = insert_ignore(wh.spark, wh.path(name), rows.dropDuplicates(recipe.KEYS), recipe.KEYS, order_col=None)
            reports[label] = {"status": "loaded", **loaded}
    return reports


def daily_ingest(
    wh: Warehouse,
    feed: DataFrame | str,
    snapshot: DataFrame,
    start: date = recipe.FEED_START,
    end: date = recipe.FEED_END,
    n: int = recipe.SAMPLE_SIZE,
    seed: int = recipe.SAMPLE_SEED,
    loaded_at: datetime | None = None,
    sync: bool = True,
) -> dict:
    """Bring raw, features and the warehouse up to date, in that order.

    Of a ``feed`` given by its path only new files are read, with all their days; of a DataFrame all
    rows from ``start`` to ``end`` are compared with the raw table.
    """
    created = wh.ensure(["raw", "features", "bronze"])
    loaded = load_new_files(wh, feed) if isinstance(feed, str) else load_feed(wh, feed, start, end)
    filled = backfill_raw(wh, snapshot, start, end, n, seed, loaded_at)
    featured = backfill_features(wh, wh.read("raw"), start, end, wh.days("raw"), by_day=True)
    synced = incremental_sync(wh, wh.read("features"), start, end, by_day=True) if sync else {"status": "skipped"}
    return {"tables": created, "feed": loaded, "raw": filled, "features": featured, "sync": synced}


def repair_feature_days(wh: Warehouse, feed: DataFrame) -> dict:
    """Recompute whole feature days whose raw keys received corrections.

    Repair days are days with a key that arrived in two or more versions.  Every key of such
    a day is rebuilt from its latest version and the days are overwritten as a whole; other days
    are not touched.
    """
    days = cut_lineage(key_conflicts(feed, recipe.KEYS, recipe.SNAPSHOT_COLUMNS).select("run_date").distinct())
    n_days = days.count()
    if n_days:
        # At most one row per calendar day: broadcast.
        latest = latest_version(feed.join(F.broadcast(days), "run_date", "left_semi"), recipe.KEYS)
        write_days(latest, wh.path("features"), "overwrite", derive=engineer_features)
    return {"days_repaired": n_days, "days": days}


# Reports over a folder of source tables -------------------------------------------------

RAW_TABLE = "housing_raw"
SNAPSHOT_TABLE = "house_snapshot"


def missing_days_report(spark: SparkSession, tables: str, start: date = recipe.FEED_START, end: date = recipe.FEED_END) -> DataFrame:
    """Calendar days of the range on which the raw feed has no row."""
    return day_ops.missing_days(spark, read_source(spark, tables, RAW_TABLE), start, end)


MISSING_DAYS_SQL = """
SELECT d::DATE AS run_date
FROM generate_series(DATE '2025-01-01', DATE '2026-03-31', INTERVAL 1 DAY) g(d)
WHERE d::DATE NOT IN (SELECT DISTINCT run_date FROM housing_raw WHERE run_date IS NOT NULL)
"""


def pending_days_report(spark: SparkSession, tables: str, start: date = date(2025, 10, 1), end: date = recipe.FEED_END) -> DataFrame:
    """Days with raw rows and no published score, within the range."""
    return day_ops.pending_days(read_source(spark, tables, RAW_TABLE), read_source(spark, tables, "housing_scores"), start, end)


PENDING_DAYS_SQL = """
SELECT DISTINCT run_date FROM housing_raw
WHERE run_date BETWEEN DATE '2025-10-01' AND DATE '2026-03-31'
  AND run_date NOT IN (SELECT DISTINCT run_date FROM housing_scores)
"""


def load_audit_report(spark: SparkSession, tables: str, start: date = recipe.FEED_START, end: date = recipe.FEED_END) -> DataFrame:
    """What the raw feed holds for a day range."""
    return day_ops.load_audit(spark, read_source(spark, tables, RAW_TABLE), start, end)


LOAD_AUDIT_SQL = """
WITH cal AS (SELECT d::DATE AS run_date FROM generate_series(DATE '2025-01-01', DATE '2026-03-31', INTERVAL 1 DAY) g(d)),
r AS (SELECT * FROM housing_raw WHERE run_date BETWEEN DATE '2025-01-01' AND DATE '2026-03-31'),
miss AS (SELECT run_date FROM cal WHERE run_date NOT IN (SELECT run_date FROM r))
SELECT DATE '2025-01-01' AS start_dt, DATE '2026-03-31' AS end_dt,
       (SELECT count(*) FROM (SELECT DISTINCT run_date, house_id FROM r))::BIGINT AS rows_present,
       (SELECT count(*) FROM cal)::BIGINT AS days_checked,
       (SELECT count(DISTINCT run_date) FROM r)::BIGINT AS days_with_rows,
       ((SELECT count(*) FROM cal) - (SELECT count(DISTINCT run_date) FROM r))::BIGINT AS days_missing,
       (SELECT coalesce(list(run_date ORDER BY run_date), []) FROM (SELECT run_date FROM miss ORDER BY run_date LIMIT 10)) AS missing_preview
"""


def _day_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, tables, name).select("run_date") for name in ("housing_raw", "housing_scores", "run_predictions")}


def high_water_report(spark: SparkSession, tables: str, start: date = recipe.FEED_START) -> DataFrame:
    """Latest loaded day of each day-keyed table."""
    return day_ops.high_water_marks(_day_tables(spark, tables), start)


HIGH_WATER_SQL = """
SELECT 'housing_raw' AS relation, coalesce(max(run_date), DATE '2025-01-01') AS high_water FROM housing_raw
UNION ALL SELECT 'housing_scores', coalesce(max(run_date), DATE '2025-01-01') FROM housing_scores
UNION ALL SELECT 'run_predictions', coalesce(max(run_date), DATE '2025-01-01') FROM run_predictions
"""


def daily_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows for the five latest days of each day-keyed table."""
    return day_ops.daily_coverage(_day_tables(spark, tables))


DAILY_COVERAGE_SQL = """
SELECT relation, run_date, n_rows FROM (
  SELECT relation, run_date, n_rows, row_number() OVER (PARTITION BY relation ORDER BY run_date DESC) AS rn
  FROM (
    SELECT 'housing_raw' AS relation, run_date, count(*)::BIGINT AS n_rows FROM housing_raw GROUP BY run_date
    UNION ALL SELECT 'housing_scores', run_date, count(*)::BIGINT FROM housing_scores GROUP BY run_date
    UNION ALL SELECT 'run_predictions', run_date, count(*)::BIGINT FROM run_predictions GROUP BY run_date
  )
) WHERE rn <= 5
"""


def raw_key_conflicts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Raw keys that arrived in more than one version, with the columns that changed."""
    return key_conflicts(read_source(spark, tables, RAW_TABLE), recipe.KEYS, recipe.SNAPSHOT_COLUMNS)


def _conflicts_sql() -> str:
    cols = sorted(recipe.SNAPSHOT_COLUMNS)
    differs = ", ".join(
        f"CASE WHEN count(DISTINCT coalesce(CAST({c} AS VARCHAR), '<null>')) > 1 THEN '{c}' END" for c in cols
    )
    return f"""
SELECT run_date, house_id, count(DISTINCT created_at)::BIGINT AS n_versions,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       list_filter([{differs}], lambda x: x IS NOT NULL) AS changed_columns
FROM housing_raw GROUP BY run_date, house_id HAVING count(DISTINCT created_at) > 1
"""


RAW_KEY_CONFLICTS_SQL = _conflicts_sql()


def insert_ignore_report(spark: SparkSession, tables: str) -> DataFrame:
    """Load the whole raw feed into an empty keyed table (first write wins) and read it back."""
    wh = Warehouse(spark, fresh_workspace(spark, "insert-ignore"))
    wh.ensure(["raw"])
    load_feed(wh, read_source(spark, tables, RAW_TABLE))
    return wh.read("raw")


INSERT_IGNORE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, house_id ORDER BY created_at) AS rn FROM housing_raw
) WHERE rn = 1
"""


def snapshot_report(spark: SparkSession, tables: str) -> DataFrame:
    """The house snapshot with normalised, checked column names, stored as a table."""
    wh_root = fresh_workspace(spark, "snapshot")
    loaded = load_snapshot(spark, read_source(spark, tables, SNAPSHOT_TABLE), f"{wh_root}/public/house_snapshot")
    return loaded.frame


SNAPSHOT_SQL = "SELECT house_id, crim, zn, indus, chas, nox, rm, age, dis, rad, tax, ptratio, b, lstat, medv FROM house_snapshot"


def daily_sample_report(
    spark: SparkSession,
    tables: str,
    start: date = date(2026, 3, 1),
    end: date = date(2026, 3, 31),
    n: int = recipe.SAMPLE_SIZE,
    seed: int = recipe.SAMPLE_SEED,
) -> DataFrame:
    """A repeatable sample of snapshot houses for each day of a range."""
    days = day_ops.calendar(spark, start, end)
    return sample_days(spark, read_source(spark, tables, SNAPSHOT_TABLE), days, n, seed)


def entity_id_report(spark: SparkSession, tables: str, run_date: date = recipe.FEED_END) -> DataFrame:
    """Snapshot houses numbered from 0 by house_id and stamped with a run date."""
    numbered = assign_dense_ids(read_source(spark, tables, SNAPSHOT_TABLE).select("house_id"), ["house_id"])
    return numbered.select("house_id", "entity_id", F.lit(run_date).alias("run_date"))


ENTITY_ID_SQL = """
SELECT house_id, (row_number() OVER (ORDER BY house_id) - 1)::BIGINT AS entity_id, DATE '2026-03-31' AS run_date
FROM house_snapshot
"""


def backfill_raw_report(
    spark: SparkSession,
    tables: str,
    start: date = recipe.FEED_START,
    end: date = recipe.FEED_END,
    n: int = recipe.SAMPLE_SIZE,
    seed: int = recipe.SAMPLE_SEED,
) -> DataFrame:
    """Load the feed into a fresh raw table, fill its missing days, return the filled rows."""
    wh = Warehouse(spark, fresh_workspace(spark, "backfill-raw"))
    wh.ensure(["raw"])
    load_feed(wh, read_source(spark, tables, RAW_TABLE))
    audit = backfill_raw(wh, read_source(spark, tables, SNAPSHOT_TABLE), start, end, n, seed)
    stamp = timestamp_literal(audit["loaded_at"])
    return wh.read("raw").where(F.col("created_at") == stamp).drop("created_at")


def daily_ingest_report(
    spark: SparkSession,
    tables: str,
    start: date = recipe.FEED_START,
    end: date = recipe.FEED_END,
) -> DataFrame:
    """Run the daily ingest into an empty warehouse and return the warehouse table."""
    wh = Warehouse(spark, fresh_workspace(spark, "daily-ingest"))
    daily_ingest(wh, read_source(spark, tables, RAW_TABLE), read_source(spark, tables, SNAPSHOT_TABLE), start, end)
    return wh.read("bronze")
