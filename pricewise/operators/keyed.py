"""Keyed writes on Parquet tables that are cut by day and by buckets of the key.

Plain Parquet has no MERGE, so both write rules are expressed as joins:

- insert-ignore (first write wins): keep the incoming keys the table lacks and add them;
- upsert (last write wins): rebuild only the buckets that hold incoming keys.  Their other rows are
  carried over, incoming rows replace their keys.

A table is a folder with two parts.  ``data`` holds one folder per write, partitioned by day and
bucket.  ``writes`` lists for each write the buckets that it added rows to or replaced.  Stored files
are never changed: a write counts from the moment its one file in this list is in place.  Readers see
all of a write or nothing of it, also while it runs, and a stopped write never comes back.  One job at
a time may write to a table.

Writes go through a rebalance on day and bucket: adaptive execution splits a day that holds
a large share of all rows over several tasks and merges small days, so files stay sized
without a skewed task.  Rows that are copied from one keyed table into new buckets of another lie by
day already and are not shuffled.  Rows that may repeat a key are reduced to its first version where
that rebalance puts them, and stored keys are compared before it, so values are shuffled once.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.operators.versions import first_version, latest_version
from pricewise.session import cut_lineage

# Session setting: into how many buckets tables created from now on cut a day.  A bucket should
# hold about 1 GB; small tables need only one.
BUCKETS_SETTING = "pricewise.buckets"

# A bucket with more incoming rows than this is dealt over several tasks by its keys.
TASK_ROWS = 1_000_000

Derive = Callable[[DataFrame, list[str]], DataFrame]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_replaceable_output(spark: SparkSession, path: str, suffix: str) -> bool:
    """True when ``path`` is absent or holds only Spark output files of type ``suffix``,
    compressed or not (plus Spark's commit markers and checksums), so overwriting it cannot remove anything
    else a user put there."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return True
    if not fs.getFileStatus(hadoop_path).isDirectory():
        return False
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            if name == "_temporary":  # left by a write that was stopped
                continue
            return False
        if name.startswith(("_SUCCESS", "._SUCCESS")) or (name.startswith(("part-", ".part-")) and (suffix in name or name.endswith(".crc"))):
            continue
        return False
    return True


def _writes_schema(day_col: str) -> str:
    return f"number bigint, write string, replaces boolean, parts int, buckets int, {day_col} date, bucket int, n_rows bigint"


def current_parts(spark: SparkSession, path: str, day_col: str = "run_date") -> list[Row]:
    """What makes up a table now: a row per write, day and bucket that no later write replaced.

    The list holds no row data, so it stays small enough for the driver.
    """
    writes = f"{path}/writes"
    if not table_exists(spark, writes):
        return []
    last = F.max(F.when(F.col("replaces"), F.col("number"))).over(Window.partitionBy(day_col, "bucket"))
    listed = spark.read.schema(_writes_schema(day_col)).parquet(writes).withColumn("last", last)
    return listed.where("last is null or number >= last").drop("last").collect()


def stored_days(spark: SparkSession, path: str, day_col: str = "run_date") -> DataFrame:
    """(day, n_rows) of every day with rows, taken from the list of writes: no data file is opened."""
    counts: dict = defaultdict(int)
    for part in current_parts(spark, path, day_col):
        counts[part[day_col]] += part["n_rows"]
    return spark.createDataFrame([c for c in counts.items() if c[1]], f"{day_col} date, n_rows bigint")


def unused_writes(spark: SparkSession, path: str, day_col: str = "run_date") -> list[str]:
    """Folders of writes that were stopped or wholly replaced, for the store's retention job.

    Nothing here deletes them, as running queries may still read them.  A write that is running
    now is listed too.
    """
    used = {f"write={part['write']}" for part in current_parts(spark, path, day_col)}
    files, data = _folder(spark, f"{path}/data")
    found = [status.getPath() for status in files.listStatus(data)] if files.exists(data) else []
    return sorted(folder.toString() for folder in found if folder.getName() not in used)


def _folder(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _read_parts(spark: SparkSession, path: str, parts: list[Row], schema: T.StructType | None, day_col: str) -> DataFrame:
    """The rows of some parts of a table; writes that are still whole are read as one folder."""
    by_write, folders = defaultdict(list), []
    for part in parts:
        by_write[part["write"]].append(part)
    for write, own in by_write.items():
        folder = f"{path}/data/write={write}"
        whole = len(own) == own[0]["parts"]
        folders += [folder] if whole else [f"{folder}/{day_col}={p[day_col]}/bucket={p['bucket']}" for p in own if p["n_rows"]]
    if not folders and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", f"{path}/data")
    if schema is None:
        return reader.parquet(*folders).drop("write", "bucket")
    places = [T.StructField("write", T.StringType()), T.StructField("bucket", T.IntegerType())]
    return reader.schema(T.StructType([*schema.fields, *places])).parquet(*folders).select(*schema.fieldNames())


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, day_col: str = "run_date") -> DataFrame:
    """Read a keyed or plain Parquet table in ``schema`` order, or an empty frame of ``schema`` when absent.

    Giving the schema skips inference, so a table created empty reads back as empty.  Rows of a keyed
    table are those that it holds at this call, whatever is written before they are used.
    """
    parts = current_parts(spark, path, day_col)
    if parts:
        return _read_parts(spark, path, parts, schema, day_col)
    if table_exists(spark, path):
        if schema is None:
            return spark.read.parquet(path)
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if schema is None:
        raise FileNotFoundError(f"table not found: {path}")
    return spark.createDataFrame([], schema)


def current_rows_sql(spark: SparkSession, path: str, schema: T.StructType, day_col: str = "run_date") -> str:
    """A SELECT of the rows that a keyed table holds whenever it is run, for stored views."""
    if not current_parts(spark, path, day_col):  # a view needs files to read the columns from
        columns = T.StructType([f for f in schema.fields if f.name != day_col])
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/data/write=0/{day_col}=1970-01-01/bucket=0")
        _list_write(spark, path, [], day_col)
    return f"""
SELECT {", ".join(f"`{name}`" for name in schema.fieldNames())}
FROM parquet.`{path}/data` JOIN (
  SELECT write, {day_col}, bucket FROM (
    SELECT *, max(CASE WHEN replaces THEN number END) OVER (PARTITION BY {day_col}, bucket) AS last FROM parquet.`{path}/writes`
  ) WHERE last IS NULL OR number >= last
) USING (write, {day_col}, bucket)"""


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _bucket_count(spark: SparkSession, parts: list[Row]) -> int:
    """A table keeps the number of buckets that it was created with."""
    return parts[0]["buckets"] if parts else int(spark.conf.get(BUCKETS_SETTING, "1"))


def _list_write(spark: SparkSession, path: str, parts: list[tuple], day_col: str) -> None:
    """Put a write in force: one file, so all of it counts at once."""
    spark.createDataFrame(parts, _writes_schema(day_col)).coalesce(1).write.mode("append").parquet(f"{path}/writes")


def _write(
    rows: DataFrame,
    path: str,
    before: list[Row],
    keys: Sequence[str],
    day_col: str,
    replaces: bool,
    whole_days: bool = False,
    by_day: bool = False,
    derive: Derive | None = None,
) -> int:
    """Store ``rows`` as one write to the table made up of ``before``; returns their number.

    With ``replaces`` they take the place of all rows of the buckets, or ``whole_days``, they lie in.
    Rows that lie ``by_day`` are written where they are.
    """
    spark = rows.sparkSession
    files, table = _folder(spark, path)
    if not before and files.exists(table) and any(s.getPath().getName() not in ("data", "writes") for s in files.listStatus(table)):
        raise ValueError(f"not a keyed table: {path}")
    number, buckets = max((p["number"] for p in before), default=0) + 1, _bucket_count(spark, before)
    write = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    folder = f"{path}/data/write={write}"
    placed = rows.withColumn("bucket", _bucket([k for k in keys if k != day_col], buckets))
    placed = placed if by_day else placed.hint("rebalance", day_col, "bucket")
    placed = derive(placed, ["bucket"]) if derive else placed
    placed.write.partitionBy(day_col, "bucket").option("compression", "zstd").parquet(folder)
    written = spark.read.schema(f"{day_col} date, bucket int").parquet(folder)  # counted from the files' footers
    counts = {(r[0], r[1]): r[2] for r in written.groupBy(day_col, "bucket").count().collect()}
    if whole_days:
        counts = {(day, k): counts.get((day, k), 0) for day in {day for day, _ in counts} for k in range(buckets)}
    if counts:
        listed = [(number, write, replaces, len(counts), buckets, day, bucket, n) for (day, bucket), n in counts.items()]
        _list_write(spark, path, listed, day_col)
    return sum(counts.values())


def write_days(
    df: DataFrame, path: str, mode: str, day_col: str = "run_date", keys: Sequence[str] = ("house_id",), derive: Derive | None = None
) -> int:
    """Write rows of a keyed table as they are: mode 'append' adds them, 'overwrite' replaces the
    whole days that they hold.  Returns their number.

    ``derive`` turns ``df`` into the table's rows after the shuffle, which then carries no computed
    columns.  It gets the rows and the names of columns to keep, and works row by row.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode: {mode}")
    replaces = mode == "overwrite"
    return _write(df, path, current_parts(df.sparkSession, path, day_col), keys, day_col, replaces, whole_days=replaces, derive=derive)


def _received(before: list[Row], incoming: DataFrame, keys: Sequence[str], day_col: str, *more: Column) -> dict[tuple, Row]:
    """For each day and bucket with incoming rows their number ``n_rows``, and what ``more`` aggregates."""
    bucket = _bucket([k for k in keys if k != day_col], _bucket_count(incoming.sparkSession, before))
    counted = incoming.groupBy(day_col, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"), *more)
    return {(r[0], r[1]): r for r in counted.collect()}


def _touched(before: list[Row], received: dict[tuple, Row], day_col: str) -> list[Row]:
    """The parts of a table in which incoming keys can lie."""
    return [p for p in before if (p[day_col], p["bucket"]) in received]


def _not_stored(incoming: DataFrame, stored: DataFrame, touched: list[Row], keys: Sequence[str], day_col: str) -> DataFrame:
    """The incoming rows whose keys are not in ``stored``, the rows of the ``touched`` parts.

    Only keys are shuffled to tell which are new, so a feed that is mostly stored already moves few bytes.
    """
    parts = incoming.sparkSession.createDataFrame([*{(p[day_col], p["bucket"]) for p in touched}], f"{day_col} date, bucket int")
    placed = incoming.withColumn("bucket", _bucket([k for k in keys if k != day_col], touched[0]["buckets"]))
    elsewhere, compared = (
        placed.join(F.broadcast(parts), [day_col, "bucket"], how).select(*incoming.columns) for how in ("left_anti", "left_semi")
    )
    new = cut_lineage(compared.select(*keys).distinct().join(stored.select(*keys), list(keys), "left_anti"))
    if new.isEmpty():
        return elsewhere
    new = new.select(*[F.col(k).alias(f"new_{k}") for k in keys])
    return elsewhere.unionByName(compared.join(new, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys], "left_semi"))


def _first_by_day(
    rows: DataFrame, received: dict[tuple, Row], buckets: int, keys: Sequence[str], order_col: str, day_col: str
) -> DataFrame:
    """The first version of every key, lying by day and bucket; ``received`` also has each bucket's ``n_keys``.

    One shuffle serves both.  A large bucket is dealt over several tasks by key.  Copies meet only after
    the shuffle, so where a bucket has very many they are first combined within each task.
    """
    if any(r["n_rows"] - r["n_keys"] > max(TASK_ROWS, r["n_rows"] // 4) for r in received.values()):
        rows = first_version(rows, keys, order_col)
    columns, houses = rows.columns, [k for k in keys if k != day_col]
    large = [(*place, r["n_rows"] // TASK_ROWS + 1) for place, r in received.items() if r["n_rows"] > TASK_ROWS]
    shares = rows.sparkSession.createDataFrame(large, f"{day_col} date, bucket int, shares int")
    placed = rows.withColumn("bucket", _bucket(houses, buckets)).join(F.broadcast(shares), [day_col, "bucket"], "left")
    placed = placed.withColumn("share", F.pmod(F.hash(*houses), F.coalesce("shares", F.lit(1)))).drop("shares")
    place = [day_col, "bucket", "share"]
    return first_version(placed.hint("rebalance", *place), [*place, *houses], order_col).select(*columns)


def insert_ignore(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order_col: str | None = "created_at",
    day_col: str = "run_date",
    by_day: bool = False,
) -> dict:
    """Add the incoming keys the table lacks (first write wins); returns counts.

    The earliest incoming version of a key is kept; without ``order_col`` incoming keys must be
    unique.  Only buckets that incoming rows touch are compared.  ``by_day`` says that ``incoming`` is
    read from a keyed table; where nothing is to be compared, its rows are then copied without a shuffle.
    """
    before = current_parts(spark, path, day_col)
    n_keys = F.approx_count_distinct(F.xxhash64(*keys)).alias("n_keys")
    received = _received(before, incoming, keys, day_col, *([n_keys] if order_col else []))
    if not received:
        return {"rows_inserted": 0, "rows_ignored": 0}
    touched, new_rows = _touched(before, received, day_col), incoming
    if touched:
        stored = _read_parts(spark, path, touched, incoming.schema, day_col)
        new_rows = _not_stored(incoming, stored, touched, keys, day_col)
    if order_col:
        new_rows = _first_by_day(new_rows, received, _bucket_count(spark, before), keys, order_col, day_col)
    by_day = bool(order_col) or (by_day and not touched)
    inserted = _write(new_rows, path, before, keys, day_col, replaces=False, by_day=by_day)
    return {"rows_inserted": inserted, "rows_ignored": sum(r["n_rows"] for r in received.values()) - inserted}


def rebuild(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    day_col: str = "run_date",
    by_day: bool = False,
) -> int:
    """Replace the buckets that incoming rows touch by ``combine(their stored rows, incoming)``;
    returns the number of rows written.  Other buckets are neither read nor written.  With ``by_day``
    the combined rows still lie by day where no stored ones are touched."""
    before = current_parts(spark, path, day_col)
    received = _received(before, incoming, keys, day_col)
    if not received:
        return 0
    touched = _touched(before, received, day_col)
    stored = _read_parts(spark, path, touched, incoming.schema, day_col)
    return _write(combine(stored, incoming), path, before, keys, day_col, replaces=True, by_day=by_day and not touched)


def upsert(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order_col: str | None = "created_at",
    day_col: str = "run_date",
    by_day: bool = False,
) -> dict:
    """Replace every non-key column of incoming keys and add new keys (last write wins).

    Each key takes its latest incoming version; without ``order_col`` incoming keys must be unique.
    Only buckets with incoming rows are rewritten.  Returns the number of rows written into them.
    ``by_day`` is as in ``insert_ignore``.
    """

    def replace(stored: DataFrame, rows: DataFrame) -> DataFrame:
        latest = latest_version(rows, keys, order_col) if order_col else rows
        return stored.join(latest.select(*keys), list(keys), "left_anti").unionByName(latest)

    return {"rows_written": rebuild(spark, path, incoming, keys, replace, day_col, by_day and not order_col)}
