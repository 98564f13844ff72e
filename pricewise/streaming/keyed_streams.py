"""Structured Streaming loads of the raw feed into keyed tables.

Each micro-batch is merged into a keyed Parquet table with ``foreachBatch``: only the buckets
that a batch touches are rebuilt (their stored rows plus the batch, one version per key).  The
merge keeps the
version with the earliest (insert-ignore) or latest (upsert) ``created_at`` of each key, so
the result does not depend on batch boundaries or arrival order and no row is ever dropped
as late: there is no watermark, the table itself is the state.

Replaying a batch after a failure rewrites the same buckets with the same rows, so together
with the query checkpoint a restart resumes without loss or repetition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricewise import recipe
from pricewise.functions.features import engineer_features, feature_table_columns
from pricewise.operators.keyed import read_table, rebuild
from pricewise.operators.versions import first_version, latest_version
from pricewise.plans.warehouse import FEATURE_SCHEMA, RAW_SCHEMA
from pricewise.session import fresh_workspace
from pricewise.sources.tables import source_path
from pricewise.streaming.sources import run_to_end, table_stream

# Feature rows plus the raw created_at of the version they derive from.
FEATURE_STATE_SCHEMA = T.StructType(FEATURE_SCHEMA.fields + [T.StructField("created_at", T.TimestampType())])


def _merge_into(table_path: str, pick: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that rebuilds the touched buckets of ``table_path``."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        incoming = batch.persist()
        try:
            rebuild(batch.sparkSession, table_path, incoming, recipe.KEYS, lambda stored, new: pick(stored.unionByName(new)))
        finally:
            incoming.unpersist()

    return merge


def keep_first_versions(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the earliest-created version of every key of the stream in ``table_path``."""
    merge = _merge_into(table_path, lambda df: first_version(df, recipe.KEYS))
    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def keep_latest_features(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each key's feature row derived from its latest-created raw version.

    The stored rows carry the raw ``created_at`` of the version they derive from, so an
    older version arriving later never overwrites a newer one.
    """

    def pick(df: DataFrame) -> DataFrame:
        return latest_version(df, recipe.KEYS)

    def prepare(batch: DataFrame) -> DataFrame:
        return engineer_features(latest_version(batch, recipe.KEYS), keep=["created_at"])

    merge = _merge_into(table_path, pick)
    stream = feed.writeStream.foreachBatch(lambda batch, epoch: merge(prepare(batch), epoch))
    writer = stream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reports over a folder of source tables -------------------------------------------------


def stream_first_versions_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the raw feed into a keyed table that keeps each key's first version."""
    work = fresh_workspace(spark, "stream-raw")
    table = f"{work}/raw"
    feed = table_stream(spark, source_path(tables, "housing_raw"))
    run_to_end(keep_first_versions(feed, table, f"{work}/_checkpoint"))
    return read_table(spark, table, RAW_SCHEMA)


def stream_latest_features_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the raw feed into a feature table that follows each key's latest version."""
    work = fresh_workspace(spark, "stream-features")
    table = f"{work}/features"
    feed = table_stream(spark, source_path(tables, "housing_raw"))
    run_to_end(keep_latest_features(feed, table, f"{work}/_checkpoint"))
    return read_table(spark, table, FEATURE_STATE_SCHEMA).select(*feature_table_columns())
