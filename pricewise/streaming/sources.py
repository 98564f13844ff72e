"""The raw feed as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewise.plans.warehouse import RAW_SCHEMA


def raw_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream: Parquet files arriving in ``folder`` (optionally only those
    whose names match ``file_glob``), read with the raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream of one table, stored as a single file or as a folder of files."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return raw_stream(spark, path, None, max_files_per_trigger)
    return raw_stream(spark, location.getParent().toString(), location.getName(), max_files_per_trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query that stops by itself; its failure is raised here."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
