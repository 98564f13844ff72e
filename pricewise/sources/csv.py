"""Labelled measurement tables as CSV with a header.

Reading uses an explicit schema (no inference pass over the data): an id column, the
measures as doubles and the label as an integer.  NULL is written as an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def labelled_schema(measures: Sequence[str], label: str, id_col: str | None = "sample_id") -> T.StructType:
    fields = [T.StructField(id_col, T.LongType())] if id_col else []
    fields += [T.StructField(m, T.DoubleType()) for m in measures]
    fields.append(T.StructField(label, T.IntegerType()))
    return T.StructType(fields)


def write_labelled_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


def read_labelled_csv(spark: SparkSession, path: str, measures: Sequence[str], label: str, id_col: str | None = "sample_id") -> DataFrame:
    """Read a labelled CSV; the label column is separated from the measures by name."""
    return spark.read.schema(labelled_schema(measures, label, id_col)).option("header", True).csv(path)
