"""The house snapshot: the static table daily samples are drawn from.

The snapshot is stored once as a Parquet table and rebuilt only when absent or forced.
Column names are trimmed and lower-cased and the target is named ``medv``; a snapshot
lacking any expected column is refused with the missing names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.operators.keyed import is_replaceable_output, table_exists

# Names a source may use for the price target before normalisation.
TARGET_ALIASES = ("target", "price")


@dataclass
class SnapshotLoad:
    frame: DataFrame
    n_rows: int
    columns: list[str]
    rebuilt: bool


def normalise_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names and name the target ``medv``."""
    names = [c.strip().lower() for c in df.columns]
    if recipe.PRICE not in names:
        names = [recipe.PRICE if n in TARGET_ALIASES else n for n in names]
    return df.toDF(*names)


def check_columns(df: DataFrame, expected: list[str] = recipe.SNAPSHOT_COLUMNS) -> None:
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise ValueError(f"snapshot is missing expected columns: {missing}")


def load_snapshot(spark: SparkSession, source: DataFrame, table_path: str, force_refresh: bool = False) -> SnapshotLoad:
    """Store the normalised snapshot at ``table_path`` (unless already stored) and read it."""
    rebuilt = False
    if force_refresh and not is_replaceable_output(spark, table_path, ".parquet"):
        raise FileExistsError(f"{table_path} holds files that are not a stored snapshot; not replacing it")
    if force_refresh or not table_exists(spark, table_path):
        frame = normalise_columns(source)
        check_columns(frame)
        keep = (["house_id"] if "house_id" in frame.columns else []) + recipe.SNAPSHOT_COLUMNS
        frame.select(*keep).write.mode("overwrite").parquet(table_path)
        rebuilt = True
    stored = spark.read.parquet(table_path)
    check_columns(stored)
    stats = stored.agg(F.count(F.lit(1)).alias("n")).first()
    return SnapshotLoad(stored, int(stats["n"]), stored.columns, rebuilt)
