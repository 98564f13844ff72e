"""House-days that no model can be trained on are set aside until a complete correction arrives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import engineer_features, feature_table_columns, is_complete
from pricewise.operators.keyed import write_days
from pricewise.plans.warehouse import Warehouse
from pricewise.session import cut_lineage, fresh_workspace
from pricewise.sources.tables import read_source

NEEDED = sorted([*recipe.FEATURES, recipe.PRICE])


def quarantine_incomplete(wh: Warehouse, feed: DataFrame) -> dict:
    """Split the keys of ``feed`` into the ``quarantine`` table and the ``usable`` feature table.

    A key whose earliest version lacks a feature or the price is quarantined, with the missing columns
    and the time of its first complete version, if any.  ``usable`` holds the first complete version of
    every key that has one.  Returns the number of rows of both.

    Each key is grouped once.  The missing columns travel as bits of one number and the other values
    column by column, so that Spark aggregates by hash.
    """
    versions = engineer_features(feed, keep=["created_at"])
    bits = sum((F.when(is_complete([c]), 0).otherwise(1 << k) for k, c in enumerate(NEEDED)), F.lit(0))
    complete_at = F.when(is_complete(NEEDED), F.col("created_at"))
    values = [c for c in feature_table_columns() if c not in recipe.KEYS]
    by_key = versions.withColumns({"missing": bits, "complete_at": complete_at}).groupBy(*recipe.KEYS).agg(
        F.min("created_at").alias("arrived_at"),
        F.min_by("missing", "created_at").alias("missing"),
        F.min("complete_at").alias("released_at"),
        *[F.min_by(c, "complete_at").alias(c) for c in values],
    )
    by_key = cut_lineage(by_key)
    names = F.array_compact(F.array(*[F.when(F.col("missing").bitwiseAND(1 << k) > 0, F.lit(c)) for k, c in enumerate(NEEDED)]))
    incomplete = by_key.where("missing > 0").select(*recipe.KEYS, "arrived_at", names.alias("missing_columns"), "released_at")
    usable = by_key.where("released_at is not null").select(*feature_table_columns())
    return {"quarantined": write_days(incomplete, wh.path("quarantine"), "overwrite"), "usable": write_days(usable, wh.path("usable"), "overwrite")}


def quarantine_report(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantined house-days of the whole feed."""
    wh = Warehouse(spark, fresh_workspace(spark, "quarantine"), namespace=f"w{uuid.uuid4().hex[:8]}_")
    quarantine_incomplete(wh, read_source(spark, tables, "housing_raw"))
    return wh.read("quarantine")


def _quarantine_sql() -> str:
    missing = ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN '{c}' END" for c in NEEDED)
    return f"""
WITH raw AS (SELECT DISTINCT * FROM housing_raw),
v AS (
  SELECT *, rm * rm AS rm_sq, CASE WHEN tax > 0 AND NOT isnan(tax) THEN crim / tax END AS crime_tax_ratio,
         lstat * ptratio AS lstat_ptratio_interact, dis * rm AS dis_rm_interact, tax / 1000.0 AS tax_norm
  FROM raw
),
m AS (SELECT run_date, house_id, created_at, list_filter([{missing}], lambda x: x IS NOT NULL) AS missing_columns FROM v)
SELECT run_date, house_id, min(created_at) AS arrived_at, arg_min(missing_columns, created_at) AS missing_columns,
       min(created_at) FILTER (len(missing_columns) = 0) AS released_at
FROM m GROUP BY run_date, house_id HAVING len(arg_min(missing_columns, created_at)) > 0
"""


QUARANTINE_SQL = _quarantine_sql()
