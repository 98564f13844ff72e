"""Feature-layer reports over a folder of source tables.

The raw feed can repeat a load and correct a key in a later load.  The raw state keeps the
first version of each key (first write wins), and the feature rows derive from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import engineer_features, feature_table_columns
from pricewise.operators.frames import feature_moments, rolling_split, training_frame
from pricewise.operators.versions import first_version
from pricewise.sources.tables import range_scan, read_source

RAW_TABLE = "housing_raw"

# DuckDB statement of the feature rows: first version of every raw key, then the derived
# columns.  Used by the tests as an independent statement of the result.
FEATURE_ROWS_SQL = """
SELECT run_date, house_id, crim, zn, indus, chas, nox, rm, age, dis, rad, tax, ptratio, b, lstat,
       rm * rm AS rm_sq,
       CASE WHEN tax > 0 AND NOT isnan(tax) THEN crim / tax END AS crime_tax_ratio,
       lstat * ptratio AS lstat_ptratio_interact,
       dis * rm AS dis_rm_interact,
       tax / 1000.0 AS tax_norm,
       medv,
       ln(1 + medv) AS log1p_medv
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, house_id ORDER BY created_at) AS rn
  FROM housing_raw
) WHERE rn = 1
"""


def raw_state(spark: SparkSession, tables: str) -> DataFrame:
    """First-arriving version of every raw key (identical repeats collapse)."""
    return first_version(read_source(spark, tables, RAW_TABLE), recipe.KEYS)


def feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows of the raw state: keys, 13 raw features, 5 derived, medv, log1p_medv."""
    return engineer_features(raw_state(spark, tables))


TRAINING_FRAME_SQL = f"""
SELECT run_date, house_id, {", ".join(recipe.FEATURES)}, log1p_medv
FROM ({FEATURE_ROWS_SQL}) f
WHERE run_date IS NOT NULL AND house_id IS NOT NULL
  AND {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in recipe.FEATURES + ["log1p_medv"])}
"""


def complete_training_rows(spark: SparkSession, tables: str, target: str = recipe.LOG_PRICE) -> DataFrame:
    """Keys, the inferred 18 features and the target, complete rows only."""
    frame, _ = training_frame(feature_rows(spark, tables), target=target)
    return frame


def features_today(features: DataFrame, as_of: date | None = None) -> DataFrame:
    """Keys and the 18 features of the as-of day (today when not given), no target."""
    day = F.lit(as_of) if as_of is not None else F.current_date()
    return features.where(F.col("run_date") == day).select(*recipe.KEYS, *recipe.FEATURES)


def target_today(features: DataFrame, as_of: date | None = None) -> DataFrame:
    """Keys and the price target of the as-of day (today when not given)."""
    day = F.lit(as_of) if as_of is not None else F.current_date()
    return features.where(F.col("run_date") == day).select(*recipe.KEYS, recipe.PRICE)


def features_today_report(spark: SparkSession, tables: str, as_of: date = date(2026, 3, 29)) -> DataFrame:
    """Feature view of one day of the recorded feed."""
    return features_today(feature_rows(spark, tables), as_of)


def target_today_report(spark: SparkSession, tables: str, as_of: date = date(2026, 3, 29)) -> DataFrame:
    """Target view of one day of the recorded feed."""
    return target_today(feature_rows(spark, tables), as_of)


FEATURES_TODAY_SQL = f"""
SELECT run_date, house_id, {", ".join(recipe.FEATURES)}
FROM ({FEATURE_ROWS_SQL}) f WHERE run_date = DATE '2026-03-29'
"""

TARGET_TODAY_SQL = f"""
SELECT run_date, house_id, medv FROM ({FEATURE_ROWS_SQL}) f WHERE run_date = DATE '2026-03-29'
"""


def rolling_split_report(spark: SparkSession, tables: str, anchor: date = date(2026, 3, 2)) -> DataFrame:
    """Training / validation labels of the feature rows around a weekly anchor."""
    return rolling_split(feature_rows(spark, tables), anchor).select(*recipe.KEYS, "split")


ROLLING_SPLIT_SQL = f"""
SELECT run_date, house_id,
       CASE WHEN run_date <= DATE '2026-02-22' THEN 'train' ELSE 'valid' END AS split
FROM ({FEATURE_ROWS_SQL}) f
WHERE run_date BETWEEN DATE '2025-08-27' AND DATE '2026-03-01'
"""


def range_scan_report(
    spark: SparkSession,
    tables: str,
    start: date = date(2025, 9, 10),
    end: date = date(2025, 9, 20),
    columns: tuple[str, ...] = ("run_date", "house_id", "rm", "lstat", "medv", "created_at"),
) -> DataFrame:
    """Chosen raw columns for an inclusive day range, every stored row kept."""
    return range_scan(read_source(spark, tables, RAW_TABLE), start, end, list(columns))


RANGE_SCAN_SQL = """
SELECT run_date, house_id, rm, lstat, medv, created_at FROM housing_raw
WHERE run_date BETWEEN DATE '2025-09-10' AND DATE '2025-09-20'
"""


def standardized_features(features: DataFrame, anchor: date, target: str = recipe.LOG_PRICE) -> DataFrame:
    """Long table of z-scores of complete training and validation rows.

    Moments come from the complete training rows only (population deviation, 1 if zero).
    The moments are one feature-sized row, applied as literals, so no join is needed.
    """
    frame, cols = training_frame(features, target=target)
    labelled = rolling_split(frame, anchor)
    moments = feature_moments(labelled.where(F.col("split") == "train"), cols, ddof=0)
    z = labelled.select(
        *recipe.KEYS,
        "split",
        *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in moments.items()],
    )
    return z.unpivot([*recipe.KEYS, "split"], cols, "term", "z")


def standardize_report(spark: SparkSession, tables: str, anchor: date = date(2026, 3, 2)) -> DataFrame:
    """Standardised features around a weekly anchor."""
    return standardized_features(feature_rows(spark, tables), anchor)


def _standardize_sql() -> str:
    feats = recipe.FEATURES
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in feats + ["log1p_medv"])
    stats = ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in feats
    )
    unions = " UNION ALL ".join(
        f"SELECT run_date, house_id, split, '{c}' AS term, ({c} - m_{c}) / s_{c} AS z FROM lab, st" for c in feats
    )
    return f"""
WITH f AS ({FEATURE_ROWS_SQL}),
lab AS (
  SELECT *, CASE WHEN run_date <= DATE '2026-02-22' THEN 'train' ELSE 'valid' END AS split
  FROM f WHERE run_date BETWEEN DATE '2025-08-27' AND DATE '2026-03-01' AND {complete}
),
st AS (SELECT {stats} FROM lab WHERE split = 'train')
{unions}
"""


STANDARDIZE_SQL = _standardize_sql()
