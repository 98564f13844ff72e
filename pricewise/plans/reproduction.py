"""Do a run's stored model and the feature table still give the predictions recorded for it?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.operators.ledger import distinct_predictions
from pricewise.operators.linear import model_weights, weighted_sum
from pricewise.plans.features import FEATURE_ROWS_SQL, feature_rows
from pricewise.sources.tables import read_source

TOLERANCE = 1e-6


def reproduce_runs(preds: DataFrame, coefficients: DataFrame, features: DataFrame) -> DataFrame:
    """Per run: its predictions, those without a feature row, and those whose truth or prediction
    cannot be recomputed within ``TOLERANCE``.

    A run without a stored model has every prediction wrong.  A target other than the price or its
    logarithm fails the job.
    """
    target = F.col("target_col")
    truth = (
        F.when(target == recipe.LOG_PRICE, F.col(recipe.LOG_PRICE))
        .when(target == recipe.PRICE, F.col(recipe.PRICE))
        .otherwise(F.raise_error(F.concat(F.lit("unsupported target column: "), F.coalesce(target, F.lit("NULL")))).cast("double"))
    )
    found = features.select(*recipe.KEYS, *recipe.FEATURES, recipe.PRICE, recipe.LOG_PRICE, F.lit(True).alias("found"))
    stored = distinct_predictions(preds).select("run_id", "target_col", *recipe.KEYS, "y_true", "y_pred")
    rows = stored.join(found, recipe.KEYS, "left").join(model_weights(coefficients), "run_id", "left")

    def wrong(recorded: str, again: Column) -> Column:
        same = F.coalesce(F.abs(F.col(recorded) - again) <= TOLERANCE, F.lit(False))  # NaN is greater than any number
        return F.count_if(F.col("found") & ~same)

    counts = rows.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("found").isNull()).alias("n_without_features"),
        wrong("y_true", truth).alias("n_wrong_truth"),
        wrong("y_pred", weighted_sum("weights")).alias("n_wrong_prediction"),
    )
    return counts.withColumn("reproduced", F.expr("n_without_features + n_wrong_truth + n_wrong_prediction = 0"))


def reproduction_report(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each recorded run can be reproduced from the tables."""
    preds, coefficients = (read_source(spark, tables, name) for name in ("run_predictions", "model_coefficients"))
    return reproduce_runs(preds, coefficients, feature_rows(spark, tables))


def _reproduction_sql() -> str:
    weights = ", ".join(f"max(coefficient) FILTER (term = '{c}') AS k_{c}" for c in recipe.FEATURES)
    usable = " AND ".join(f"(k_{c} IS NULL OR (f.{c} IS NOT NULL AND NOT isnan(f.{c}::DOUBLE)))" for c in recipe.FEATURES)
    total = " + ".join(["intercept", *[f"coalesce(k_{c} * f.{c}, 0)" for c in recipe.FEATURES]])
    return f"""
WITH f AS ({FEATURE_ROWS_SQL}),
k AS (SELECT run_id, max(coefficient) FILTER (position = 0) AS intercept, {weights} FROM model_coefficients GROUP BY run_id),
r AS (
  SELECT p.run_id, f.house_id IS NOT NULL AS found, y_true, y_pred,
         CASE target_col WHEN 'log1p_medv' THEN f.log1p_medv ELSE f.medv END AS truth, CASE WHEN {usable} THEN {total} END AS prediction
  FROM (SELECT DISTINCT * FROM run_predictions) p LEFT JOIN f USING (run_date, house_id) LEFT JOIN k ON k.run_id = p.run_id
),
c AS (
  SELECT run_id, count(*) AS n_rows, count(*) FILTER (NOT found) AS n_without_features,
         count(*) FILTER (found AND NOT coalesce(abs(y_true - truth) <= {TOLERANCE}, false)) AS n_wrong_truth,
         count(*) FILTER (found AND NOT coalesce(abs(y_pred - prediction) <= {TOLERANCE}, false)) AS n_wrong_prediction
  FROM r GROUP BY run_id
)
SELECT *, n_without_features + n_wrong_truth + n_wrong_prediction = 0 AS reproduced FROM c
"""


REPRODUCTION_SQL = _reproduction_sql()
