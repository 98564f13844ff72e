"""Scoring: batch prediction with the champion, stored formula views and daily publishing.

Scoring is a scan and a projection: the model is ~19 coefficients read once on the driver
and inlined as literals, so no join, shuffle or Python runs per row.  Publishing upserts the
scores into the published-scores table, then the serving table, then exports.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import feature_table_columns
from pricewise.functions.timestamps import timestamp_literal, utc_now
from pricewise.operators import ledger as ledger_ops
from pricewise.operators.keyed import current_rows_sql, write_days
from pricewise.operators.linear import LinearModel, prediction_column, prediction_sql
from pricewise.plans.features import FEATURE_ROWS_SQL, feature_rows
from pricewise.plans.ledger import Ledger
from pricewise.plans.publishing import deliver, publish
from pricewise.plans.runs import score_freshness
from pricewise.plans.warehouse import Warehouse
from pricewise.session import fresh_workspace
from pricewise.sources.export import export_table, read_export
from pricewise.sources.tables import range_scan, read_source


def batch_predict(features: DataFrame, model: LinearModel, run_id: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Predictions of a stored linear model for feature rows of a day range (model's scale)."""
    rows = range_scan(features, start, end)
    return rows.select(*recipe.KEYS, F.lit(run_id).alias("run_id"), prediction_column(model).alias("y_pred"))


def champion_scores(
    features: DataFrame, ledger: Ledger, start: date | None, end: date | None, now: datetime, champion: dict | None = None
) -> DataFrame:
    """Score a day range with ``champion``, by default the active one, in the published-scores layout.

    Log-target models give y_pred_log1p and predicted_medv = exp(p) - 1; price-target models
    leave y_pred_log1p NULL.  Other targets fail the job.
    """
    champ = champion or ledger.active_champion()
    model = ledger.model(champ["run_id"])
    target = champ["target_col"]
    if target not in recipe.TARGETS:
        raise ValueError(f"unsupported target column: {target}")
    p = prediction_column(model)
    log_pred = p if target == recipe.LOG_PRICE else F.lit(None).cast("double")
    price_pred = F.expm1(p) if target == recipe.LOG_PRICE else p
    return range_scan(features, start, end).select(
        *recipe.KEYS,
        F.lit(champ["run_id"]).alias("champion_run_id"),
        F.lit(champ["model_name"]).alias("model_name"),
        F.lit(target).alias("target_col"),
        log_pred.alias("y_pred_log1p"),
        price_pred.alias("predicted_medv"),
        timestamp_literal(now).alias("created_at"),
    )


def score_and_publish(
    wh: Warehouse,
    ledger: Ledger,
    features: DataFrame,
    start: date,
    end: date,
    now: datetime | None = None,
    serving=None,
    export_base: str | None = None,
    champion: dict | None = None,
) -> dict:
    """Score [start, end] with ``champion``, by default the active one, and upsert gold, then serving, then export.

    Without rows to score nothing is published, but ``serving``, an optional JDBC target with an
    ``upsert(df)`` method, still gets what earlier runs failed to deliver.  ``export_base`` turns on
    CSV and Parquet exports of gold.
    """
    now = now or utc_now()
    scores = champion_scores(features, ledger, start, end, now, champion)
    if scores.isEmpty():
        delivered = deliver(wh, serving) if serving is not None else None
        return {"rows_scored": 0, "rows_null_prediction": 0, "gold": None, "serving": delivered, "exports": []}
    result = publish(wh, scores, start, end, now, serving)
    exports = []
    if export_base is not None:
        gold = wh.read("gold")
        for fmt in ("csv", "parquet"):
            exports.append(export_table(gold, "gold.housing_predictions_daily", fmt, export_base).__dict__)
    return {**result, "exports": exports}


def rescore_stale_days(
    wh: Warehouse,
    ledger: Ledger,
    features: DataFrame,
    now: datetime | None = None,
    serving=None,
    export_base: str | None = None,
) -> dict:
    """Re-score and publish exactly the published days holding rows not scored by the
    active champion (after a promotion).  The stale-day list is at most one row per day and
    is broadcast onto the feature rows; other days are not touched."""
    champ = ledger.active_champion()
    fresh = score_freshness(wh.read("gold"), champ["run_id"])
    days = sorted(r["run_date"] for r in fresh.where(F.col("rescore_needed")).select("run_date").collect())
    if not days:
        return {"days_rescored": 0, "rows_scored": 0}
    day_list = wh.spark.createDataFrame([(d,) for d in days], "run_date date")
    stale = features.join(F.broadcast(day_list), "run_date", "left_semi")
    result = score_and_publish(wh, ledger, stale, days[0], days[-1], now, serving, export_base)
    return {"days_rescored": len(days), **result}


def publish_feature_table(wh: Warehouse, features: DataFrame) -> str:
    """Write feature rows as the warehouse feature table and expose the silver scoring view.

    The view selects the table as stored (no cleaning) and is re-read on every query, so rows
    added to the table later appear without redefining it.
    """
    write_days(features.select(*feature_table_columns()), wh.path("bronze"), "overwrite")
    return scoring_view(wh)


def scoring_view(wh: Warehouse) -> str:
    """Create or replace the silver scoring view over the warehouse feature table."""
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database('silver')}`")
    name = wh.view_name("silver", "housing_score")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {current_rows_sql(spark, wh.path('bronze'), wh.schema('bronze'))}")
    return name


def formula_view(wh: Warehouse, model: LinearModel, run: dict, view: str, column: str, now: datetime | None = None) -> str:
    """Publish a model as a stored SQL view over the scoring view, and save its formula.

    The formula is the same expression batch scoring uses, written with exact double
    literals, so the view equals batch prediction.
    """
    spark = wh.spark
    source = scoring_view(wh)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database('ml')}`")
    name = wh.view_name("ml", view)
    formula = prediction_sql(model)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT run_date, house_id, {formula} AS `{column}` FROM {source}")
    record = spark.createDataFrame(
        [(name, run["run_id"], run["model_name"], run["target_col"], column, formula)],
        "view_name string, run_id string, model_name string, target_col string, prediction_column string, formula_sql string",
    ).withColumn("created_at", timestamp_literal(now or utc_now()))
    record.coalesce(1).write.mode("append").parquet(wh.path("formulas"))
    return name


# Reports over a folder of source tables -------------------------------------------------


def _source_ledger(spark: SparkSession, tables: str, label: str) -> tuple[Warehouse, Ledger]:
    wh = Warehouse(spark, fresh_workspace(spark, label), namespace=f"w{uuid.uuid4().hex[:8]}_")
    return wh, Ledger(wh, base=tables)


def _read_once(wh: Warehouse, view: str) -> DataFrame:
    """The rows of a view of a report's own warehouse, whose databases leave the catalog again."""
    rows = wh.spark.table(view)
    for layer in ("ml", "silver"):
        wh.spark.sql(f"DROP DATABASE IF EXISTS `{wh.database(layer)}` CASCADE")
    return rows


def scoring_view_report(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the feature rows as the warehouse table and read the silver scoring view."""
    wh = Warehouse(spark, fresh_workspace(spark, "scoring-view"), namespace=f"w{uuid.uuid4().hex[:8]}_")
    return _read_once(wh, publish_feature_table(wh, feature_rows(spark, tables)))


def batch_predict_report(spark: SparkSession, tables: str, start: date = date(2026, 3, 1), end: date = date(2026, 3, 29)) -> DataFrame:
    """The active champion's predictions for a day range of the feed."""
    _, ledger = _source_ledger(spark, tables, "batch-predict")
    champ = ledger.active_champion()
    return batch_predict(feature_rows(spark, tables), ledger.model(champ["run_id"]), champ["run_id"], start, end)


def _latest_family_view(spark: SparkSession, tables: str, family: str, view: str, column: str) -> DataFrame:
    wh, ledger = _source_ledger(spark, tables, view)
    run = ledger_ops.latest_runs(ledger.registry(), [family]).first().asDict()
    model = ledger.model(run["run_id"])
    publish_feature_table(wh, feature_rows(spark, tables))
    return _read_once(wh, formula_view(wh, model, run, view, column))


def ols_view_report(spark: SparkSession, tables: str) -> DataFrame:
    """The newest least-squares model published as a stored formula view."""
    return _latest_family_view(spark, tables, recipe.OLS_MODEL, "lm_housing_predictions_rt", "predicted_medv_lm_sql")


def ridge_view_report(spark: SparkSession, tables: str) -> DataFrame:
    """The newest alternative-ridge model published as a stored formula view."""
    return _latest_family_view(spark, tables, recipe.GLMNET_MODEL, "ridge_housing_predictions_rt", "predicted_medv_r_sql")


def prediction_preview_report(spark: SparkSession, tables: str) -> DataFrame:
    """First ten rows of the least-squares scoring view, newest day first.

    The view's formula is applied to the feature rows directly; no table is written for ten rows.
    """
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "preview")), base=tables)
    run = ledger_ops.latest_runs(ledger.registry(), [recipe.OLS_MODEL]).first()
    price = prediction_column(ledger.model(run["run_id"])).alias("predicted_medv_lm_sql")
    return feature_rows(spark, tables).select(*recipe.KEYS, price).orderBy(F.desc("run_date"), "house_id").limit(10)


def _export_report(spark: SparkSession, tables: str, fmt: str) -> DataFrame:
    scores = read_source(spark, tables, "housing_scores")
    base = fresh_workspace(spark, f"export-{fmt}")
    result = export_table(scores, "gold.housing_predictions_daily", fmt, base)
    return read_export(spark, result.path, fmt, scores.schema)


def export_csv_report(spark: SparkSession, tables: str) -> DataFrame:
    """Export the published scores as CSV and read the export back."""
    return _export_report(spark, tables, "csv")


def export_parquet_report(spark: SparkSession, tables: str) -> DataFrame:
    """Export the published scores as Parquet and read the export back."""
    return _export_report(spark, tables, "parquet")


EXPORT_SQL = "SELECT * FROM housing_scores"


def _formula_sql(pick_run: str, out_col: str, where: str = "", with_run_id: bool = False) -> str:
    """DuckDB statement of a stored linear model applied to the feature rows."""
    feats = recipe.FEATURES
    pivot = ", ".join(f"max(CASE WHEN term = '{c}' THEN coefficient END) AS k_{c}" for c in feats)
    terms = " + ".join(f"CASE WHEN k_{c} IS NULL THEN 0 ELSE k_{c} * CAST({c} AS DOUBLE) END" for c in feats)
    ok = " AND ".join(f"(k_{c} IS NULL OR ({c} IS NOT NULL AND NOT isnan({c})))" for c in feats)
    run_col = "(SELECT run_id FROM pick) AS run_id, " if with_run_id else ""
    return f"""
WITH f AS ({FEATURE_ROWS_SQL}),
pick AS ({pick_run}),
c AS (SELECT DISTINCT position, term, coefficient FROM model_coefficients WHERE run_id = (SELECT run_id FROM pick)),
k AS (SELECT max(CASE WHEN position = 0 THEN coefficient END) AS k_int, {pivot} FROM c)
SELECT run_date, house_id, {run_col}
       CASE WHEN {ok} THEN k_int + {terms} END AS {out_col}
FROM f CROSS JOIN k {where}
"""


_ACTIVE_RUN = """
SELECT c.run_id FROM model_champion c JOIN (SELECT DISTINCT run_id FROM model_registry) r USING (run_id)
WHERE c.is_active ORDER BY c.promoted_at DESC, c.champion_id DESC LIMIT 1
"""


def _latest_run(family: str) -> str:
    return f"""
SELECT run_id FROM model_registry WHERE model_name = '{family}' ORDER BY created_at DESC, run_id DESC LIMIT 1
"""


BATCH_PREDICT_SQL = _formula_sql(
    _ACTIVE_RUN, "y_pred", "WHERE run_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-29'", with_run_id=True
)
OLS_VIEW_SQL = _formula_sql(_latest_run(recipe.OLS_MODEL), "predicted_medv_lm_sql")
RIDGE_VIEW_SQL = _formula_sql(_latest_run(recipe.GLMNET_MODEL), "predicted_medv_r_sql")
PREDICTION_PREVIEW_SQL = f"SELECT * FROM ({OLS_VIEW_SQL}) ORDER BY run_date DESC, house_id LIMIT 10"
