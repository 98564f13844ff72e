"""Refits of weekly models whose training rows were corrected after they were trained.

A late correction makes a recorded model wrong without any trace in the ledger.  This job finds the
runs concerned, fits each again on the corrected rows and shows what the corrections changed.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import engineer_features, is_complete
from pricewise.functions.timestamps import utc_now
from pricewise.operators.ledger import distinct_runs
from pricewise.operators.linear import Moments, model_weights, moment_sums, ridge, weighted_sum
from pricewise.operators.versions import latest_version
from pricewise.plans.ledger import Ledger
from pricewise.plans.warehouse import Warehouse
from pricewise.session import cut_lineage, fresh_workspace
from pricewise.sources.tables import read_source

WINDOW = ("train_start_dt", "train_end_dt", "valid_start_dt", "valid_end_dt")
REPORT = "run_id string, n_corrected bigint, n_train bigint, n_valid bigint, old_rmse_medv double, new_rmse_medv double"


def weekly_runs(registry: DataFrame) -> DataFrame:
    """(run_id, trained_at, alpha, window bounds) of weekly runs and refits, but for those refitted since."""

    def param(name: str) -> Column:
        return F.get_json_object("params_json", f"$.{name}")

    runs = distinct_runs(registry).where(F.col("model_name").isin(recipe.WEEKLY_MODEL, recipe.WEEKLY_REFIT))
    refitted = runs.select(param("refit_of").alias("run_id"))
    return runs.join(refitted, "run_id", "left_anti").select(
        "run_id", F.col("created_at").alias("trained_at"), param("alpha").cast("double").alias("alpha"), *[param(w).cast("date").alias(w) for w in WINDOW]
    )


def refit_corrected_runs(ledger: Ledger, feed: DataFrame, now: datetime | None = None) -> DataFrame:
    """One row per weekly run that was fitted again; see ``REPORT``.

    ``feed`` holds raw rows, of which the latest version of a key counts.  A key is corrected for a run
    if it lies in the run's training window and got a later version after the run was trained.  Both
    errors are on the price scale, over the same complete validation rows; the old one is NULL where no
    coefficients are stored.  Runs without corrected keys, or with an empty window, are left alone.

    Refits are recorded as runs of a family of their own, so that the newest weekly model stays the
    newest; earlier runs and the champion are not touched.  A later call starts from the refits.
    """
    spark, target, now = ledger.spark, recipe.LOG_PRICE, now or utc_now()
    runs = cut_lineage(weekly_runs(ledger.registry()))  # one row per week, as small as all that is broadcast below
    span = runs.agg(F.min("train_start_dt"), F.max("valid_end_dt")).first()
    if span[0] is None:
        return spark.createDataFrame([], REPORT)
    latest = latest_version(feed.where(F.col("run_date").between(*map(F.lit, span))), recipe.KEYS, first_at="first_at")
    latest = cut_lineage(engineer_features(latest, keep=["created_at", "first_at"]))
    complete = latest.where(is_complete([*recipe.FEATURES, target]))

    in_training = F.col("run_date").between(F.col("train_start_dt"), F.col("train_end_dt"))
    corrections = latest.where("created_at > first_at").groupBy("run_date", "created_at").agg(F.count("*").alias("n"))
    corrected = corrections.join(F.broadcast(runs), in_training & (F.col("created_at") > F.col("trained_at")))
    corrected = cut_lineage(runs.join(corrected.groupBy("run_id").agg(F.sum("n").alias("n_corrected")), "run_id"))
    daily = moment_sums(complete, recipe.FEATURES, target, ["run_date"])
    sums = daily.join(F.broadcast(corrected), in_training).groupBy(*corrected.columns)
    fits = {}
    for row in sums.agg(*[F.sum(c).alias(c) for c in daily.columns if c != "run_date"]).collect():
        moments = Moments.from_row(row, len(recipe.FEATURES))
        fits[row["run_id"]] = (row, moments.n, ridge(moments, recipe.FEATURES, row["alpha"]), str(uuid.uuid4()))
    if not fits:
        return spark.createDataFrame([], REPORT)

    weights = "struct<intercept: double, " + ", ".join(f"{c}: double" for c in recipe.FEATURES) + ">"
    models = [(run, refit, Row(intercept=m.intercept, **dict(zip(m.features, m.coefficients)))) for run, (_, _, m, refit) in fits.items()]
    models = spark.createDataFrame(models, f"run_id string, refit string, new {weights}")
    models = models.join(model_weights(ledger.coefficients()).withColumnRenamed("weights", "old"), "run_id", "left").join(runs, "run_id")
    by_day = models.select("run_id", "refit", "new", "old", F.explode(F.sequence("valid_start_dt", "valid_end_dt")).alias("run_date"))
    scored = complete.join(F.broadcast(by_day), "run_date")
    scored = cut_lineage(
        scored.select("run_id", "refit", *recipe.KEYS, F.col(target).alias("y_true"), weighted_sum("new").alias("y_pred"), weighted_sum("old").alias("y_old"))
    )

    def price_error(prediction: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.expm1(prediction) - F.expm1("y_true"), 2)))

    errors = scored.groupBy("run_id").agg(F.count("*").alias("n"), price_error("y_old").alias("old"), price_error("y_pred").alias("new")).collect()
    if errors:
        recorded = []
        for run in (e["run_id"] for e in errors):
            row, n_train, model, refit = fits[run]
            params = {"alpha": row["alpha"], **{w: row[w].isoformat() for w in WINDOW}, "refit_of": run}
            recorded.append({"run_id": refit, "model": model, "n_train": n_train, "params": params, "created_at": now})
        predictions = scored.select(F.col("refit").alias("run_id"), *recipe.KEYS, "y_true", "y_pred")
        ledger.record_runs(recorded, predictions, recipe.WEEKLY_REFIT, target)
    found = [(e["run_id"], fits[e["run_id"]][0]["n_corrected"], fits[e["run_id"]][1], e["n"], e["old"], e["new"]) for e in errors]
    return spark.createDataFrame(found, REPORT)


def refit_report(spark: SparkSession, tables: str) -> DataFrame:
    """All recorded weekly runs checked against the whole feed; refits go to a ledger of their own."""
    wh = Warehouse(spark, fresh_workspace(spark, "refits"), namespace=f"w{uuid.uuid4().hex[:8]}_")
    return refit_corrected_runs(Ledger(wh, base=tables), read_source(spark, tables, "housing_raw"))
