"""Replay of the model's life: what weekly retraining and promotion would have done, week by week.

Each Monday's challenger may only use rows that had arrived by then.  All weeks are fitted from one
pass that sums the fit statistics per day and week of arrival, and validated in a second pass, since
every day is validated by exactly one Monday.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import engineer_features, is_complete, to_price_scale
from pricewise.operators import ledger as ops
from pricewise.operators.frames import training_windows
from pricewise.operators.linear import LinearModel, Moments, moment_sums, ridge, weighted_sum
from pricewise.operators.versions import first_version
from pricewise.plans.ledger import Ledger
from pricewise.plans.training import mondays
from pricewise.plans.warehouse import Warehouse
from pricewise.session import cut_lineage, fresh_workspace
from pricewise.sources.tables import read_source

RETRAIN_AT = time(2)
REPORT = (
    "anchor date, n_train bigint, n_valid bigint, rmse_medv double, promoted boolean, champion_anchor date, "
    "n_live bigint, live_rmse_medv double, newest_live_rmse_medv double"
)


def _weights(model: LinearModel) -> Row:
    return Row(intercept=model.intercept, **dict(zip(model.features, model.coefficients)))


def replay_lifecycle(
    ledger: Ledger, feed: DataFrame, anchors: Sequence[date], alpha: float = 1.0, min_improvement: float = recipe.MIN_RELATIVE_IMPROVEMENT
) -> DataFrame:
    """One row per Monday with rows to train and validate on; see ``REPORT``.

    ``feed`` holds raw rows, of which the first version of a key counts.  The first challenger becomes
    champion, a later one only if clearly better.  All challengers and promotions are recorded in
    ``ledger``, which should be a fresh one.  Live errors are those of the champion and of the newest
    model on the week that follows the decision.
    """
    spark, target = ledger.spark, recipe.LOG_PRICE
    rows = engineer_features(first_version(feed, recipe.KEYS), keep=["created_at"])
    # Days that end when retraining starts: a row is first known on the Monday after its day of arrival.
    arrival_day = F.floor((F.unix_seconds("created_at") - RETRAIN_AT.hour * 3600) / 86400).cast("int")
    known_from = F.next_day(F.date_from_unix_date(arrival_day), "MON")
    rows = cut_lineage(rows.where(is_complete([*recipe.FEATURES, target])).withColumn("known_from", known_from))

    # At most one row per day and Monday, and one per Monday: small.
    daily = moment_sums(rows, recipe.FEATURES, target, ["run_date", "known_from"])
    bounds = [(a, w["train_start"], w["train_end"]) for a in anchors for w in [training_windows(a)]]
    windows = F.broadcast(spark.createDataFrame(bounds, "anchor date, low date, high date"))
    within = daily.join(windows, F.col("run_date").between(F.col("low"), F.col("high")) & (F.col("known_from") <= F.col("anchor")))
    sums = within.groupBy("anchor").agg(*[F.sum(c).alias(c) for c in daily.columns if c not in ("run_date", "known_from")])
    fits = {r["anchor"]: Moments.from_row(r, len(recipe.FEATURES)) for r in sums.collect()}
    if not fits:
        return spark.createDataFrame([], REPORT)
    models = {anchor: ridge(m, recipe.FEATURES, alpha) for anchor, m in sorted(fits.items())}
    run_ids = {anchor: str(uuid.uuid4()) for anchor in models}

    weights = "struct<intercept: double, " + ", ".join(f"{c}: double" for c in recipe.FEATURES) + ">"
    known = spark.createDataFrame([(a, run_ids[a], _weights(m)) for a, m in models.items()], f"anchor date, run_id string, weights {weights}")
    next_monday = F.next_day("run_date", "MON")  # validates the week before it
    valid = rows.withColumn("anchor", next_monday).where("known_from <= anchor").join(F.broadcast(known), "anchor")
    preds = cut_lineage(valid.select("run_id", *recipe.KEYS, F.col(target).alias("y_true"), weighted_sum("weights").alias("y_pred")))
    scored = preds.withColumns({"model_name": F.lit(recipe.WEEKLY_MODEL), "target_col": F.lit(target)})
    errors = {r["run_id"]: r for r in ops.price_scale_metrics(scored).collect()}
    kept = [a for a in models if run_ids[a] in errors]
    ledger.record_runs(
        [
            {
                "run_id": run_ids[a], "model": models[a], "n_train": fits[a].n, "created_at": datetime.combine(a, RETRAIN_AT),
                "params": {"alpha": alpha, **{f"{k}_dt": v.isoformat() for k, v in training_windows(a).items()}},
            }
            for a in kept
        ],
        preds, recipe.WEEKLY_MODEL, target,
    )

    champion, decisions = None, []
    for anchor in kept:
        error = errors[run_ids[anchor]]["rmse_medv"]
        promoted = champion is None or error < errors[run_ids[champion]]["rmse_medv"] * (1.0 - min_improvement)
        if promoted:
            champion = anchor
            ledger.promote(run_ids[anchor], reason="replayed weekly comparison", now=datetime.combine(anchor, RETRAIN_AT))
        decisions.append((anchor, fits[anchor].n, errors[run_ids[anchor]]["n"], error, promoted, champion, _weights(models[champion]), _weights(models[anchor])))
    columns = "anchor date, n_train bigint, n_valid bigint, rmse_medv double, promoted boolean, champion_anchor date"
    decided = spark.createDataFrame(decisions, f"{columns}, champion {weights}, newest {weights}")

    def live_error(model: str) -> Column:
        price = to_price_scale(weighted_sum(model), F.lit(target))
        return F.sqrt(F.avg(F.pow(price - F.col(recipe.PRICE), 2)))

    this_monday = F.date_sub(F.next_day("run_date", "MON"), 7)
    live = rows.withColumn("anchor", this_monday).join(F.broadcast(decided.select("anchor", "champion", "newest")), "anchor")
    live = live.groupBy("anchor").agg(
        F.count("*").alias("n_live"), live_error("champion").alias("live_rmse_medv"), live_error("newest").alias("newest_live_rmse_medv")
    )
    return decided.drop("champion", "newest").join(live, "anchor", "left").na.fill(0, ["n_live"])


def replay_report(spark: SparkSession, tables: str, start: date = date(2025, 6, 2), end: date = date(2026, 3, 30)) -> DataFrame:
    """Replay of all Mondays of a period, recorded in a ledger of its own."""
    wh = Warehouse(spark, fresh_workspace(spark, "replay"), namespace=f"w{uuid.uuid4().hex[:8]}_")
    return replay_lifecycle(Ledger(wh), read_source(spark, tables, "housing_raw"), mondays(start, end))
