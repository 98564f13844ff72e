"""Queries over the run ledger: metrics, lookups, champion history and comparisons.

Ledger tables may hold rows written twice; every query first reduces them to one row per
natural key (``run_id`` for the registry, ``(run_id, run_date, house_id)`` for predictions).
Prediction metrics are per-run aggregates with a map-side partial step, so a run with
many validation rows is spread over every task before its few partial rows are combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import to_price_scale
from pricewise.operators.sampling import assign_dense_ids
from pricewise.session import cut_lineage

PREDICTION_KEY = ["run_id", "run_date", "house_id"]


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """One row per (run_id, run_date, house_id); repeated rows are copies.

    Copies agree in their strings too.  Grouping by these leaves only fixed-width columns to carry
    along, which Spark aggregates by hash instead of sorting all predictions.
    """
    strings = [name for name, kind in preds.dtypes if kind == "string" and name not in PREDICTION_KEY]
    return preds.dropDuplicates(PREDICTION_KEY + strings)


def distinct_runs(registry: DataFrame) -> DataFrame:
    """One registry row per run_id; repeated rows are copies."""
    return registry.dropDuplicates(["run_id"])


def regression_metrics(preds: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """n_valid, MAE, RMSE and R^2 = 1 - SSE/SST per group, on the stored scale.

    R^2 is NULL when all truths are equal (SST = 0).
    """
    e = F.col("y_true") - F.col("y_pred")
    return preds.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_valid"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop("y_true"))).alias("r2"),
    )


def validation_metrics(preds: DataFrame) -> dict:
    """n_valid, mae, rmse and r2 over all rows."""
    return regression_metrics(preds, group_cols=()).first().asDict()


def squared_correlation(preds: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """cov(y, p)^2 / (var(y) var(p)) per group, population moments; NULL if a variance is 0."""
    return preds.groupBy(*group_cols).agg(
        F.try_divide(
            F.pow(F.covar_pop("y_true", "y_pred"), 2),
            F.var_pop("y_true") * F.var_pop("y_pred"),
        ).alias("rsq")
    )


def price_scale(preds: DataFrame) -> DataFrame:
    """Truth and prediction mapped back to the price scale by each row's target."""
    return preds.withColumns(
        {
            "medv_true": to_price_scale(F.col("y_true"), "target_col"),
            "medv_pred": to_price_scale(F.col("y_pred"), "target_col"),
        }
    )


def price_scale_metrics(preds: DataFrame) -> DataFrame:
    """Per run: n, mae_medv and rmse_medv on the price scale (comparable across targets)."""
    e = F.col("medv_true") - F.col("medv_pred")
    return price_scale(preds).groupBy("run_id", "model_name", "target_col").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.abs(e)).alias("mae_medv"),
        F.sqrt(F.avg(e * e)).alias("rmse_medv"),
    )


def lookup_runs(registry: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Registry rows of the listed runs; an id without a registry row is an error."""
    runs = distinct_runs(registry)
    wanted = run_ids.select("run_id").distinct()
    unknown = [r["run_id"] for r in wanted.join(runs, "run_id", "left_anti").orderBy("run_id").collect()]
    if unknown:
        raise LookupError(f"runs not found in the registry: {unknown}")
    return runs.join(wanted, "run_id", "left_semi")


def run_predictions(preds: DataFrame, run_id: str) -> DataFrame:
    """The stored predictions of one run, once each; a run without any is an error."""
    found = distinct_predictions(preds.where(F.col("run_id") == run_id))
    if found.isEmpty():
        raise LookupError(f"run {run_id} has no stored predictions")
    return found.select(*preds.columns)


def best_run(preds: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """One row: the run of a list with the lowest price-scale RMSE (ties to the smallest run_id), its
    errors, and the whole list in that order.  An empty list, or a run without predictions, is an error."""
    listed = sorted(set(run_ids))
    if not listed:
        raise ValueError("no runs to choose from")
    measured = price_scale_metrics(distinct_predictions(preds.where(F.col("run_id").isin(listed))))
    order = ["rmse_medv", "run_id", "model_name", "target_col", "mae_medv"]
    ranked = cut_lineage(measured.agg(F.sort_array(F.collect_list(F.struct(*order))).alias("runs")))
    missing = sorted(set(listed) - {r["run_id"] for r in ranked.first()["runs"]})
    if missing:
        raise LookupError(f"runs without predictions: {missing}")
    best = [F.col("runs")[0][name].alias(f"best_{name}") for name in ("run_id", "model_name", "target_col", "rmse_medv", "mae_medv")]
    return ranked.select(*best, F.col("runs.run_id").alias("ranking"))


def latest_runs(registry: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Newest run of each model family (latest created_at, ties to the greatest run_id)."""
    runs = distinct_runs(registry)
    if families is not None:
        runs = runs.where(F.col("model_name").isin(list(families)))
    order = F.struct("created_at", "run_id")
    latest = runs.groupBy("model_name").agg(
        F.max_by("run_id", order).alias("run_id"),
        F.max_by("target_col", order).alias("target_col"),
        F.max("created_at").alias("created_at"),
        F.max_by("model_path", order).alias("model_path"),
    )
    if families is not None:
        found = {r["model_name"] for r in latest.select("model_name").collect()}
        absent = [f for f in families if f not in found]
        if absent:
            raise LookupError(f"no recorded run for model family: {absent}")
    return latest


def rebuilt_history(champion: DataFrame) -> DataFrame:
    """Each promotion ends when the next (strictly later) one begins; the latest is active.

    Rows sharing a promotion time share their end; the distinct promotion times are one row
    per promotion, so ordering them needs no partitioning.
    """
    times = champion.select("promoted_at").distinct()
    ends = times.withColumn("active_to", F.lead("promoted_at").over(Window.orderBy("promoted_at")))
    return champion.drop("active_to", "is_active").join(F.broadcast(ends), "promoted_at").withColumn(
        "is_active", F.col("active_to").isNull()
    )


def active_champion(champion: DataFrame, registry: DataFrame) -> DataFrame:
    """The active champion row (latest promoted_at among registered, active rows) with the
    model_path of its run.  Fails when there is none."""
    runs = distinct_runs(registry).select("run_id", "model_path")
    active = champion.where(F.col("is_active")).join(runs, "run_id")
    best = active.orderBy(F.desc("promoted_at"), F.desc("champion_id")).limit(1)
    cols = [
        "champion_id", "run_id", "model_name", "target_col", "promoted_at",
        "active_from", "active_to", "promotion_reason", "is_active", "model_path",
    ]
    best = best.select(*cols)
    if best.isEmpty():
        raise LookupError("no active champion with a registered run")
    return best


def rank_runs(registry: DataFrame, preds: DataFrame) -> DataFrame:
    """Registered runs ranked by price-scale RMSE (ties by run_id), 1 = best.

    The rank is a distributed global numbering, not a single-task window.
    """
    runs = distinct_runs(registry).select("run_id")
    if runs.isEmpty():
        raise ValueError("no runs to rank")
    # One row per run: computed once, then checked for gaps and ranked.
    measured = cut_lineage(runs.join(price_scale_metrics(distinct_predictions(preds)), "run_id", "left"))
    missing = [r["run_id"] for r in measured.where("rmse_medv is null").orderBy("run_id").collect()]
    if missing:
        raise LookupError(f"registered runs without predictions: {missing}")
    metrics = measured
    ranked = assign_dense_ids(metrics, ["rmse_medv", "run_id"], "rank0")
    return ranked.select(
        "run_id", "model_name", "target_col", "mae_medv", "rmse_medv", (F.col("rank0") + 1).cast("int").alias("rank")
    )


def verdict(challenger_rmse: Column, champion_rmse: Column, min_improvement: float) -> dict[str, Column]:
    """Cutoff and the strict promotion test."""
    cutoff = champion_rmse * F.lit(1.0 - min_improvement)
    return {"cutoff": cutoff, "qualifies": challenger_rmse < cutoff}


def compare_to_champion(
    registry: DataFrame,
    preds: DataFrame,
    champion: DataFrame,
    min_improvement: float = recipe.MIN_RELATIVE_IMPROVEMENT,
) -> DataFrame:
    """Every registered run with predictions against the active champion (price scale)."""
    champ = active_champion(champion, registry).first()
    runs = distinct_runs(registry).select("run_id")
    metrics = price_scale_metrics(distinct_predictions(preds).join(runs, "run_id", "left_semi"))
    champ_metrics = metrics.where(F.col("run_id") == champ["run_id"]).first()
    if champ_metrics is None:
        raise LookupError(f"the active champion {champ['run_id']} has no validation predictions")
    ch_rmse = F.lit(champ_metrics["rmse_medv"])
    v = verdict(F.col("rmse_medv"), ch_rmse, min_improvement)
    return metrics.where(F.col("run_id") != champ["run_id"]).select(
        "run_id",
        F.col("rmse_medv").alias("challenger_rmse_medv"),
        ch_rmse.alias("champion_rmse_medv"),
        F.col("mae_medv").alias("challenger_mae_medv"),
        F.lit(champ_metrics["mae_medv"]).alias("champion_mae_medv"),
        v["cutoff"].alias("cutoff"),
        v["qualifies"].alias("qualifies"),
        F.when(v["qualifies"], F.col("run_id")).otherwise(F.lit(champ["run_id"])).alias("winner_run_id"),
    )


def compare_runs(registry: DataFrame, preds: DataFrame, challenger_id: str, champion_id: str, min_improvement: float = recipe.MIN_RELATIVE_IMPROVEMENT) -> dict:
    """Two given runs on the price scale: their errors, the cutoff and the winner.

    Either run missing from the registry or from the predictions is an error.
    """
    ids = registry.sparkSession.createDataFrame([(challenger_id,), (champion_id,)], "run_id string")
    lookup_runs(registry, ids)
    chosen = distinct_predictions(preds.where(F.col("run_id").isin(challenger_id, champion_id)))
    errors = {r["run_id"]: r["rmse_medv"] for r in price_scale_metrics(chosen).collect()}
    missing = sorted({challenger_id, champion_id} - set(errors))
    if missing:
        raise LookupError(f"runs without predictions: {missing}")
    cutoff = errors[champion_id] * (1.0 - min_improvement)
    qualifies = errors[challenger_id] < cutoff
    return {
        "challenger_rmse_medv": errors[challenger_id],
        "champion_rmse_medv": errors[champion_id],
        "cutoff": cutoff,
        "qualifies": qualifies,
        "winner_run_id": challenger_id if qualifies else champion_id,
    }


def compare_to_champions_in_force(
    registry: DataFrame,
    preds: DataFrame,
    champion: DataFrame,
    min_improvement: float = recipe.MIN_RELATIVE_IMPROVEMENT,
) -> DataFrame:
    """Each registered run against every champion in force when the run was created.

    In force at t: promoted_at <= t < active_to (open-ended when active_to is NULL) in the
    rebuilt history.  The history holds one row per promotion, so it is the broadcast side of
    this range join.
    """
    runs = distinct_runs(registry).select("run_id", "created_at")
    metrics = price_scale_metrics(distinct_predictions(preds)).select("run_id", "rmse_medv")
    history = rebuilt_history(champion).select(F.col("run_id").alias("champion_run_id"), "promoted_at", "active_to")
    in_force = runs.join(
        F.broadcast(history),
        (history["promoted_at"] <= runs["created_at"])
        & (history["active_to"].isNull() | (runs["created_at"] < history["active_to"])),
    ).where(F.col("champion_run_id") != F.col("run_id"))
    pairs = (
        in_force.select("run_id", "champion_run_id").distinct()
        .join(metrics, "run_id")
        .join(metrics.select(F.col("run_id").alias("champion_run_id"), F.col("rmse_medv").alias("champion_rmse_medv")), "champion_run_id")
    )
    v = verdict(F.col("rmse_medv"), F.col("champion_rmse_medv"), min_improvement)
    return pairs.select(
        "run_id",
        "champion_run_id",
        F.col("rmse_medv").alias("challenger_rmse_medv"),
        "champion_rmse_medv",
        v["cutoff"].alias("cutoff"),
        v["qualifies"].alias("qualifies"),
        F.when(v["qualifies"], F.col("run_id")).otherwise(F.col("champion_run_id")).alias("winner_run_id"),
    )


def ledger_gaps(registry: DataFrame, preds: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Runs whose ledger records are incomplete or written more than once."""
    reg = registry.groupBy("run_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_registry_rows"))
    per_key = preds.groupBy(*PREDICTION_KEY).agg(F.count(F.lit(1)).alias("k"))
    pred = per_key.groupBy("run_id").agg(
        F.sum("k").cast("bigint").alias("n_prediction_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_predictions"),
    )
    coef = coefficients.select("run_id").distinct().withColumn("has_coefficients", F.lit(True))
    allruns = reg.join(pred, "run_id", "full_outer").join(coef, "run_id", "full_outer")
    out = allruns.select(
        "run_id",
        F.coalesce("n_registry_rows", F.lit(0)).cast("bigint").alias("n_registry_rows"),
        F.coalesce("n_prediction_rows", F.lit(0)).cast("bigint").alias("n_prediction_rows"),
        F.coalesce("n_distinct_predictions", F.lit(0)).cast("bigint").alias("n_distinct_predictions"),
        F.coalesce("has_coefficients", F.lit(False)).alias("has_coefficients"),
    )
    return out.where(
        (F.col("n_registry_rows") != 1)
        | (F.col("n_distinct_predictions") == 0)
        | (F.col("n_prediction_rows") != F.col("n_distinct_predictions"))
        | ~F.col("has_coefficients")
    )


def history_with_promotions(champion: DataFrame, promotions: DataFrame) -> DataFrame:
    """Stored champion history with appended promotions applied in order.

    Each promotion closes every row active before it (``active_to`` = its time) and is itself
    active until the next promotion.  Stored rows that are already closed stay unchanged.
    """
    cols = champion.columns
    # The time travels as a number: a collected timestamp would take on the driver's zone.
    first = promotions.orderBy("promotion_seq").select(F.unix_micros("promoted_at").alias("micros")).first()
    if first is None:
        return champion
    closed_at = F.timestamp_micros(F.lit(first["micros"]))
    base = champion.withColumns(
        {
            "active_to": F.when(F.col("is_active"), closed_at).otherwise(F.col("active_to")),
            "is_active": F.lit(False),
        }
    ).select(*cols)
    nxt = F.lead("promoted_at").over(Window.orderBy("promotion_seq"))
    appended = promotions.withColumn("active_to", nxt).select(
        "champion_id", "run_id", "model_name", "target_col", "promoted_at",
        F.col("promoted_at").alias("active_from"), "active_to", "promotion_reason",
        F.col("active_to").isNull().alias("is_active"),
    )
    return base.unionByName(appended)


def promotion_row(registry: DataFrame, run_id: str, now: datetime) -> dict:
    """Registry facts of a run about to be promoted; refuses unregistered or model-less runs."""
    row = distinct_runs(registry).where(F.col("run_id") == run_id).first()
    if row is None:
        raise LookupError(f"run {run_id} is not in the registry")
    if row["model_path"] is None:
        raise ValueError(f"run {run_id} has no stored model and cannot be promoted")
    return {"run_id": run_id, "model_name": row["model_name"], "target_col": row["target_col"], "promoted_at": now}


def champion_intervals(champion: DataFrame) -> DataFrame:
    """Disjoint [valid_from, valid_to) intervals of the rebuilt history, one champion each.

    Rows sharing a promotion time are resolved to the greatest champion_id, so every instant
    has at most one champion; the result is one row per promotion time.
    """
    history = rebuilt_history(champion)
    order = F.struct("champion_id")
    return history.groupBy("promoted_at").agg(
        F.max_by("champion_id", order).alias("champion_id"),
        F.max_by("run_id", order).alias("champion_run_id"),
        F.max_by("model_name", order).alias("champion_model_name"),
        F.first("active_to").alias("valid_to"),
    ).withColumnRenamed("promoted_at", "valid_from")


def champion_at(df: DataFrame, time_col: str, champion: DataFrame) -> DataFrame:
    """Attach the champion in force at ``df[time_col]`` (an as-of lookup).

    The intervals are disjoint and one row per promotion, so they are broadcast and each row
    matches at most one interval: no shuffle of ``df`` is needed.
    """
    iv = F.broadcast(champion_intervals(champion))
    t = F.col(time_col)
    cond = (iv["valid_from"] <= t) & (iv["valid_to"].isNull() | (t < iv["valid_to"]))
    return df.join(iv, cond, "left").drop("valid_from", "valid_to")
