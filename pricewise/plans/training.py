"""Training jobs: fit linear price models on date windows, validate and record the run.

A fit reads the window once: one aggregate gives the sufficient statistics of the training
and validation rows together (grouped by the split label), the driver solves the
feature-sized system, and validation scoring is a projection of the pruned validation days.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.timestamps import utc_now
from pricewise.operators import ledger as ledger_ops
from pricewise.operators.frames import training_frame, training_windows, window_split
from pricewise.operators.linear import (
    LinearModel,
    Moments,
    glmnet_penalty,
    least_squares,
    moment_sums,
    prediction_column,
    ridge,
)
from pricewise.plans.features import feature_rows
from pricewise.plans.ledger import Ledger
from pricewise.plans.warehouse import Warehouse
from pricewise.session import cut_lineage, fresh_workspace
from pricewise.sources.tables import range_scan

SPLIT = "split"


def split_moments(labelled: DataFrame, features: Sequence[str], target: str) -> dict[str, Moments | None]:
    """Sufficient statistics of the 'train' and 'valid' rows, in one pass."""
    rows = {r[SPLIT]: r for r in moment_sums(labelled, features, target, [SPLIT]).collect()}
    p = len(features)
    return {s: (Moments.from_row(rows[s], p) if s in rows else None) for s in ("train", "valid")}


def fit(method: str, rows: DataFrame, m: Moments | None, features: Sequence[str], target: str, alpha: float = 1.0) -> LinearModel:
    """Fit one of the supported linear models from training rows and, but for 'ols', their statistics ``m``.

    ``ridge``: SSE + alpha*|w|^2 on population-standardised features;
    ``glmnet``: per-row penalty ``alpha`` on sample-standardised features;
    ``ols``: least squares with aliased columns dropped.
    """
    if method == "ridge":
        return ridge(m, features, alpha, ddof=0)
    if method == "glmnet":
        return ridge(m, features, glmnet_penalty(m, alpha), ddof=1)
    if method == "ols":
        return least_squares(rows, features, target)
    raise ValueError(f"unknown model type: {method}")


def validation_predictions(valid: DataFrame, model: LinearModel, target: str) -> DataFrame:
    return valid.select(*recipe.KEYS, F.col(target).alias("y_true"), prediction_column(model).alias("y_pred"))


def window_fit(
    features: DataFrame,
    windows: date | dict[str, date],
    target: str,
    method: str = "ridge",
    alpha: float = 1.0,
    feature_cols: Sequence[str] | None = None,
    day_sums: DataFrame | None = None,
) -> tuple[LinearModel, DataFrame, dict]:
    """Fit on a training window and score a validation window.

    With ``day_sums`` (see ``fit_sums``) only the rows of the validation window are read.

    ``windows`` is an anchor day or the four inclusive bounds train_start, train_end, valid_start
    and valid_end.  An empty training or validation window is an error.
    """
    frame, cols = training_frame(features, target=target, feature_cols=feature_cols)
    w = windows if isinstance(windows, dict) else training_windows(windows)
    labelled = window_split(frame, w)
    if day_sums is None:
        stats = split_moments(labelled, cols, target)
    else:
        stats = split_moments(labelled.where(F.col(SPLIT) == "valid"), cols, target)
        in_window = day_sums.where(F.col("run_date").between(F.lit(w["train_start"]), F.lit(w["train_end"])))
        total = in_window.agg(*[F.sum(c).alias(c) for c in day_sums.columns if c != "run_date"]).first()
        stats["train"] = Moments.from_row(total, len(cols)) if total["n"] else None
    if stats["train"] is None:
        raise ValueError(f"training window {w['train_start']}..{w['train_end']} has no complete rows")
    if stats["valid"] is None:
        raise ValueError(f"validation window {w['valid_start']}..{w['valid_end']} has no complete rows")
    model = fit(method, labelled.where(F.col(SPLIT) == "train"), stats["train"], cols, target, alpha)
    preds = validation_predictions(labelled.where(F.col(SPLIT) == "valid"), model, target)
    info = {"n_train": stats["train"].n, "n_valid": stats["valid"].n, **w}
    return model, preds, info


def train_windowed(
    ledger: Ledger,
    features: DataFrame,
    windows: date | dict[str, date],
    target: str = recipe.LOG_PRICE,
    model_name: str = recipe.WEEKLY_MODEL,
    alpha: float = 1.0,
    feature_cols: Sequence[str] | None = None,
    source_view: str = "silver.housing_score",
    dry_run: bool = False,
    save_model: bool = True,
    run_id: str | None = None,
    now: datetime | None = None,
    day_sums: DataFrame | None = None,
) -> dict:
    """The weekly challenger: train on T-187..T-8, validate on T-7..T-1, record the run.

    ``windows`` is the anchor day T, or a dict of explicit window bounds (see ``window_fit``).
    ``dry_run`` measures without writing ledger rows; the model is still stored unless
    ``save_model`` is off.
    """
    run_id = run_id or str(uuid.uuid4())
    now = now or utc_now()
    model, preds, info = window_fit(features, windows, target, "ridge", alpha, feature_cols, day_sums)
    params = {"alpha": alpha, **{f"{k}_dt": v.isoformat() for k, v in info.items() if isinstance(v, date)}}
    result = {"run_id": run_id, "model": model, "params": params, "created_at": now}
    if dry_run:
        result["metrics"] = {**ledger_ops.validation_metrics(preds), "n_train": info["n_train"]}
        if save_model:
            result["model_path"] = ledger.save_model(run_id, model)
        return result
    recorded = ledger.record_run(
        run_id=run_id, model_name=model_name, target_col=target, params=params, model=model,
        predictions=preds, n_train=info["n_train"], train_view=source_view, valid_view=source_view,
        created_at=now, save_model=save_model,
    )
    return {**result, "metrics": recorded["metrics"]}


def train_on_splits(
    ledger: Ledger,
    train: DataFrame,
    valid: DataFrame,
    target: str = recipe.PRICE,
    model_name: str = recipe.BASELINE_MODEL,
    alpha: float = 1.0,
    method: str = "ridge",
    feature_cols: Sequence[str] | None = None,
    train_view: str = "train",
    valid_view: str = "valid",
    run_id: str | None = None,
    now: datetime | None = None,
) -> dict:
    """Train on one relation, validate on another, record the run.  Empty inputs fail."""
    run_id = run_id or str(uuid.uuid4())
    now = now or utc_now()
    tr, cols = training_frame(train, target=target, feature_cols=feature_cols)
    va, _ = training_frame(valid, target=target, feature_cols=cols)
    labelled = tr.withColumn(SPLIT, F.lit("train")).unionByName(va.withColumn(SPLIT, F.lit("valid")))
    stats = split_moments(labelled, cols, target)
    if stats["train"] is None or stats["valid"] is None:
        raise ValueError("training and validation relations must both have complete rows")
    model = fit(method, labelled.where(F.col(SPLIT) == "train"), stats["train"], cols, target, alpha)
    preds = validation_predictions(va, model, target)
    recorded = ledger.record_run(
        run_id=run_id, model_name=model_name, target_col=target, params={"alpha": alpha, "method": method},
        model=model, predictions=preds, n_train=stats["train"].n, train_view=train_view, valid_view=valid_view, created_at=now,
    )
    return {"run_id": run_id, "model": model, "metrics": recorded["metrics"]}


def mondays(start: date, end: date) -> list[date]:
    """Every Monday in an inclusive range."""
    first = start + timedelta(days=(7 - start.weekday()) % 7)
    return [first + timedelta(days=7 * i) for i in range(max(((end - first).days // 7) + 1, 0))]


def weekly_backtest(
    spark: SparkSession,
    features: DataFrame,
    anchors: Sequence[date],
    target: str = recipe.LOG_PRICE,
    alpha: float = 1.0,
) -> DataFrame:
    """Validation metrics of the weekly ridge for every anchor, from two passes over the data.

    Pass 1 sums the fit statistics per day; each anchor's training statistics are the sum
    over its 180 days (a join of the per-day sums with the anchor list, both small).  The
    driver solves one feature-sized system per anchor.  Pass 2 scores every anchor's
    validation days in one projection: rows join the broadcast list of validation days, which
    carries the coefficients of each day's anchors.
    """
    frame, cols = training_frame(features, target=target)
    p = len(cols)
    if not anchors:
        raise ValueError("no anchors")
    lo = min(training_windows(a)["train_start"] for a in anchors)
    hi = max(training_windows(a)["valid_end"] for a in anchors)
    span = frame.where((F.col("run_date") >= F.lit(lo)) & (F.col("run_date") <= F.lit(hi)))
    daily = moment_sums(span, cols, target, ["run_date"])
    windows = spark.createDataFrame(
        [(a, training_windows(a)["train_start"], training_windows(a)["train_end"]) for a in anchors],
        "anchor date, lo date, hi date",
    )
    # One row per anchor: bounded by the number of anchors, so it is broadcast.
    in_window = daily.join(F.broadcast(windows), (daily["run_date"] >= windows["lo"]) & (daily["run_date"] <= windows["hi"]))
    sums = in_window.groupBy("anchor").agg(*[F.sum(c).alias(c) for c in daily.columns if c != "run_date"])
    models = {}
    n_train = {}
    for row in sums.collect():
        if row["n"]:
            m = Moments.from_row(row, p)
            models[row["anchor"]] = ridge(m, cols, alpha, ddof=0)
            n_train[row["anchor"]] = m.n
    if not models:
        return spark.createDataFrame([], "anchor date, n_train bigint, n_valid bigint, mae double, rmse double, r2 double, rmse_medv double")
    coef_rows = [(a, n_train[a], float(mdl.intercept), *[float(c) for c in mdl.coefficients]) for a, mdl in models.items()]
    coef_cols = [f"c_{i}" for i in range(p)]
    coefs = spark.createDataFrame(coef_rows, ["anchor", "n_train", "c_int", *coef_cols]).withColumn("anchor", F.col("anchor").cast("date"))
    vw = spark.createDataFrame(
        [(a, training_windows(a)["valid_start"], training_windows(a)["valid_end"]) for a in models],
        "anchor date, vlo date, vhi date",
    ).join(coefs, "anchor")
    valid = span.join(F.broadcast(vw.withColumn("run_date", F.explode(F.sequence("vlo", "vhi")))), "run_date")
    pred = F.col("c_int")
    for i, c in enumerate(cols):
        pred = pred + F.col(coef_cols[i]) * F.col(c).cast("double")
    scored = valid.select("anchor", "n_train", F.col(target).alias("y_true"), pred.alias("y_pred"))
    e = F.col("y_true") - F.col("y_pred")
    em = F.expm1("y_true") - F.expm1("y_pred") if target == recipe.LOG_PRICE else e
    return scored.groupBy("anchor", "n_train").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_valid"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop("y_true"))).alias("r2"),
        F.sqrt(F.avg(em * em)).alias("rmse_medv"),
    ).select("anchor", F.col("n_train").cast("bigint"), "n_valid", "mae", "rmse", "r2", "rmse_medv")


def retrain_and_promote(
    ledger: Ledger,
    features: DataFrame,
    anchor: date,
    alpha: float = 1.0,
    min_improvement: float = recipe.MIN_RELATIVE_IMPROVEMENT,
    now: datetime | None = None,
    day_sums: DataFrame | None = None,
) -> dict:
    """Weekly job: train a challenger, compare with the active champion, promote if clearly
    better.  A losing run stays recorded.  ``day_sums`` save reading the training rows."""
    now = now or utc_now()
    champion = ledger.active_champion()
    trained = train_windowed(ledger, features, anchor, alpha=alpha, now=now, day_sums=day_sums)
    challenger_id = trained["run_id"]
    preds = ledger_ops.distinct_predictions(
        ledger.predictions().where(F.col("run_id").isin(challenger_id, champion["run_id"]))
    )
    scores = {r["run_id"]: r["rmse_medv"] for r in ledger_ops.price_scale_metrics(preds).collect()}
    if champion["run_id"] not in scores:
        raise LookupError(f"the active champion {champion['run_id']} has no validation predictions")
    cutoff = scores[champion["run_id"]] * (1.0 - min_improvement)
    promoted = scores[challenger_id] < cutoff
    if promoted:
        ledger.promote(challenger_id, reason="scheduled weekly comparison", now=now)
    return {
        "challenger_run_id": challenger_id,
        "champion_run_id": champion["run_id"],
        "challenger_rmse_medv": scores[challenger_id],
        "champion_rmse_medv": scores[champion["run_id"]],
        "cutoff": cutoff,
        "status": "promoted" if promoted else "kept_existing_champion",
    }


def select_challenger(
    ledger: Ledger,
    features: DataFrame,
    windows: Sequence[dict[str, date]],
    alpha: float = 1.0,
    min_improvement: float = recipe.MIN_RELATIVE_IMPROVEMENT,
    now: datetime | None = None,
) -> list[dict]:
    """Train one challenger per window and promote the best if it clearly beats the champion.

    Every challenger is recorded, losers too.  The best has the lowest price-scale error; of equal
    ones, the earliest training start.  Returns one report per challenger, in the order given.
    """
    now = now or utc_now()
    champion = ledger.active_champion()["run_id"]
    runs = {train_windowed(ledger, features, w, alpha=alpha, now=now)["run_id"]: w for w in windows}
    preds = ledger_ops.distinct_predictions(ledger.predictions().where(F.col("run_id").isin(champion, *runs)))
    scores = {r["run_id"]: r for r in ledger_ops.price_scale_metrics(preds).collect()}
    if champion not in scores:
        raise LookupError(f"the active champion {champion} has no validation predictions")
    n_train = {r["run_id"]: r["n_train"] for r in ledger.metrics().where(F.col("run_id").isin(*runs)).collect()}
    best = min(runs, key=lambda r: (scores[r]["rmse_medv"], runs[r]["train_start"]))
    cutoff = scores[champion]["rmse_medv"] * (1.0 - min_improvement)
    promoted = scores[best]["rmse_medv"] < cutoff
    if promoted:
        ledger.promote(best, reason="best of several training windows", now=now)
    return [
        {
            "run_id": run,
            "train_start_dt": w["train_start"],
            "train_end_dt": w["train_end"],
            "n_train": n_train[run],
            "n_valid": scores[run]["n"],
            "mae_medv": scores[run]["mae_medv"],
            "rmse_medv": scores[run]["rmse_medv"],
            "is_best": run == best,
            "champion_run_id": champion,
            "champion_rmse_medv": scores[champion]["rmse_medv"],
            "cutoff": cutoff,
            "promoted": run == best and promoted,
        }
        for run, w in runs.items()
    ]


# Reports over a folder of source tables -------------------------------------------------


def _coefficient_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    return spark.createDataFrame(model.rows(), "position int, term string, coefficient double")


def _window_model(spark: SparkSession, tables: str, anchor: date, target: str, method: str, alpha: float) -> LinearModel:
    frame, cols = training_frame(feature_rows(spark, tables), target=target)
    w = training_windows(anchor)
    train = frame.where((F.col("run_date") >= F.lit(w["train_start"])) & (F.col("run_date") <= F.lit(w["train_end"])))
    m = None if method == "ols" else Moments.from_row(moment_sums(train, cols, target).first(), len(cols))
    return fit(method, train, m, cols, target, alpha)


def ridge_fit_report(spark: SparkSession, tables: str, anchor: date = date(2026, 3, 2), alpha: float = 1.0) -> DataFrame:
    """Production ridge (log target) on the 180-day window of an anchor, raw-scale coefficients."""
    return _coefficient_frame(spark, _window_model(spark, tables, anchor, recipe.LOG_PRICE, "ridge", alpha))


def glmnet_fit_report(spark: SparkSession, tables: str, anchor: date = date(2026, 3, 2), penalty: float = 1.0) -> DataFrame:
    """Alternative ridge (price target, sample-standardised, per-row penalty)."""
    return _coefficient_frame(spark, _window_model(spark, tables, anchor, recipe.PRICE, "glmnet", penalty))


def ols_fit_report(spark: SparkSession, tables: str, anchor: date = date(2026, 3, 2)) -> DataFrame:
    """Least squares (price target) with aliased columns reported as NULL."""
    return _coefficient_frame(spark, _window_model(spark, tables, anchor, recipe.PRICE, "ols", 0.0))


def _fresh_ledger(spark: SparkSession, label: str, base: str | None = None) -> Ledger:
    root = fresh_workspace(spark, label)
    return Ledger(Warehouse(spark, root, namespace=f"w{uuid.uuid4().hex[:8]}_"), base)


def train_windowed_report(spark: SparkSession, tables: str, anchor: date = date(2026, 3, 2)) -> DataFrame:
    """Record the weekly challenger for an anchor and return its validation predictions."""
    ledger = _fresh_ledger(spark, "train-windowed")
    result = train_windowed(ledger, feature_rows(spark, tables), anchor)
    return ledger.predictions().where(F.col("run_id") == result["run_id"]).select("run_date", "house_id", "y_true", "y_pred")


def train_on_splits_report(
    spark: SparkSession,
    tables: str,
    train_range: tuple[date, date] = (date(2025, 1, 1), date(2025, 12, 31)),
    valid_range: tuple[date, date] = (date(2026, 1, 1), date(2026, 3, 31)),
) -> DataFrame:
    """Train the baseline ridge on one date range, validate on another, record the run."""
    ledger = _fresh_ledger(spark, "train-on-splits")
    feats = feature_rows(spark, tables)
    day = F.col("run_date")
    train = feats.where(day.between(F.lit(train_range[0]), F.lit(train_range[1])))
    valid = feats.where(day.between(F.lit(valid_range[0]), F.lit(valid_range[1])))
    result = train_on_splits(ledger, train, valid, train_view="features 2025", valid_view="features 2026Q1")
    return ledger.predictions().where(F.col("run_id") == result["run_id"]).select("run_date", "house_id", "y_true", "y_pred")


def weekly_backtest_report(
    spark: SparkSession, tables: str, start: date = date(2025, 6, 2), end: date = date(2026, 3, 30)
) -> DataFrame:
    """Validation metrics of the weekly retraining for every Monday of a period."""
    return weekly_backtest(spark, feature_rows(spark, tables), mondays(start, end))


def validation_report(spark: SparkSession, tables: str, anchor: date = date(2026, 3, 2), alpha: float = 1.0) -> DataFrame:
    """What the weekly ridge trained on the 180 days before last week predicts for last week:
    validation rows with truth and prediction on the log scale.  Nothing is written."""
    _, preds, _ = window_fit(feature_rows(spark, tables), anchor, recipe.LOG_PRICE, "ridge", alpha)
    return preds


def retrain_and_promote_report(spark: SparkSession, tables: str, anchor: date = date(2026, 3, 30)) -> DataFrame:
    """Run the weekly retrain-and-promote job against the recorded ledger."""
    ledger = _fresh_ledger(spark, "retrain", base=tables)
    result = retrain_and_promote(ledger, feature_rows(spark, tables), anchor)
    return spark.createDataFrame(
        [tuple(result[k] for k in ("challenger_run_id", "champion_run_id", "challenger_rmse_medv", "champion_rmse_medv", "cutoff", "status"))],
        "challenger_run_id string, champion_run_id string, challenger_rmse_medv double, champion_rmse_medv double, cutoff double, status string",
    )


def challenger_selection_report(
    spark: SparkSession,
    tables: str,
    train_starts: Sequence[date] = (date(2025, 3, 23), date(2025, 9, 24), date(2025, 12, 23)),
    valid_start: date = date(2026, 3, 23),
) -> DataFrame:
    """Three challengers with a year, half a year and a quarter of training days, against the champion."""
    ledger = _fresh_ledger(spark, "challengers", base=tables)
    ends = {"train_end": valid_start - timedelta(days=1), "valid_start": valid_start, "valid_end": valid_start + timedelta(days=6)}
    windows = [{"train_start": start, **ends} for start in train_starts]
    # Feature rows are derived once; each challenger then reads only its days.
    features = cut_lineage(range_scan(feature_rows(spark, tables), min(train_starts), ends["valid_end"]))
    schema = (
        "train_start_dt date, train_end_dt date, n_train bigint, n_valid bigint, mae_medv double, rmse_medv double, "
        "is_best boolean, champion_run_id string, champion_rmse_medv double, cutoff double, promoted boolean"
    )
    found = select_challenger(ledger, features, windows)
    return spark.createDataFrame([{k: v for k, v in row.items() if k != "run_id"} for row in found], schema)
