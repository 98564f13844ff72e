"""Ledger reports against DuckDB, and linear fits against closed-form NumPy solutions."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.operators import ledger as ops
from pricewise.operators.linear import LinearModel, least_squares, moment_sums, prediction_column, prediction_sql
from pricewise.plans import features as fp
from pricewise.plans import runs, scoring, training
from pricewise.plans.ledger import Ledger
from pricewise.plans.warehouse import Warehouse
from pricewise.session import fresh_workspace
from tests.conftest import assert_frames_match, duck


@pytest.mark.parametrize(
    "job, sql, key",
    [
        (runs.regression_metrics_report, runs.REGRESSION_METRICS_SQL, ["run_id"]),
        (runs.rsq_report, runs.RSQ_SQL, ["run_id"]),
        (runs.price_scale_metrics_report, runs.PRICE_SCALE_METRICS_SQL, ["run_id"]),
        (runs.target_transform_report, runs.TARGET_TRANSFORM_SQL, ["run_id", "run_date", "house_id"]),
        (runs.run_lookup_report, runs.RUN_LOOKUP_SQL, ["run_id"]),
        (runs.active_champion_report, runs.ACTIVE_CHAMPION_SQL, ["champion_id"]),
        (runs.champion_history_report, runs.CHAMPION_HISTORY_SQL, ["champion_id"]),
        (runs.compare_to_active_report, runs.COMPARE_TO_ACTIVE_SQL, ["run_id"]),
        (runs.compare_runs_report, runs.COMPARE_RUNS_SQL, ["run_id", "champion_run_id"]),
        (runs.rank_runs_report, runs.RANK_RUNS_SQL, ["run_id"]),
        (runs.latest_model_report, runs.LATEST_MODEL_SQL, ["model_name"]),
        (runs.ledger_check_report, runs.LEDGER_CHECK_SQL, ["run_id"]),
        (runs.score_lineage_report, runs.SCORE_LINEAGE_SQL, ["run_date", "house_id"]),
        (runs.champion_timeline_report, runs.CHAMPION_TIMELINE_SQL, ["run_date"]),
        (runs.feature_drift_report, runs.FEATURE_DRIFT_SQL, ["run_date", "term"]),
        (runs.residual_by_segment_report, runs.RESIDUAL_BY_SEGMENT_SQL, ["segment_value"]),
        (runs.score_freshness_report, runs.SCORE_FRESHNESS_SQL, ["run_date"]),
        (scoring.export_csv_report, scoring.EXPORT_SQL, ["run_date", "house_id"]),
        (scoring.export_parquet_report, scoring.EXPORT_SQL, ["run_date", "house_id"]),
        (scoring.batch_predict_report, scoring.BATCH_PREDICT_SQL, ["run_date", "house_id"]),
        (scoring.ols_view_report, scoring.OLS_VIEW_SQL, ["run_date", "house_id"]),
        (scoring.ridge_view_report, scoring.RIDGE_VIEW_SQL, ["run_date", "house_id"]),
        (scoring.prediction_preview_report, scoring.PREDICTION_PREVIEW_SQL, ["run_date", "house_id"]),
    ],
)
def test_report_matches_sql(spark, tables, job, sql, key):
    assert_frames_match(job(spark, tables), duck(tables).sql(sql), key, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("job, sql, key", [
    (runs.regression_metrics_report, runs.REGRESSION_METRICS_SQL, ["run_id"]),
    (runs.ledger_check_report, runs.LEDGER_CHECK_SQL, ["run_id"]),
    (runs.latest_model_report, runs.LATEST_MODEL_SQL, ["model_name"]),
])
def test_odd_ledger_rows(spark, odd_tables, job, sql, key):
    assert_frames_match(job(spark, odd_tables), duck(odd_tables).sql(sql), key)


def _window_rows(tables, target):
    con = duck(tables)
    return con.sql(f"SELECT * FROM ({fp.TRAINING_FRAME_SQL.replace('log1p_medv', 'log1p_medv, medv', 1)}) "
                   "WHERE run_date BETWEEN DATE '2025-08-27' AND DATE '2026-02-22'").fetchnumpy()


def _closed_form(rows, target, ddof, penalty):
    X = np.column_stack([rows[c].astype(float) for c in recipe.FEATURES])
    y = rows[target].astype(float)
    mu, sd = X.mean(0), X.std(0, ddof=ddof)
    sd[sd == 0] = 1
    Z = (X - mu) / sd
    lam = penalty(len(y), y)
    w = np.linalg.solve(Z.T @ Z + lam * np.eye(X.shape[1]), Z.T @ (y - y.mean()))
    b = w / sd
    return np.concatenate([[y.mean() - mu @ b], b])


def _coefs(df):
    return np.array([r.coefficient if r.coefficient is not None else np.nan for r in df.orderBy("position").collect()])


def test_ridge_fit_matches_closed_form(spark, tables):
    want = _closed_form(_window_rows(tables, "log1p_medv"), "log1p_medv", 0, lambda n, y: 1.0)
    np.testing.assert_allclose(_coefs(training.ridge_fit_report(spark, tables)), want, rtol=1e-6, atol=1e-9)


def test_glmnet_fit_matches_closed_form(spark, tables):
    want = _closed_form(_window_rows(tables, "medv"), "medv", 1, lambda n, y: n * 1.0 / y.std())
    np.testing.assert_allclose(_coefs(training.glmnet_fit_report(spark, tables)), want, rtol=1e-6, atol=1e-9)


def test_ols_fit_drops_tax_norm_and_matches_lstsq(spark, tables):
    rows = _window_rows(tables, "medv")
    got = _coefs(training.ols_fit_report(spark, tables))
    assert np.isnan(got[-1]) and not np.isnan(got[:-1]).any()
    X = np.column_stack([np.ones(len(rows["medv"]))] + [rows[c].astype(float) for c in recipe.FEATURES[:-1]])
    want, *_ = np.linalg.lstsq(X, rows["medv"].astype(float), rcond=None)
    np.testing.assert_allclose(got[:-1], want, rtol=1e-5, atol=1e-8)


def test_ols_known_small_case(spark):
    # Small made-up table where y = x1 + x2 exactly, plus an aliased copy of x1.
    df = spark.createDataFrame([(1, 2, 3), (2, 1, 3), (3, 0, 3), (4, 1, 5), (5, 2, 7)], "x1 long, x2 long, y long")
    df = df.withColumn("x3", F.col("x1") / 1000)
    feats = ["x1", "x2", "x3"]
    model = least_squares(df, feats, "y")
    assert model.coefficients[2] is None
    assert abs(model.intercept) < 1e-9 and abs(model.coefficients[0] - 1) < 1e-9 and abs(model.coefficients[1] - 1) < 1e-9
    preds = [r.p for r in df.select(prediction_column(model).alias("p")).collect()]
    assert np.allclose(preds, [3, 3, 3, 5, 7])


def test_ols_keeps_nearly_collinear_columns(spark):
    # Made-up table: x2 differs from x1 by a ten-thousandth and still has a weight of 3000.
    rng = np.random.default_rng(3)
    x1, noise, x5 = rng.normal(400, 170, 500), rng.normal(0, 0.01, 500), rng.normal(6, 1, 500)
    x2 = x1 + noise
    table = np.column_stack([x1, x2, x1 / 1000, np.full(500, 0.1), x5, 7 + 2 * x1 + 3000 * x2 - 5 * x5])
    df = spark.createDataFrame(table.tolist(), "x1 double, x2 double, x3 double, x4 double, x5 double, y double")
    feats = ["x1", "x2", "x3", "x4", "x5"]
    model = least_squares(df, feats, "y")
    assert model.coefficients[2] is model.coefficients[3] is None
    np.testing.assert_allclose([model.coefficients[k] for k in (0, 1, 4)], [2, 3000, -5], rtol=1e-4)
    assert abs(model.intercept - 7) < 1e-3


def test_metrics_known_case(spark):
    df = spark.createDataFrame([("r", 1.0, 2.0), ("r", 2.0, 3.0), ("r", 3.0, 4.0)], "run_id string, y_true double, y_pred double")
    m = ops.regression_metrics(df).first()
    assert (m.mae, m.rmse, round(m.r2, 12)) == (1.0, 1.0, -0.5)
    assert abs(ops.squared_correlation(df).first().rsq - 1.0) < 1e-12
    const = spark.createDataFrame([("r", 1.0, 2.0), ("r", 1.0, 3.0)], df.schema)
    assert ops.regression_metrics(const).first().r2 is None


@pytest.mark.parametrize("challenger, qualifies", [(3.79, True), (3.80, False), (3.81, False)])
def test_promotion_cutoff_is_strict(spark, challenger, qualifies):
    v = ops.verdict(F.lit(challenger), F.lit(4.0), 0.05)
    assert spark.range(1).select(v["qualifies"].alias("q")).first().q is qualifies


def test_promote_closes_earlier_rows(spark, small_tables):
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "test-promote"), "tp_"), base=small_tables)
    runs_ = [r.run_id for r in ledger.registry().where("model_path IS NOT NULL").select("run_id").distinct().limit(2).collect()]
    t1, t2 = datetime(2026, 4, 1), datetime(2026, 4, 8)
    ledger.promote(runs_[0], now=t1)
    ledger.promote(runs_[1], now=t2)
    hist = ledger.champion_history()
    active = hist.where("is_active").collect()
    assert [r.run_id for r in active] == [runs_[1]]
    a = hist.where(F.col("promoted_at") == F.lit("2026-04-01 00:00:00").cast("timestamp")).first()
    assert a.active_to == t2 and not a.is_active
    assert hist.where("active_to IS NULL").count() == 1


def test_promote_refuses_unregistered_run(spark, small_tables):
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "test-promote2"), "tq_"), base=small_tables)
    with pytest.raises(LookupError):
        ledger.promote("no-such-run")


def test_training_records_a_complete_run(spark, tables):
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "test-train"), "tt_"))
    result = training.train_windowed(ledger, fp.feature_rows(spark, tables), date(2026, 3, 2), now=datetime(2026, 3, 2, 2))
    rid = result["run_id"]
    assert ledger.registry().where(F.col("run_id") == rid).count() == 1
    assert ledger.coefficients().where(F.col("run_id") == rid).count() == 19
    n_valid = ledger.predictions().where(F.col("run_id") == rid).count()
    assert n_valid == result["metrics"]["n_valid"] > 0
    again = training.train_windowed(ledger, fp.feature_rows(spark, tables), date(2026, 3, 2), run_id=rid, now=datetime(2026, 3, 2, 2))
    assert ledger.predictions().where(F.col("run_id") == rid).count() == n_valid
    assert again["metrics"] == result["metrics"]


def test_weekly_backtest_matches_single_window(spark, tables):
    feats = fp.feature_rows(spark, tables)
    bt = {r.anchor: r for r in training.weekly_backtest(spark, feats, [date(2026, 3, 2), date(2026, 2, 23)]).collect()}
    model, preds, info = training.window_fit(feats, date(2026, 3, 2), recipe.LOG_PRICE)
    m = ops.validation_metrics(preds)
    row = bt[date(2026, 3, 2)]
    assert row.n_train == info["n_train"] and row.n_valid == m["n_valid"]
    assert abs(row.rmse - m["rmse"]) < 1e-9 and abs(row.mae - m["mae"]) < 1e-9


def test_formula_view_equals_batch_prediction(spark, tables):
    view = scoring.ridge_view_report(spark, tables)
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "test-view"), "tv_"), base=tables)
    run = ops.latest_runs(ledger.registry(), [recipe.GLMNET_MODEL]).first()
    batch = scoring.batch_predict(fp.feature_rows(spark, tables), ledger.model(run.run_id), run.run_id)
    joined = view.join(batch, ["run_date", "house_id"], "full_outer")
    bad = joined.where(~F.col("predicted_medv_r_sql").eqNullSafe(F.col("y_pred")))
    assert bad.count() == 0


def test_scoring_has_no_shuffle_or_python(spark, tables):
    plan = scoring.batch_predict(
        spark.read.parquet(f"{tables}/housing_raw.parquet").withColumns({c: F.lit(1.0) for c in recipe.DERIVED_FEATURES}),
        LinearModel(recipe.FEATURES, 1.0, [0.5] * 18), "r", date(2026, 3, 1), date(2026, 3, 29),
    )._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "PushedFilters" in plan


def test_retrain_and_promote_decides_by_the_cutoff(spark, tables):
    feats = fp.feature_rows(spark, tables)
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "test-retrain"), "tr_"), base=tables)
    champ = ledger.active_champion()["run_id"]
    kept = training.retrain_and_promote(ledger, feats, date(2026, 3, 30), now=datetime(2026, 3, 30, 2))
    assert kept["champion_run_id"] == champ
    assert abs(kept["cutoff"] - kept["champion_rmse_medv"] * 0.95) < 1e-12
    assert (kept["status"] == "promoted") == (kept["challenger_rmse_medv"] < kept["cutoff"])
    assert ledger.registry().where(F.col("run_id") == kept["challenger_run_id"]).count() == 1
    active = ledger.active_champion()["run_id"]
    assert active == (kept["challenger_run_id"] if kept["status"] == "promoted" else champ)
    # With a negative required improvement any challenger qualifies and is promoted.
    forced = training.retrain_and_promote(ledger, feats, date(2026, 3, 30), min_improvement=-10.0, now=datetime(2026, 3, 30, 3))
    assert forced["status"] == "promoted"
    assert ledger.active_champion()["run_id"] == forced["challenger_run_id"]
    assert ledger.champion_history().where("is_active").count() == 1


def test_price_target_champion_and_empty_range(spark, tables):
    wh = Warehouse(spark, fresh_workspace(spark, "test-publish"), "tpub_")
    ledger = Ledger(wh, base=tables)
    run = ops.latest_runs(ledger.registry(), [recipe.GLMNET_MODEL]).first()
    ledger.promote(run.run_id, now=datetime(2026, 4, 1))
    feats = fp.feature_rows(spark, tables)
    scores = scoring.champion_scores(feats, ledger, date(2026, 3, 1), date(2026, 3, 29), datetime(2026, 4, 1))
    assert scores.where("y_pred_log1p IS NOT NULL").count() == 0
    assert scores.where("predicted_medv IS NOT NULL").count() > 0
    assert {r.target_col for r in scores.select("target_col").distinct().collect()} == {"medv"}
    empty = scoring.score_and_publish(wh, ledger, feats, date(2026, 3, 29), date(2026, 3, 1))
    assert (empty["rows_scored"], empty["rows_null_prediction"], empty["gold"]) == (0, 0, None)
    assert wh.read("gold").count() == 0


def test_rescore_stale_days_after_promotion(spark, small_tables):
    from pricewise.operators.keyed import write_days
    from pricewise.plans.runs import score_freshness

    wh = Warehouse(spark, fresh_workspace(spark, "test-rescore"), "trs_")
    ledger = Ledger(wh, base=small_tables)
    published = spark.read.parquet(f"{small_tables}/housing_scores.parquet")
    write_days(published, wh.path("gold"), "overwrite")
    champ = ledger.active_champion()["run_id"]
    stale_before = {r.run_date for r in score_freshness(wh.read("gold"), champ).where("rescore_needed").collect()}
    untouched = wh.read("gold").where(~F.col("run_date").isin(list(stale_before)))
    before = untouched.collect()
    result = scoring.rescore_stale_days(wh, ledger, fp.feature_rows(spark, small_tables), now=datetime(2026, 4, 1))
    assert result["days_rescored"] == len(stale_before) > 0
    after = score_freshness(wh.read("gold"), champ)
    assert after.where("rescore_needed").count() == 0
    assert sorted(wh.read("gold").where(~F.col("run_date").isin(list(stale_before))).collect()) == sorted(before)
    assert wh.read("gold").count() == published.count()


def test_best_of_several_windows(spark, tables):
    starts = [date(2025, 3, 23), date(2025, 9, 24), date(2025, 12, 23)]
    found = {r.train_start_dt: r for r in training.challenger_selection_report(spark, tables, starts, date(2026, 3, 23)).collect()}
    assert set(found) == set(starts)
    con = duck(tables)
    rows = con.sql(f"SELECT * FROM ({fp.TRAINING_FRAME_SQL}) WHERE run_date BETWEEN DATE '2025-03-23' AND DATE '2026-03-29'").df()
    day = rows["run_date"].dt.date
    valid = rows[day >= date(2026, 3, 23)]
    price = np.expm1(valid["log1p_medv"])
    for start, row in found.items():
        train = rows[(day >= start) & (day <= date(2026, 3, 22))]
        intercept, *beta = _closed_form(train, recipe.LOG_PRICE, 0, lambda n, y: 1.0)
        error = np.expm1(intercept + valid[recipe.FEATURES].to_numpy(float) @ beta) - price
        assert (row.n_train, row.n_valid) == (len(train), len(valid))
        assert np.isclose(row.rmse_medv, np.sqrt((error**2).mean()), rtol=1e-6)
        assert np.isclose(row.mae_medv, error.abs().mean(), rtol=1e-6)
    best = min(found.values(), key=lambda r: (r.rmse_medv, r.train_start_dt))
    assert [r.train_start_dt for r in found.values() if r.is_best] == [best.train_start_dt]
    assert all(r.promoted == (r.is_best and r.rmse_medv < r.cutoff) for r in found.values())


def test_predictions_are_deduplicated_without_sorting(spark, small_tables):
    preds = ops.distinct_predictions(spark.read.parquet(f"{small_tables}/run_predictions.parquet"))
    plan = preds._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_model_without_an_intercept_predicts_null(spark):
    model = LinearModel.from_rows([(0, "(intercept)", None), (1, "x", 2.0)])
    rows = spark.createDataFrame([(1.0,), (None,)], "x double")
    assert rows.select(prediction_column(model), F.expr(prediction_sql(model))).collect() == [(None, None)] * 2


def test_sums_of_a_fit_are_products_of_whole_batches(spark):
    rows = [(k % 3 or None, f"g{k % 2}", float(k), k * k / 7, 3.0 - k) for k in range(50)]
    found = moment_sums(spark.createDataFrame(rows, "a int, b string, x double, z double, y double"), ["x", "z"], "y", ["a", "b"])
    assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()  # hundreds of SQL sums a row are slow
    found = {(r["a"], r["b"]): r for r in found.collect()}
    assert len(found) == 6
    for (a, b), r in found.items():
        x, z, y = np.array([row[2:] for row in rows if row[:2] == (a, b)]).T
        assert r["n"] == len(x)
        expected = {"sy": y, "syy": y * y, "sx_1": z, "sxy_0": x * y, "sxx_0_1": x * z, "sxx_1_1": z * z}
        assert {name: r[name] for name in expected} == pytest.approx({name: v.sum() for name, v in expected.items()})
    empty = moment_sums(spark.createDataFrame([], "x double, y double"), ["x"], "y").first()
    assert (empty["n"], empty["sy"]) == (0, None)
