"""Weekly training from stored sums, the replay of all weeks, and training on given splits."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import engineer_features
from pricewise.operators import ledger as ops
from pricewise.operators.frames import training_windows
from pricewise.operators.keyed import upsert, write_days
from pricewise.operators.versions import first_version, latest_version
from pricewise.plans import ingest, training
from pricewise.plans.features import feature_rows
from pricewise.plans.fit_sums import refreshed_fit_sums
from pricewise.plans.ledger import Ledger
from pricewise.plans.refits import refit_corrected_runs
from pricewise.plans.replay import replay_lifecycle
from pricewise.plans.warehouse import Warehouse
from pricewise.session import fresh_workspace
from pricewise.streaming import live_scores
from tests.conftest import assert_frames_match, duck

ANCHOR = date(2026, 3, 2)


def _same_model(a, b):
    np.testing.assert_allclose([a.intercept, *a.coefficients], [b.intercept, *b.coefficients], rtol=1e-6, atol=1e-9)


def test_fit_sums_follow_corrections(spark, small_tables):
    wh = Warehouse(spark, fresh_workspace(spark, "test-sums"))
    write_days(feature_rows(spark, small_tables), wh.path("features"), "overwrite")
    features, sums = wh.read("features"), refreshed_fit_sums(wh)
    assert sums.count() == wh.days("features").count()
    model, preds, info = training.window_fit(features, ANCHOR, recipe.LOG_PRICE, day_sums=sums)
    whole, _, expected = training.window_fit(features, ANCHOR, recipe.LOG_PRICE)
    assert info == expected and preds.count() == info["n_valid"]
    _same_model(model, whole)
    assert len(refreshed_fit_sums(wh).inputFiles()) == len(sums.inputFiles())  # nothing was summed again
    # A made-up correction inside the training window.
    w = training_windows(ANCHOR)
    one = features.where(F.col("run_date").between(F.lit(w["train_start"]), F.lit(w["train_end"])) & F.col("medv").isNotNull()).limit(1)
    upsert(spark, wh.path("features"), one.withColumns({"rm": F.lit(90.0), "log1p_medv": F.lit(9.0)}).checkpoint(), recipe.KEYS, order_col=None)
    changed, _, _ = training.window_fit(wh.read("features"), ANCHOR, recipe.LOG_PRICE, day_sums=refreshed_fit_sums(wh))
    _same_model(changed, training.window_fit(wh.read("features"), ANCHOR, recipe.LOG_PRICE)[0])
    assert abs(changed.intercept - model.intercept) > 1e-6


def test_replay_equals_training_week_by_week(spark, small_tables):
    feed = spark.read.parquet(f"{small_tables}/housing_raw.parquet")
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "test-replay")))
    anchors = [date(2025, 12, 1) + timedelta(days=7 * k) for k in range(4)]
    found = sorted(replay_lifecycle(ledger, feed, anchors).collect())
    assert [r.anchor for r in found] == anchors
    rows = engineer_features(first_version(feed, recipe.KEYS), keep=["created_at"]).checkpoint()
    errors, models, champion = {}, {}, None
    for row in found:
        known = rows.where(F.col("created_at") < F.lit(f"{row.anchor} 02:00:00").cast("timestamp")).drop("created_at")
        models[row.anchor], preds, info = training.window_fit(known, row.anchor, recipe.LOG_PRICE)
        errors[row.anchor] = preds.agg(F.sqrt(F.avg(F.pow(F.expm1("y_true") - F.expm1("y_pred"), 2)))).first()[0]
        assert (row.n_train, row.n_valid) == (info["n_train"], info["n_valid"])
        np.testing.assert_allclose(row.rmse_medv, errors[row.anchor], rtol=1e-6)
        promoted = champion is None or errors[row.anchor] < 0.95 * errors[champion]
        champion = row.anchor if promoted else champion
        assert (row.promoted, row.champion_anchor) == (promoted, champion)
        week = rows.where(F.col("run_date").between(F.lit(row.anchor), F.lit(row.anchor + timedelta(days=6))))
        live = training.validation_predictions(training.training_frame(week.drop("created_at"))[0], models[champion], recipe.LOG_PRICE)
        price = live.agg(F.count("*"), F.sqrt(F.avg(F.pow(F.expm1("y_true") - F.expm1("y_pred"), 2)))).first()
        assert row.n_live == price[0]
        np.testing.assert_allclose(row.live_rmse_medv, price[1], rtol=1e-6)
    assert ledger.registry().count() == ledger.metrics().count() == 4
    assert ops.active_champion(ledger.champion_history(), ledger.registry()).first().promoted_at == datetime(champion.year, champion.month, champion.day, 2)


def test_training_on_splits_matches_closed_form(spark, small_tables):
    found = training.train_on_splits_report(spark, small_tables)
    rows = feature_rows(spark, small_tables).toPandas().dropna(subset=[*recipe.FEATURES, recipe.PRICE])
    train, valid = (rows[[d.year == year for d in rows["run_date"]]] for year in (2025, 2026))
    x, y = train[recipe.FEATURES].to_numpy(float), train[recipe.PRICE].to_numpy(float)
    mean, deviation = x.mean(0), x.std(0)
    deviation[deviation == 0] = 1
    z = (x - mean) / deviation
    weights = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y - y.mean()))
    expected = y.mean() + (valid[recipe.FEATURES].to_numpy(float) - mean) / deviation @ weights
    got = {(r.run_date, r.house_id): (r.y_true, r.y_pred) for r in found.collect()}
    assert len(got) == len(valid)
    want = dict(zip(zip(valid["run_date"], valid["house_id"]), zip(valid[recipe.PRICE], expected)))
    np.testing.assert_allclose([got[k] for k in want], list(want.values()), rtol=1e-6)


def test_second_ingest_reads_new_files_only(spark, small_tables):
    wh = Warehouse(spark, fresh_workspace(spark, "test-new-files"))
    feed, path = spark.read.parquet(f"{small_tables}/housing_raw.parquet"), f"{wh.root}/arriving"
    feed.where("run_date < '2025-03-01'").coalesce(1).write.parquet(path)
    first = ingest.load_new_files(wh, path)
    assert first["rows_inserted"] == wh.read("raw").count() > 0
    assert ingest.load_new_files(wh, path) == {"rows_inserted": 0, "rows_ignored": 0}
    feed.where("run_date between '2025-02-27' and '2025-03-02'").coalesce(1).write.mode("append").parquet(path)
    second = ingest.load_new_files(wh, path)
    assert sum(second.values()) == feed.where("run_date between '2025-02-27' and '2025-03-02'").count()
    assert wh.read("raw").count() == feed.where("run_date <= '2025-03-02'").select(*recipe.KEYS).distinct().count()


def test_live_scores_match_sql(spark, small_tables):
    assert_frames_match(live_scores.live_scores_report(spark, small_tables), duck(small_tables).sql(live_scores.LIVE_SCORES_SQL), recipe.KEYS)


def test_refits_equal_training_on_corrected_rows(spark, small_tables):
    feed = spark.read.parquet(f"{small_tables}/housing_raw.parquet")
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "test-refits")), base=small_tables)
    history = sorted(map(str, ledger.champion_history().collect()))
    found = {r.run_id: r for r in refit_corrected_runs(ledger, feed).collect()}
    expected = duck(small_tables).sql(
        """
        WITH k AS (SELECT run_date, house_id, min(created_at) AS lo, max(created_at) AS hi FROM housing_raw GROUP BY ALL),
        r AS (SELECT DISTINCT run_id, created_at, (params_json ->> 'train_start_dt')::DATE AS a, (params_json ->> 'train_end_dt')::DATE AS b
              FROM model_registry WHERE model_name = 'ridge_retrain_log1p')
        SELECT run_id, count(*) FROM k JOIN r ON run_date BETWEEN a AND b AND hi > lo AND hi > r.created_at GROUP BY run_id
        """
    )
    counts = dict(expected.fetchall())
    rows = engineer_features(latest_version(feed, recipe.KEYS)).checkpoint()
    registry = {r.run_id: json.loads(r.params_json) for r in ledger.registry().collect()}
    assert found and {r: n for r, n in counts.items() if r in found} == {r: f.n_corrected for r, f in found.items()}

    def price_error(preds):
        return preds.agg(F.sqrt(F.avg(F.pow(F.expm1("y_true") - F.expm1("y_pred"), 2)))).first()[0]

    for run in sorted(counts)[:6]:
        windows = {w: date.fromisoformat(registry[run][f"{w}_dt"]) for w in ("train_start", "train_end", "valid_start", "valid_end")}
        try:
            _, preds, info = training.window_fit(rows, windows, recipe.LOG_PRICE, alpha=registry[run]["alpha"])
        except ValueError:  # an empty window
            assert run not in found
            continue
        old = training.validation_predictions(rows.join(preds.select(*recipe.KEYS), recipe.KEYS), ledger.model(run), recipe.LOG_PRICE)
        assert (found[run].n_train, found[run].n_valid) == (info["n_train"], info["n_valid"])
        np.testing.assert_allclose([found[run].new_rmse_medv, found[run].old_rmse_medv], [price_error(preds), price_error(old)], rtol=1e-6)
    refits = ledger.registry().where(F.col("model_name") == recipe.WEEKLY_REFIT)
    assert {json.loads(r.params_json)["refit_of"] for r in refits.collect()} == set(found)
    assert sorted(map(str, ledger.champion_history().collect())) == history
    again = {r.run_id for r in refit_corrected_runs(ledger, feed).collect()}
    assert not again  # the refits already know every correction
