"""Publications that stop half-way, reconciliation with the serving database, and checks of recorded runs."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.operators import ledger as ops
from pricewise.plans import  quarantine, reproduction, runs
from pricewise.plans.features import feature_rows
from pricewise.plans.warehouse import SCORE_SCHEMA
from tests.conftest import assert_frames_match, duck


class Serving:
    """Stands in for a serving table: keeps rows by key, and can be down."""

    def __init__(self, table="scores"):
        self.table, self.rows, self.up = table, {}, True

    def upsert(self, batch):
        if not self.up:
            raise ConnectionError("down")
        self.rows |= {(r.run_date.day, r.house_id): r.predicted_medv for r in batch.collect()}


def _scores(spark, at, values):
    rows = [(date(2026, 1, d), h, "run", "m", "medv", None, p, at) for d, h, p in values]
    return spark.createDataFrame(rows, SCORE_SCHEMA)


@pytest.mark.parametrize(
    "job, sql, key",
    [
        (runs.run_predictions_report, runs.RUN_PREDICTIONS_SQL, recipe.KEYS),
        (runs.best_new_run_report, runs.BEST_NEW_RUN_SQL, None),
        (reproduction.reproduction_report, reproduction.REPRODUCTION_SQL, ["run_id"]),
        (quarantine.quarantine_report, quarantine.QUARANTINE_SQL, recipe.KEYS),
    ],
)
def test_report_matches_sql(spark, small_tables, job, sql, key):
    assert_frames_match(job(spark, small_tables), duck(small_tables).sql(sql), key)


def test_lookups_of_unknown_runs_fail(spark, small_tables):
    preds = spark.read.parquet(f"{small_tables}/run_predictions.parquet")
    known = preds.first().run_id
    with pytest.raises(LookupError, match="nobody"):
        ops.run_predictions(preds, "nobody")
    with pytest.raises(LookupError, match="nobody"):
        ops.best_run(preds, [known, "nobody"])
    with pytest.raises(ValueError):
        ops.best_run(preds, [])
    assert ops.best_run(preds, [known, known]).first().ranking == [known]


def test_altered_runs_are_not_reproduced(spark, small_tables):
    preds, coefficients = (spark.read.parquet(f"{small_tables}/{name}.parquet") for name in ("run_predictions", "model_coefficients"))
    features = feature_rows(spark, small_tables)
    run = reproduction.reproduce_runs(preds, coefficients, features).where("reproduced and n_rows > 1").first()
    own = preds.where(F.col("run_id") == run.run_id)
    nudged = coefficients.withColumn("coefficient", F.col("coefficient") + F.when(F.col("position") == 0, 1e-3).otherwise(0))
    for model, wrong in ((nudged, run.n_rows), (coefficients.limit(0), run.n_rows), (coefficients, 0)):
        assert reproduction.reproduce_runs(own, model, features).first().n_wrong_prediction == wrong
    with pytest.raises(Exception, match="unsupported target"):
        reproduction.reproduce_runs(own.withColumn("target_col", F.lit("rent")), coefficients, features).collect()
