"""Reports over a recorded run ledger (a folder holding model_registry, run_predictions,
model_coefficients and model_champion), and the promotion job."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import is_complete
from pricewise.functions.timestamps import utc_time_on
from pricewise.operators import ledger as ops
from pricewise.plans.features import FEATURE_ROWS_SQL, feature_rows
from pricewise.plans.ledger import Ledger
from pricewise.plans.warehouse import Warehouse
from pricewise.session import fresh_workspace
from pricewise.sources.tables import read_source


def _preds(spark: SparkSession, tables: str) -> DataFrame:
    return ops.distinct_predictions(read_source(spark, tables, "run_predictions"))


def regression_metrics_report(spark: SparkSession, tables: str) -> DataFrame:
    """MAE, RMSE and R^2 of every run's validation predictions on its own target scale."""
    return ops.regression_metrics(_preds(spark, tables))


REGRESSION_METRICS_SQL = """
WITH p AS (SELECT DISTINCT * FROM run_predictions)
SELECT run_id, count(*)::BIGINT AS n_valid, avg(abs(y_true - y_pred)) AS mae,
       sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
       CASE WHEN var_pop(y_true) = 0 THEN NULL ELSE 1 - avg((y_true - y_pred) ^ 2) / var_pop(y_true) END AS r2
FROM p GROUP BY run_id
"""


def rsq_report(spark: SparkSession, tables: str) -> DataFrame:
    """Squared correlation of truth and prediction per run."""
    return ops.squared_correlation(_preds(spark, tables))


RSQ_SQL = """
WITH p AS (SELECT DISTINCT * FROM run_predictions)
SELECT run_id, CASE WHEN var_pop(y_true) = 0 OR var_pop(y_pred) = 0 THEN NULL
                    ELSE covar_pop(y_true, y_pred) ^ 2 / (var_pop(y_true) * var_pop(y_pred)) END AS rsq
FROM p GROUP BY run_id
"""


def price_scale_metrics_report(spark: SparkSession, tables: str) -> DataFrame:
    """Price-scale MAE and RMSE per run, comparable across log and price targets."""
    return ops.price_scale_metrics(_preds(spark, tables))


_PRICE_SCALE_CTE = """
p AS (
  SELECT run_id, model_name, target_col, run_date, house_id,
         CASE target_col WHEN 'log1p_medv' THEN exp(y_true) - 1 WHEN 'medv' THEN y_true END AS medv_true,
         CASE target_col WHEN 'log1p_medv' THEN exp(y_pred) - 1 WHEN 'medv' THEN y_pred END AS medv_pred
  FROM (SELECT DISTINCT * FROM run_predictions)
),
m AS (
  SELECT run_id, model_name, target_col, count(*)::BIGINT AS n,
         avg(abs(medv_true - medv_pred)) AS mae_medv, sqrt(avg((medv_true - medv_pred) ^ 2)) AS rmse_medv
  FROM p GROUP BY run_id, model_name, target_col
)"""

PRICE_SCALE_METRICS_SQL = f"WITH {_PRICE_SCALE_CTE} SELECT * FROM m"


def target_transform_report(spark: SparkSession, tables: str) -> DataFrame:
    """Validation truths and predictions put back on the price scale."""
    return ops.price_scale(_preds(spark, tables)).select("run_id", "run_date", "house_id", "target_col", "medv_true", "medv_pred")


TARGET_TRANSFORM_SQL = f"WITH {_PRICE_SCALE_CTE} SELECT run_id, run_date, house_id, target_col, medv_true, medv_pred FROM p"


def run_lookup_report(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows of the runs named in the champion history."""
    return ops.lookup_runs(read_source(spark, tables, "model_registry"), read_source(spark, tables, "model_champion"))


RUN_LOOKUP_SQL = """
SELECT DISTINCT * FROM model_registry WHERE run_id IN (SELECT run_id FROM model_champion)
"""


def run_predictions_report(spark: SparkSession, tables: str) -> DataFrame:
    """The stored validation predictions of the active champion."""
    return ops.run_predictions(read_source(spark, tables, "run_predictions"), active_champion_report(spark, tables).first()["run_id"])


RUN_PREDICTIONS_SQL = """
SELECT DISTINCT * FROM run_predictions WHERE run_id = (
  SELECT c.run_id FROM model_champion c SEMI JOIN model_registry r USING (run_id)
  WHERE c.is_active ORDER BY c.promoted_at DESC, c.champion_id DESC LIMIT 1
)
"""


def best_new_run_report(spark: SparkSession, tables: str) -> DataFrame:
    """The best of the runs registered since the active champion was promoted."""
    champion = F.broadcast(active_champion_report(spark, tables).select("promoted_at"))  # one row
    newer = read_source(spark, tables, "model_registry").join(champion, F.col("created_at") > F.col("promoted_at"))
    return ops.best_run(read_source(spark, tables, "run_predictions"), [r["run_id"] for r in newer.select("run_id").distinct().collect()])


BEST_NEW_RUN_SQL = f"""
WITH {_PRICE_SCALE_CTE},
champion AS (
  SELECT c.promoted_at FROM model_champion c SEMI JOIN model_registry r USING (run_id)
  WHERE c.is_active ORDER BY c.promoted_at DESC, c.champion_id DESC LIMIT 1
),
errors AS (
  SELECT p.run_id, r.model_name, r.target_col, avg(abs(medv_true - medv_pred)) AS mae, sqrt(avg((medv_true - medv_pred) ^ 2)) AS rmse
  FROM p JOIN (SELECT DISTINCT run_id, model_name, target_col, created_at FROM model_registry) r ON p.run_id = r.run_id
  WHERE r.created_at > (SELECT promoted_at FROM champion) GROUP BY ALL
)
SELECT first(run_id ORDER BY rmse, run_id) AS best_run_id, first(model_name ORDER BY rmse, run_id) AS best_model_name,
       first(target_col ORDER BY rmse, run_id) AS best_target_col, min(rmse) AS best_rmse_medv,
       first(mae ORDER BY rmse, run_id) AS best_mae_medv, list(run_id ORDER BY rmse, run_id) AS ranking
FROM errors
"""


def active_champion_report(spark: SparkSession, tables: str) -> DataFrame:
    """The champion now in force with its model location."""
    return ops.active_champion(read_source(spark, tables, "model_champion"), read_source(spark, tables, "model_registry"))


ACTIVE_CHAMPION_SQL = """
SELECT c.*, r.model_path FROM model_champion c
JOIN (SELECT DISTINCT run_id, model_path FROM model_registry) r USING (run_id)
WHERE c.is_active ORDER BY c.promoted_at DESC, c.champion_id DESC LIMIT 1
"""


def champion_history_report(spark: SparkSession, tables: str) -> DataFrame:
    """Champion history rebuilt from promotion times."""
    return ops.rebuilt_history(read_source(spark, tables, "model_champion")).select(
        "champion_id", "run_id", "promoted_at", "active_to", "is_active"
    )


CHAMPION_HISTORY_SQL = """
SELECT champion_id, run_id, promoted_at,
       (SELECT min(o.promoted_at) FROM model_champion o WHERE o.promoted_at > c.promoted_at) AS active_to,
       (SELECT min(o.promoted_at) FROM model_champion o WHERE o.promoted_at > c.promoted_at) IS NULL AS is_active
FROM model_champion c
"""


def compare_to_active_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every registered run against the active champion on the price scale."""
    return ops.compare_to_champion(
        read_source(spark, tables, "model_registry"),
        read_source(spark, tables, "run_predictions"),
        read_source(spark, tables, "model_champion"),
    )


COMPARE_TO_ACTIVE_SQL = f"""
WITH {_PRICE_SCALE_CTE},
champ AS (
  SELECT c.run_id FROM model_champion c JOIN (SELECT DISTINCT run_id FROM model_registry) r USING (run_id)
  WHERE c.is_active ORDER BY c.promoted_at DESC, c.champion_id DESC LIMIT 1
),
cm AS (SELECT m.* FROM m JOIN champ USING (run_id))
SELECT m.run_id, m.rmse_medv AS challenger_rmse_medv, cm.rmse_medv AS champion_rmse_medv,
       m.mae_medv AS challenger_mae_medv, cm.mae_medv AS champion_mae_medv,
       cm.rmse_medv * (1 - 0.05) AS cutoff, m.rmse_medv < cm.rmse_medv * (1 - 0.05) AS qualifies,
       CASE WHEN m.rmse_medv < cm.rmse_medv * (1 - 0.05) THEN m.run_id ELSE cm.run_id END AS winner_run_id
FROM m CROSS JOIN cm
WHERE m.run_id IN (SELECT run_id FROM model_registry) AND m.run_id <> cm.run_id
"""


def compare_runs_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each registered run against the champions in force when it was created."""
    return ops.compare_to_champions_in_force(
        read_source(spark, tables, "model_registry"),
        read_source(spark, tables, "run_predictions"),
        read_source(spark, tables, "model_champion"),
    )


COMPARE_RUNS_SQL = f"""
WITH {_PRICE_SCALE_CTE},
h AS (
  SELECT run_id AS champion_run_id, promoted_at,
         (SELECT min(o.promoted_at) FROM model_champion o WHERE o.promoted_at > c.promoted_at) AS active_to
  FROM model_champion c
),
runs AS (SELECT DISTINCT run_id, created_at FROM model_registry),
pairs AS (
  SELECT DISTINCT runs.run_id, h.champion_run_id FROM runs JOIN h
    ON h.promoted_at <= runs.created_at AND (h.active_to IS NULL OR runs.created_at < h.active_to)
  WHERE h.champion_run_id <> runs.run_id
)
SELECT pairs.run_id, pairs.champion_run_id, a.rmse_medv AS challenger_rmse_medv, b.rmse_medv AS champion_rmse_medv,
       b.rmse_medv * (1 - 0.05) AS cutoff, a.rmse_medv < b.rmse_medv * (1 - 0.05) AS qualifies,
       CASE WHEN a.rmse_medv < b.rmse_medv * (1 - 0.05) THEN pairs.run_id ELSE pairs.champion_run_id END AS winner_run_id
FROM pairs JOIN m a ON a.run_id = pairs.run_id JOIN m b ON b.run_id = pairs.champion_run_id
"""


def rank_runs_report(spark: SparkSession, tables: str) -> DataFrame:
    """Registered runs ranked by price-scale validation RMSE."""
    return ops.rank_runs(read_source(spark, tables, "model_registry"), read_source(spark, tables, "run_predictions"))


RANK_RUNS_SQL = f"""
WITH {_PRICE_SCALE_CTE}
SELECT run_id, model_name, target_col, mae_medv, rmse_medv,
       (row_number() OVER (ORDER BY rmse_medv, run_id))::INTEGER AS rank
FROM m WHERE run_id IN (SELECT run_id FROM model_registry)
"""


def latest_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Newest recorded run of each model family."""
    return ops.latest_runs(read_source(spark, tables, "model_registry"))


LATEST_MODEL_SQL = """
SELECT model_name, run_id, target_col, created_at, model_path FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, run_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM model_registry)
) WHERE rn = 1
"""


def ledger_check_report(spark: SparkSession, tables: str) -> DataFrame:
    """Runs whose ledger records are incomplete or written more than once."""
    return ops.ledger_gaps(
        read_source(spark, tables, "model_registry"),
        read_source(spark, tables, "run_predictions"),
        read_source(spark, tables, "model_coefficients"),
    )


LEDGER_CHECK_SQL = """
WITH ids AS (
  SELECT run_id FROM model_registry UNION SELECT run_id FROM run_predictions UNION SELECT run_id FROM model_coefficients
),
t AS (
  SELECT ids.run_id,
    (SELECT count(*) FROM model_registry r WHERE r.run_id = ids.run_id)::BIGINT AS n_registry_rows,
    (SELECT count(*) FROM run_predictions p WHERE p.run_id = ids.run_id)::BIGINT AS n_prediction_rows,
    (SELECT count(*) FROM (SELECT DISTINCT run_date, house_id FROM run_predictions p WHERE p.run_id = ids.run_id))::BIGINT
      AS n_distinct_predictions,
    EXISTS (SELECT 1 FROM model_coefficients c WHERE c.run_id = ids.run_id) AS has_coefficients
  FROM ids
)
SELECT * FROM t
WHERE n_registry_rows <> 1 OR n_distinct_predictions = 0 OR n_prediction_rows <> n_distinct_predictions OR NOT has_coefficients
"""


def promote_report(
    spark: SparkSession,
    tables: str,
    family: str = recipe.WEEKLY_MODEL,
    now: datetime = datetime(2026, 3, 31, 0, 0, 0),
    reason: str = "manual promotion",
) -> DataFrame:
    """Promote the newest run of a family that has a stored model; return the history."""
    registry = ops.distinct_runs(read_source(spark, tables, "model_registry"))
    pick = (
        registry.where((F.col("model_name") == family) & F.col("model_path").isNotNull())
        .orderBy(F.desc("created_at"), F.desc("run_id"))
        .select("run_id")
        .first()
    )
    if pick is None:
        raise LookupError(f"no {family} run with a stored model")
    ledger = Ledger(Warehouse(spark, fresh_workspace(spark, "promote"), namespace=f"w{uuid.uuid4().hex[:8]}_"), base=tables)
    ledger.promote(pick["run_id"], reason=reason, now=now)
    return ledger.champion_history()


def score_lineage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each published score with the champion in force when it was written, and whether the
    score names that champion."""
    scores = read_source(spark, tables, "housing_scores").select("run_date", "house_id", "champion_run_id", "created_at")
    named = scores.withColumnRenamed("champion_run_id", "scored_by")
    looked_up = ops.champion_at(named, "created_at", read_source(spark, tables, "model_champion"))
    return looked_up.select(
        "run_date", "house_id", F.col("scored_by").alias("champion_run_id"), "created_at",
        F.col("champion_run_id").alias("in_force_run_id"),
        F.coalesce(F.col("scored_by") == F.col("champion_run_id"), F.lit(False)).alias("matches"),
    )


_INTERVALS_CTE = """
iv AS (
  SELECT promoted_at AS valid_from, max(champion_id) AS champion_id,
         arg_max(run_id, champion_id) AS run_id, arg_max(model_name, champion_id) AS model_name,
         (SELECT min(o.promoted_at) FROM model_champion o WHERE o.promoted_at > c.promoted_at) AS valid_to
  FROM model_champion c GROUP BY promoted_at
)"""

SCORE_LINEAGE_SQL = f"""
WITH {_INTERVALS_CTE}
SELECT s.run_date, s.house_id, s.champion_run_id, s.created_at, iv.run_id AS in_force_run_id,
       coalesce(s.champion_run_id = iv.run_id, false) AS matches
FROM housing_scores s LEFT JOIN iv
  ON iv.valid_from <= s.created_at AND (iv.valid_to IS NULL OR s.created_at < iv.valid_to)
"""


def champion_timeline_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every day of the feed, the champion in force when that day is scored
    (00:15 UTC the next day)."""
    days = read_source(spark, tables, "housing_raw").select("run_date").distinct()
    scored_at = utc_time_on(F.col("run_date"), 0, 15, days_later=1).alias("scored_at")
    looked_up = ops.champion_at(days.select("run_date", scored_at), "scored_at", read_source(spark, tables, "model_champion"))
    return looked_up.select("run_date", "scored_at", "champion_id", "champion_run_id", F.col("champion_model_name").alias("model_name"))


CHAMPION_TIMELINE_SQL = f"""
WITH {_INTERVALS_CTE},
d AS (SELECT DISTINCT run_date, CAST(run_date AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 15 MINUTE AS scored_at FROM housing_raw)
SELECT d.run_date, d.scored_at, iv.champion_id, iv.run_id AS champion_run_id, iv.model_name
FROM d LEFT JOIN iv ON iv.valid_from <= d.scored_at AND (iv.valid_to IS NULL OR d.scored_at < iv.valid_to)
"""


def feature_drift(features: DataFrame, train_start, train_end, z_limit: float = 4.0) -> DataFrame:
    """Per day after a training window and per feature: the day's mean against the window's.

    ``z`` is the shift of the day's mean from the training mean in standard errors
    (training population deviation / sqrt(n)); ``drifted`` flags |z| above ``z_limit``.
    Both sides count complete rows only, as training does; otherwise rows that training leaves
    out would look like drift.  Training moments are one feature-sized aggregate, applied as
    literals; daily means are one aggregate per day before the per-feature
    unpivot, so rows are never multiplied by the number of features.
    """
    day = F.col("run_date")
    window = features.where((day >= F.lit(train_start)) & (day <= F.lit(train_end)))
    stats = window.where(is_complete(recipe.FEATURES)).agg(
        *[F.avg(c).alias(f"m_{c}") for c in recipe.FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in recipe.FEATURES],
    ).first()
    later = features.where((day > F.lit(train_end)) & is_complete(recipe.FEATURES))
    daily = later.groupBy("run_date").agg(
        *[F.count(c).alias(f"n_{c}") for c in recipe.FEATURES], *[F.avg(c).alias(f"a_{c}") for c in recipe.FEATURES]
    )
    per_term = [
        F.struct(
            F.lit(c).alias("term"),
            F.col(f"n_{c}").cast("bigint").alias("n"),
            F.col(f"a_{c}").alias("day_mean"),
            F.lit(stats[f"m_{c}"]).cast("double").alias("train_mean"),
            F.lit(stats[f"s_{c}"]).cast("double").alias("train_sd"),
        )
        for c in recipe.FEATURES
    ]
    long = daily.select("run_date", F.explode(F.array(*per_term)).alias("t")).select("run_date", "t.*")
    z = F.try_divide(F.col("day_mean") - F.col("train_mean"), F.col("train_sd") / F.sqrt(F.col("n")))
    return long.withColumn("z", z).withColumn("drifted", F.coalesce(F.abs(F.col("z")) > F.lit(z_limit), F.lit(False)))


def feature_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Feature drift of the days after the active champion's training window."""
    champion = ops.active_champion(read_source(spark, tables, "model_champion"), read_source(spark, tables, "model_registry")).first()
    params = ops.lookup_runs(read_source(spark, tables, "model_registry"), spark.createDataFrame([(champion["run_id"],)], "run_id string"))
    window = json.loads(params.first()["params_json"])
    start = datetime.strptime(window["train_start_dt"], "%Y-%m-%d").date()
    end = datetime.strptime(window["train_end_dt"], "%Y-%m-%d").date()
    return feature_drift(feature_rows(spark, tables), start, end)


def _drift_sql() -> str:
    feats = recipe.FEATURES
    complete = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in feats)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in feats)
    per_day = ", ".join(
        f"count(CASE WHEN NOT isnan({c}) THEN {c} END) AS n_{c}, avg(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END) AS a_{c}"
        for c in feats
    )
    rows = " UNION ALL ".join(
        f"SELECT run_date, '{c}' AS term, n_{c}::BIGINT AS n, a_{c} AS day_mean, m_{c} AS train_mean, s_{c} AS train_sd FROM d, st"
        for c in feats
    )
    return f"""
WITH f AS ({FEATURE_ROWS_SQL}),
champ AS (
  SELECT c.run_id FROM model_champion c JOIN (SELECT DISTINCT run_id FROM model_registry) r USING (run_id)
  WHERE c.is_active ORDER BY c.promoted_at DESC, c.champion_id DESC LIMIT 1
),
w AS (
  SELECT CAST(json_extract_string(params_json, '$.train_start_dt') AS DATE) AS lo,
         CAST(json_extract_string(params_json, '$.train_end_dt') AS DATE) AS hi
  FROM model_registry WHERE run_id = (SELECT run_id FROM champ) LIMIT 1
),
st AS (SELECT {stats} FROM f, w WHERE run_date BETWEEN w.lo AND w.hi AND {complete}),
d AS (SELECT run_date, {per_day} FROM f, w WHERE run_date > w.hi AND {complete} GROUP BY run_date),
l AS ({rows})
SELECT *, CASE WHEN train_sd = 0 OR n = 0 THEN NULL ELSE (day_mean - train_mean) / (train_sd / sqrt(n)) END AS z,
       coalesce(abs(CASE WHEN train_sd = 0 OR n = 0 THEN NULL ELSE (day_mean - train_mean) / (train_sd / sqrt(n)) END) > 4.0, false) AS drifted
FROM l
"""


FEATURE_DRIFT_SQL = _drift_sql()


def residual_by_segment(preds: DataFrame, features: DataFrame, run_id: str, segment: str) -> DataFrame:
    """Price-scale error of one run's validation rows per value of a feature column.

    The run's predictions cover a few days, so the feature rows are first narrowed to those
    days (a broadcast day list) before the key join; the per-segment aggregate is partial
    per task, so a segment holding most rows is no hotter than any other.
    """
    rows = ops.price_scale(ops.distinct_predictions(preds.where(F.col("run_id") == run_id)))
    days = rows.select("run_date").distinct()
    feats = features.join(F.broadcast(days), "run_date", "left_semi").select("run_date", "house_id", segment)
    e = F.col("medv_pred") - F.col("medv_true")
    return (
        rows.join(feats, ["run_date", "house_id"], "left")
        .groupBy(F.col(segment).alias("segment_value"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(e).alias("bias_medv"),
            F.avg(F.abs(e)).alias("mae_medv"),
            F.sqrt(F.avg(e * e)).alias("rmse_medv"),
        )
        .select(F.lit(run_id).alias("run_id"), F.lit(segment).alias("segment"), "segment_value", "n", "bias_medv", "mae_medv", "rmse_medv")
    )


def residual_by_segment_report(spark: SparkSession, tables: str, segment: str = "rad") -> DataFrame:
    """The active champion's validation error per value of a feature (default: rad)."""
    champion = ops.active_champion(read_source(spark, tables, "model_champion"), read_source(spark, tables, "model_registry")).first()
    return residual_by_segment(read_source(spark, tables, "run_predictions"), feature_rows(spark, tables), champion["run_id"], segment)


def _residual_sql() -> str:
    return f"""
WITH {_PRICE_SCALE_CTE},
champ AS (
  SELECT c.run_id FROM model_champion c JOIN (SELECT DISTINCT run_id FROM model_registry) r USING (run_id)
  WHERE c.is_active ORDER BY c.promoted_at DESC, c.champion_id DESC LIMIT 1
),
f AS ({FEATURE_ROWS_SQL}),
r AS (SELECT p.*, f.rad FROM p LEFT JOIN f USING (run_date, house_id) WHERE p.run_id = (SELECT run_id FROM champ))
SELECT (SELECT run_id FROM champ) AS run_id, 'rad' AS segment, rad AS segment_value, count(*)::BIGINT AS n,
       avg(medv_pred - medv_true) AS bias_medv, avg(abs(medv_pred - medv_true)) AS mae_medv,
       sqrt(avg((medv_pred - medv_true) ^ 2)) AS rmse_medv
FROM r GROUP BY rad
"""


RESIDUAL_BY_SEGMENT_SQL = _residual_sql()


def score_freshness(scores: DataFrame, active_run_id: str) -> DataFrame:
    """Per published day: rows, how many champions scored them, the last scoring time, and
    the rows not scored by the active champion (those to re-score after a promotion)."""
    stale = F.col("champion_run_id") != F.lit(active_run_id)
    return scores.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("champion_run_id").cast("bigint").alias("n_champions"),
        F.max("created_at").alias("last_scored_at"),
        F.count(F.when(stale, 1)).cast("bigint").alias("n_stale"),
    ).withColumn("active_run_id", F.lit(active_run_id)).withColumn("rescore_needed", F.col("n_stale") > 0)


def score_freshness_report(spark: SparkSession, tables: str) -> DataFrame:
    """Freshness of every published day against the active champion."""
    champion = ops.active_champion(read_source(spark, tables, "model_champion"), read_source(spark, tables, "model_registry")).first()
    return score_freshness(read_source(spark, tables, "housing_scores"), champion["run_id"])


SCORE_FRESHNESS_SQL = """
WITH champ AS (
  SELECT c.run_id FROM model_champion c JOIN (SELECT DISTINCT run_id FROM model_registry) r USING (run_id)
  WHERE c.is_active ORDER BY c.promoted_at DESC, c.champion_id DESC LIMIT 1
)
SELECT run_date, count(*)::BIGINT AS n_rows, count(DISTINCT champion_run_id)::BIGINT AS n_champions,
       max(created_at) AS last_scored_at,
       count(CASE WHEN champion_run_id <> (SELECT run_id FROM champ) THEN 1 END)::BIGINT AS n_stale,
       (SELECT run_id FROM champ) AS active_run_id,
       count(CASE WHEN champion_run_id <> (SELECT run_id FROM champ) THEN 1 END) > 0 AS rescore_needed
FROM housing_scores GROUP BY run_date
"""


def live_accuracy(scores: DataFrame, feed: DataFrame, preds: DataFrame) -> DataFrame:
    """Published scores against the prices that the feed reports, per day and champion.

    The newest version of a raw row is the truth.  A champion whose live error is well above its
    validation error needs a successor.
    """
    truth = feed.groupBy(*recipe.KEYS).agg(F.max_by("medv", "created_at").alias("truth"))
    error = F.col("predicted_medv") - F.col("truth")
    error = F.when(~F.isnan(error), error)
    live = (
        scores.join(truth, recipe.KEYS, "left")
        .groupBy("run_date", "champion_run_id")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count(error).alias("n_evaluated"),
            F.avg(error).alias("bias_medv"),
            F.avg(F.abs(error)).alias("mae_medv"),
            F.sqrt(F.avg(error * error)).alias("rmse_medv"),
        )
    )
    validation = ops.price_scale_metrics(ops.distinct_predictions(preds)).select(
        F.col("run_id").alias("champion_run_id"), F.col("rmse_medv").alias("validation_rmse_medv")
    )
    return live.join(validation, "champion_run_id", "left").select(*live.columns, "validation_rmse_medv")


def live_accuracy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Live error of the published scores next to each champion's validation error."""
    return live_accuracy(*(read_source(spark, tables, name) for name in ("housing_scores", "housing_raw", "run_predictions")))


LIVE_ACCURACY_SQL = f"""
WITH {_PRICE_SCALE_CTE},
t AS (SELECT run_date, house_id, arg_max(coalesce(medv, 'nan'::DOUBLE), created_at) AS truth FROM housing_raw GROUP BY ALL),
e AS (
  SELECT s.run_date, s.champion_run_id,
         CASE WHEN NOT isnan(s.predicted_medv - t.truth) THEN s.predicted_medv - t.truth END AS e
  FROM housing_scores s LEFT JOIN t USING (run_date, house_id)
),
l AS (
  SELECT run_date, champion_run_id, count(*) AS n_scored, count(e) AS n_evaluated, avg(e) AS bias_medv,
         avg(abs(e)) AS mae_medv, sqrt(avg(e * e)) AS rmse_medv
  FROM e GROUP BY ALL
)
SELECT l.*, m.rmse_medv AS validation_rmse_medv FROM l LEFT JOIN m ON m.run_id = l.champion_run_id
"""
