"""The run ledger of a deployment: registry, metrics, predictions, coefficients, champions.

A ledger reads the rows this warehouse wrote plus, optionally, a folder of ledger tables
recorded earlier (``model_registry``, ``run_predictions``, ``model_coefficients``,
``model_champion``); it only ever writes to its own warehouse.  A run is recorded in four
writes that all carry the run id and time: coefficients, predictions and metrics first,
the registry row last, so a registry row marks a complete run.  Each write replaces that
run's own partition, so recording the same run again is safe.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.timestamps import timestamp_literal, utc_now
from pricewise.operators import ledger as ops
from pricewise.operators.linear import LinearModel
from pricewise.plans.warehouse import Warehouse
from pricewise.sources.tables import read_source

BASE_TABLES = {
    "registry": "model_registry",
    "predictions": "run_predictions",
    "coefficients": "model_coefficients",
    "champion": "model_champion",
}


@dataclass
class Ledger:
    wh: Warehouse
    base: str | None = None

    @property
    def spark(self):
        return self.wh.spark

    def _with_base(self, name: str) -> DataFrame:
        own = self.wh.read(name)
        if self.base is None:
            return own
        earlier = read_source(self.spark, self.base, BASE_TABLES[name])
        return earlier.select(*[F.col(f.name).cast(f.dataType) for f in own.schema.fields]).unionByName(own)

    def registry(self) -> DataFrame:
        return self._with_base("registry")

    def predictions(self) -> DataFrame:
        return self._with_base("predictions")

    def coefficients(self) -> DataFrame:
        return self._with_base("coefficients")

    def metrics(self) -> DataFrame:
        return self.wh.read("metrics")

    def stored_history(self) -> DataFrame:
        if self.base is None:
            return self.spark.createDataFrame([], self.wh.schema("promotions")).select(
                "champion_id", "run_id", "model_name", "target_col", "promoted_at",
                F.col("promoted_at").alias("active_from"), F.lit(None).cast("timestamp").alias("active_to"),
                "promotion_reason", F.lit(True).alias("is_active"),
            )
        return read_source(self.spark, self.base, BASE_TABLES["champion"])

    def champion_history(self) -> DataFrame:
        """Stored history with this deployment's promotions applied."""
        return ops.history_with_promotions(self.stored_history(), self.wh.read("promotions"))

    def active_champion(self) -> dict:
        return ops.active_champion(self.champion_history(), self.registry()).first().asDict()

    def model(self, run_id: str) -> LinearModel:
        """The stored linear model of a run; a run without coefficient rows is an error."""
        rows = (
            self.coefficients()
            .where(F.col("run_id") == run_id)
            .dropDuplicates(["position"])
            .select("position", "term", "coefficient")
            .collect()
        )
        if not rows:
            raise LookupError(f"run {run_id} has no stored coefficients")
        return LinearModel.from_rows(rows)

    # writes ---------------------------------------------------------------------------

    def _write_run_rows(self, name: str, rows: DataFrame) -> None:
        (
            rows.select(*self.wh.schema(name).fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.wh.path(name))
        )

    def save_model(self, run_id: str, model: LinearModel) -> str:
        """Store a model's coefficient rows under its run id; returns the model location."""
        coef = self.spark.createDataFrame(model.rows(), "position int, term string, coefficient double")
        self._write_run_rows("coefficients", coef.withColumn("run_id", F.lit(run_id)).coalesce(1))
        return f"{self.wh.path('coefficients')}/run_id={run_id}"

    def record_run(
        self,
        *,
        run_id: str,
        model_name: str,
        target_col: str,
        params: dict,
        model: LinearModel,
        predictions: DataFrame,
        n_train: int,
        train_view: str,
        valid_view: str,
        created_at: datetime,
        save_model: bool = True,
    ) -> dict:
        """Write coefficients, predictions, metrics and, last, the registry row of a run.

        The metrics are taken from the written predictions, so these are computed only once.
        """
        spark = self.spark
        stamp = timestamp_literal(created_at)
        model_path = None
        if save_model:
            model_path = self.save_model(run_id, model)
        self._write_run_rows(
            "predictions",
            predictions.select(
                F.lit(run_id).alias("run_id"), F.lit(model_name).alias("model_name"), F.lit(target_col).alias("target_col"),
                "run_date", "house_id", "y_true", "y_pred", stamp.alias("created_at"),
            ),
        )
        written = self.wh.read("predictions").where(F.col("run_id") == run_id)
        metrics = {**ops.validation_metrics(written), "n_train": n_train}
        metric_row = spark.createDataFrame(
            [(run_id, model_name, target_col, metrics["n_train"], metrics["n_valid"], metrics["mae"], metrics["rmse"], metrics["r2"])],
            "run_id string, model_name string, target_col string, n_train bigint, n_valid bigint, mae double, rmse double, r2 double",
        ).withColumn("created_at", stamp)
        self._write_run_rows("metrics", metric_row.coalesce(1))
        registry_row = spark.createDataFrame(
            [(run_id, model_name, target_col, json.dumps(params, default=str), json.dumps(model.features), train_view, valid_view, model_path)],
            "run_id string, model_name string, target_col string, params_json string, feature_list_json string, "
            "train_view string, valid_view string, model_path string",
        ).withColumn("created_at", stamp)
        self._write_run_rows("registry", registry_row.coalesce(1))
        return {"run_id": run_id, "model_path": model_path, "metrics": metrics}

    def record_runs(self, runs: Sequence[dict], predictions: DataFrame, model_name: str, target_col: str) -> None:
        """Record many runs of one model family at once, in the same order as ``record_run``.

        Each run has run_id, model, n_train, params and created_at; ``predictions`` holds all their
        validation rows (run_id, keys, y_true, y_pred).
        """
        spark = self.spark
        facts = [
            (r["run_id"], model_name, target_col, json.dumps(r["params"], default=str), json.dumps(r["model"].features), "silver.housing_score",
             "silver.housing_score", f"{self.wh.path('coefficients')}/run_id={r['run_id']}", r["n_train"], r["created_at"].isoformat())
            for r in runs
        ]
        columns = "run_id, model_name, target_col, params_json, feature_list_json, train_view, valid_view, model_path".replace(",", " string,")
        registry = spark.createDataFrame(facts, f"{columns} string, n_train bigint, at string")
        registry = registry.withColumn("created_at", F.concat("at", F.lit("Z")).cast("timestamp")).drop("at")
        weights = [(r["run_id"], *row) for r in runs for row in r["model"].rows()]
        self._write_run_rows("coefficients", spark.createDataFrame(weights, "run_id string, position int, term string, coefficient double").coalesce(1))
        named = F.broadcast(registry.select("run_id", "model_name", "target_col", "n_train", "created_at"))  # one row per run
        rows = predictions.join(named, "run_id")
        self._write_run_rows("predictions", rows.hint("rebalance", "run_id"))
        self._write_run_rows("metrics", ops.regression_metrics(predictions).join(named, "run_id").coalesce(1))
        self._write_run_rows("registry", registry.coalesce(1))

    def promote(self, run_id: str, reason: str = "manual promotion", now: datetime | None = None, champion_id: str | None = None) -> dict:
        """Make a registered run with a stored model the champion.

        The promotion is one appended row (one file, committed at once); the history view
        closes every earlier active row at its time, so the history is never half updated.
        """
        now = now or utc_now()
        facts = ops.promotion_row(self.registry(), run_id, now)
        seq_row = self.wh.read("promotions").agg(F.max("promotion_seq").alias("m")).first()
        seq = (seq_row["m"] or 0) + 1
        champion_id = champion_id or str(uuid.uuid4())
        row = self.spark.createDataFrame(
            [(seq, champion_id, run_id, facts["model_name"], facts["target_col"], reason)],
            "promotion_seq bigint, champion_id string, run_id string, model_name string, target_col string, promotion_reason string",
        ).withColumn("promoted_at", timestamp_literal(now))
        row.select(*self.wh.schema("promotions").fieldNames()).coalesce(1).write.mode("append").parquet(self.wh.path("promotions"))
        return {"champion_id": champion_id, "run_id": run_id, "promoted_at": now, "promotion_seq": seq}
