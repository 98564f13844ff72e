"""Prices given to houses as they arrive.

Each version of a house-day is priced by the champion in force when it arrived.  The table of prices is
also the state: a batch only replaces keys of which it brings a newer version, so neither the order of
arrival nor a replayed batch nor a later promotion changes a price.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricewise import recipe
from pricewise.functions.features import engineer_features
from pricewise.operators.keyed import read_table, rebuild
from pricewise.operators.versions import latest_version
from pricewise.plans.features import FEATURE_ROWS_SQL
from pricewise.plans.history import _HELD_CTE, _price_sql, champions_in_force, price_by
from pricewise.plans.ledger import Ledger
from pricewise.plans.warehouse import KEY_FIELDS, Warehouse
from pricewise.session import cut_lineage, fresh_workspace
from pricewise.sources.tables import source_path
from pricewise.streaming.sources import run_to_end, table_stream

LIVE_SCORE_SCHEMA = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("champion_run_id", T.StringType()),
        T.StructField("predicted_medv", T.DoubleType()),
    ]
)


def price_arrivals(raw: DataFrame, ledger: Ledger) -> DataFrame:
    """The newest version of each key in ``raw`` with its price; NULL before the first champion."""
    rows = engineer_features(latest_version(raw, recipe.KEYS), keep=["created_at"]).withColumnRenamed("created_at", "due")
    champions = champions_in_force(rows.select("due").distinct(), ledger).select("due", "run")
    price = F.when(F.col("run").isNotNull(), price_by("run"))
    return rows.join(champions, "due", "left").select(
        *recipe.KEYS, F.col("due").alias("arrived_at"), F.col("run.run_id").alias("champion_run_id"), price.alias("predicted_medv")
    )


def keep_live_scores(feed: DataFrame, ledger: Ledger, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the price of each key's newest version in ``table_path`` until all files have been read."""

    def merge(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        priced = cut_lineage(price_arrivals(batch, Ledger(Warehouse(session, ledger.wh.root), ledger.base)))
        rebuild(session, table_path, priced, recipe.KEYS, lambda stored, new: latest_version(stored.unionByName(new), recipe.KEYS, "arrived_at"))

    return feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def live_scores_report(spark: SparkSession, tables: str) -> DataFrame:
    """The whole feed priced as a stream."""
    work = fresh_workspace(spark, "live-scores")
    ledger = Ledger(Warehouse(spark, work, namespace=f"w{uuid.uuid4().hex[:8]}_"), base=tables)
    run_to_end(keep_live_scores(table_stream(spark, source_path(tables, "housing_raw")), ledger, f"{work}/live", f"{work}/progress"))
    return read_table(spark, f"{work}/live", LIVE_SCORE_SCHEMA)


LIVE_SCORES_SQL = f"""
WITH {_HELD_CTE.replace(FEATURE_ROWS_SQL, FEATURE_ROWS_SQL.replace("ORDER BY created_at", "ORDER BY created_at DESC"))},
arrivals AS (SELECT run_date, house_id, max(created_at) AS arrived_at FROM housing_raw GROUP BY ALL)
SELECT f.run_date, f.house_id, arrived_at, h.run_id AS champion_run_id,
       CASE WHEN h.run_id IS NOT NULL THEN {_price_sql("k", "h.target_col")} END AS predicted_medv
FROM f JOIN arrivals USING (run_date, house_id)
LEFT JOIN held h ON arrived_at >= h.promoted_at AND (h.held_until IS NULL OR arrived_at < h.held_until)
LEFT JOIN k ON k.run_id = h.run_id
"""
