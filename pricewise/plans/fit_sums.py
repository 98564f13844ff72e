"""Stored statistics of the feature table, one row per day, from which weekly models are fitted.

The sums that a ridge fit needs add up over days.  Kept per day they let the weekly training read 180
small rows instead of half a year of houses.  Each row notes the last write to its day, so a corrected
day is summed again and unchanged days are never read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.operators.frames import training_frame
from pricewise.operators.keyed import current_parts, read_table, table_exists
from pricewise.operators.linear import moment_sums
from pricewise.plans.warehouse import Warehouse


def refreshed_fit_sums(wh: Warehouse, target: str = recipe.LOG_PRICE) -> DataFrame:
    """Sums of every day of the feature table, brought up to date; see ``moment_sums``.

    New sums are appended as one small file, and the newest row of a day counts.  Days without a
    complete row have a count of 0.
    """
    spark, path = wh.spark, f"{wh.root}/ml/fit_sums_{target}"
    latest: dict = {}
    for part in current_parts(spark, wh.path("features")):
        latest[part["run_date"]] = max(part["number"], latest.get(part["run_date"], 0))
    now = spark.createDataFrame(list(latest.items()), "run_date date, last_write bigint")  # one row per day
    stale = now
    if table_exists(spark, path):
        stale = now.join(read_table(spark, path), ["run_date", "last_write"], "left_anti")
    stale = spark.createDataFrame(stale.collect(), now.schema)
    if not stale.isEmpty() or not table_exists(spark, path):
        frame, features = training_frame(wh.read("features").join(F.broadcast(stale.select("run_date")), "run_date", "left_semi"), target)
        sums = stale.join(moment_sums(frame, features, target, ["run_date"]), "run_date", "left").na.fill(0)
        sums.coalesce(1).write.mode("append").parquet(path)
    return read_table(spark, path).join(F.broadcast(now), ["run_date", "last_write"], "left_semi").dropDuplicates(["run_date"]).drop("last_write")
