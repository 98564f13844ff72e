"""Layout and schemas of the layered tables.

A warehouse is a folder with one sub-folder per layer, one Parquet table per relation:

    public/daily_housing_raw        raw feed, key (run_date, house_id), first write wins
    public/housing_features         derived features, last write wins
    public/incomplete_house_days    keys set aside, with what they lack; complete_house_days: the others
    bronze/housing_features         warehouse copy of the features, first write wins
    gold/housing_predictions_daily  published scores, last write wins
    gold/publications, gold/deliveries   what was published, and what each serving table has had
    gold/housing_prediction_history every day by the champion then in force, first write wins
    ml/model_registry, ml/metrics, ml/predictions, ml/model_coefficients   run ledger (append)
    ml/champion_promotions          promotion log (append)

Day-keyed tables are cut by ``run_date`` and buckets of houses, so range scans prune to the days asked
for and keyed writes rewrite only the buckets they touch; ledger tables are partitioned by
``run_id`` so a run's rows are written, and found, in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise import recipe
from pricewise.operators.keyed import read_table, stored_days, table_exists

D = T.DoubleType()


def _features(fields: list[str]) -> list[T.StructField]:
    return [T.StructField(c, T.IntegerType() if c in recipe.INTEGER_FEATURES else D) for c in fields]


KEY_FIELDS = [T.StructField("run_date", T.DateType()), T.StructField("house_id", T.LongType())]

RAW_SCHEMA = T.StructType(
    KEY_FIELDS + _features(recipe.RAW_FEATURES) + [T.StructField("medv", D), T.StructField("created_at", T.TimestampType())]
)

FEATURE_SCHEMA = T.StructType(
    KEY_FIELDS + _features(recipe.RAW_FEATURES + recipe.DERIVED_FEATURES) + [T.StructField("medv", D), T.StructField("log1p_medv", D)]
)

SCORE_SCHEMA = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("champion_run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("target_col", T.StringType()),
        T.StructField("y_pred_log1p", D),
        T.StructField("predicted_medv", D),
        T.StructField("created_at", T.TimestampType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("champion_id", T.StringType()),
        T.StructField("champion_run_id", T.StringType()),
        T.StructField("predicted_medv", D),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("released_at", T.TimestampType()),
    ]
)

PUBLICATION_SCHEMA = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("start_dt", T.DateType()),
        T.StructField("end_dt", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("serving_table", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("target_col", T.StringType()),
        T.StructField("params_json", T.StringType()),
        T.StructField("feature_list_json", T.StringType()),
        T.StructField("train_view", T.StringType()),
        T.StructField("valid_view", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("target_col", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("mae", D),
        T.StructField("rmse", D),
        T.StructField("r2", D),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("target_col", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("house_id", T.LongType()),
        T.StructField("y_true", D),
        T.StructField("y_pred", D),
        T.StructField("created_at", T.TimestampType()),
    ]
)

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", D),
    ]
)

CHAMPION_SCHEMA = T.StructType(
    [
        T.StructField("champion_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("target_col", T.StringType()),
        T.StructField("promoted_at", T.TimestampType()),
        T.StructField("active_from", T.TimestampType()),
        T.StructField("active_to", T.TimestampType()),
        T.StructField("promotion_reason", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

PROMOTION_SCHEMA = T.StructType(
    [
        T.StructField("promotion_seq", T.LongType()),
        T.StructField("champion_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("target_col", T.StringType()),
        T.StructField("promoted_at", T.TimestampType()),
        T.StructField("promotion_reason", T.StringType()),
    ]
)

FORMULA_SCHEMA = T.StructType(
    [
        T.StructField("view_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("target_col", T.StringType()),
        T.StructField("prediction_column", T.StringType()),
        T.StructField("formula_sql", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# name -> (relative location, schema, partition column)
TABLES: dict[str, tuple[str, T.StructType, str | None]] = {
    "raw": ("public/daily_housing_raw", RAW_SCHEMA, "run_date"),
    "features": ("public/housing_features", FEATURE_SCHEMA, "run_date"),
    "quarantine": ("public/incomplete_house_days", QUARANTINE_SCHEMA, "run_date"),
    "usable": ("public/complete_house_days", FEATURE_SCHEMA, "run_date"),
    "bronze": ("bronze/housing_features", FEATURE_SCHEMA, "run_date"),
    "gold": ("gold/housing_predictions_daily", SCORE_SCHEMA, "run_date"),
    "history": ("gold/housing_prediction_history", HISTORY_SCHEMA, "run_date"),
    "publications": ("gold/publications", PUBLICATION_SCHEMA, None),
    "deliveries": ("gold/deliveries", DELIVERY_SCHEMA, None),
    "registry": ("ml/model_registry", REGISTRY_SCHEMA, "run_id"),
    "metrics": ("ml/metrics", METRICS_SCHEMA, "run_id"),
    "predictions": ("ml/predictions", PREDICTION_SCHEMA, "run_id"),
    "coefficients": ("ml/model_coefficients", COEFFICIENT_SCHEMA, "run_id"),
    "promotions": ("ml/champion_promotions", PROMOTION_SCHEMA, None),
    "formulas": ("ml/scoring_formulas", FORMULA_SCHEMA, None),
}


@dataclass
class Warehouse:
    """The layered tables under one root folder."""

    spark: SparkSession
    root: str
    namespace: str = ""

    def database(self, layer: str) -> str:
        """Catalog database holding this warehouse's views of a layer."""
        return f"{self.namespace}{layer}"

    def view_name(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{TABLES[name][0]}"

    def schema(self, name: str) -> T.StructType:
        return TABLES[name][1]

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The table in its declared column order, or an empty frame when absent."""
        return read_table(self.spark, self.path(name), self.schema(name))

    def days(self, name: str) -> DataFrame:
        """(run_date, n_rows) of the days that a day-keyed table holds, without opening its data files."""
        return stored_days(self.spark, self.path(name))

    def ensure(self, names: list[str] | None = None) -> dict:
        """Create the named tables (all by default) as empty tables when absent.

        An empty table is its folder: every read passes the declared schema, so no files
        (and no Spark job) are needed until rows arrive.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        created = []
        for name in names or list(TABLES):
            if not self.exists(name):
                path = jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(conf).mkdirs(path)
                created.append(name)
        return {"created": created}


def rows_without_key(df: DataFrame, keys: list[str]) -> int:
    """Number of rows with a NULL in any key column."""
    return df.where(F.greatest(*[F.col(k).isNull() for k in keys])).count()


def conform(df: DataFrame, schema: T.StructType, keys: list[str] | None = None) -> DataFrame:
    """Rows shaped to a table schema: columns in table order and type, missing columns added
    as NULL, ``created_at`` defaulted to the current time.  Rows with a NULL key are refused
    (one aggregate check) since keyed writes cannot place them."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            col = F.col(f.name).cast(f.dataType)
        else:
            col = F.lit(None).cast(f.dataType)
        if f.name == "created_at":
            col = F.coalesce(col, F.date_trunc("second", F.current_timestamp()))
        cols.append(col.alias(f.name))
    out = df.select(*cols)
    if keys:
        bad = rows_without_key(out, keys)
        if bad:
            raise ValueError(f"{bad} rows have a NULL key {keys}")
    return out
