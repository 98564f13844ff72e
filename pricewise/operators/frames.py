"""Model input frames: feature lists, complete rows, rolling windows and standardisation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.functions.features import is_complete


def infer_features(columns: Sequence[str], keys: Sequence[str] = recipe.KEYS, targets: Sequence[str] = recipe.TARGETS) -> list[str]:
    """Every column, in order, except the keys and the targets."""
    skip = set(keys) | set(targets)
    return [c for c in columns if c not in skip]


def training_frame(
    features: DataFrame,
    target: str = recipe.LOG_PRICE,
    feature_cols: Sequence[str] | None = None,
    keys: Sequence[str] = recipe.KEYS,
) -> tuple[DataFrame, list[str]]:
    """Keys, features and target of the rows where all of them are non-NULL and not NaN.

    Returns the frame and the feature list used.  A missing target column is an error.
    """
    if target not in features.columns:
        raise ValueError(f"target column {target!r} not found; available: {features.columns}")
    cols = list(feature_cols) if feature_cols is not None else infer_features(features.columns, keys)
    missing = [c for c in cols if c not in features.columns]
    if missing:
        raise ValueError(f"feature columns not found: {missing}")
    frame = features.where(
        F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & is_complete([*cols, target])
    ).select(*keys, *cols, target)
    return frame, cols


def training_windows(anchor: date, train_days: int = recipe.TRAIN_DAYS, valid_days: int = recipe.VALID_DAYS) -> dict[str, date]:
    """Inclusive windows for anchor day T: training T-187..T-8, validation T-7..T-1."""
    valid_end = anchor - timedelta(days=1)
    valid_start = anchor - timedelta(days=valid_days)
    train_end = valid_start - timedelta(days=1)
    train_start = train_end - timedelta(days=train_days - 1)
    return {
        "train_start": train_start,
        "train_end": train_end,
        "valid_start": valid_start,
        "valid_end": valid_end,
    }


def rolling_split(df: DataFrame, anchor: date, day_col: str = "run_date") -> DataFrame:
    """Rows of either window of ``anchor`` with a ``split`` label ('train' or 'valid')."""
    return window_split(df, training_windows(anchor), day_col)


def window_split(df: DataFrame, windows: dict[str, date], day_col: str = "run_date") -> DataFrame:
    """Rows of the training or validation window, labelled 'train' or 'valid' in ``split``.

    All bounds are inclusive literals, so a day-partitioned table is pruned to the days involved
    before anything else happens.  Windows that overlap are an error.
    """
    if windows["train_end"] >= windows["valid_start"]:
        raise ValueError("the training window must end before the validation window starts")
    train, valid = (F.col(day_col).between(F.lit(windows[f"{w}_start"]), F.lit(windows[f"{w}_end"])) for w in ("train", "valid"))
    return df.where(train | valid).withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("valid")))


def feature_moments(train: DataFrame, feature_cols: Sequence[str], ddof: int = 0) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation of each feature over ``train`` (one aggregate pass).

    ``ddof=0`` is the population deviation, ``ddof=1`` the sample one.  A zero (or undefined)
    deviation becomes 1 so a constant column standardises to 0.
    """
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = train.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(feature_cols)],
        *[sd(c).alias(f"s_{i}") for i, c in enumerate(feature_cols)],
    ).first()
    out = {}
    for i, c in enumerate(feature_cols):
        s = row[f"s_{i}"]
        out[c] = (row[f"m_{i}"], 1.0 if s is None or s == 0 else s)
    return out
