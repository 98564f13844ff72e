"""The housing recipe: names, feature order, targets and schedule settings.

Every operator takes column names as arguments; this module is the one configuration the
housing jobs pass in.  Values here mirror the published data model of the feed.
"""

from __future__ import annotations

from datetime import date

# Natural key of every day-keyed table.
KEYS = ["run_date", "house_id"]

# The 13 raw measurements of a house, in table order.
RAW_FEATURES = [
    "crim", "zn", "indus", "chas", "nox", "rm", "age",
    "dis", "rad", "tax", "ptratio", "b", "lstat",
]

# The five derived features, in table order.
DERIVED_FEATURES = [
    "rm_sq", "crime_tax_ratio", "lstat_ptratio_interact", "dis_rm_interact", "tax_norm",
]

# Model inputs in their fixed order: 13 raw, then 5 derived.
FEATURES = RAW_FEATURES + DERIVED_FEATURES

PRICE = "medv"
LOG_PRICE = "log1p_medv"
TARGETS = [PRICE, LOG_PRICE]

INTEGER_FEATURES = {"chas", "rad"}

# Columns a snapshot must provide (after name normalisation).
SNAPSHOT_COLUMNS = RAW_FEATURES + [PRICE]

INTERCEPT = "(intercept)"

# Feed span used as the default range of the daily jobs.
FEED_START = date(2025, 1, 1)
FEED_END = date(2026, 3, 31)

# Rolling windows of the weekly retraining: validation is the 7 days before the anchor,
# training the 180 days before that.
TRAIN_DAYS = 180
VALID_DAYS = 7

# Promotion rule: the challenger must beat the champion's price-scale RMSE by more than this.
MIN_RELATIVE_IMPROVEMENT = 0.05

# Model families recorded in the ledger.
WEEKLY_MODEL = "ridge_retrain_log1p"
WEEKLY_REFIT = "ridge_refit_log1p"
BASELINE_MODEL = "ridge_baseline"
OLS_MODEL = "lm_housing"
GLMNET_MODEL = "ridge_glmnet_housing"

# Daily sampler defaults.
SAMPLE_SIZE = 100
SAMPLE_SEED = 42

# Classifier measures and label.
MEASURES = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]
CLASS_LABEL = "target"
CLASSES = [0, 1, 2]
