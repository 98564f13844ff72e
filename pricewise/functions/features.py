"""Column expressions of the housing recipe.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation
and cost nothing beyond the projection they sit in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise import recipe


def derived_columns() -> dict[str, Column]:
    """The five derived features and the log target, keyed by output name.

    ``crime_tax_ratio`` is NULL unless ``tax`` is a positive number: zero, negative, NULL and
    NaN tax all give NULL (NaN compares greater than every number in Spark, so it is excluded
    explicitly).  NULL inputs give NULL and NaN inputs give NaN everywhere else.
    """
    tax = F.col("tax")
    return {
        "rm_sq": F.col("rm") * F.col("rm"),
        "crime_tax_ratio": F.when((tax > 0) & ~F.isnan(tax), F.col("crim") / tax),
        "lstat_ptratio_interact": F.col("lstat") * F.col("ptratio"),
        "dis_rm_interact": F.col("dis") * F.col("rm"),
        "tax_norm": tax / F.lit(1000.0),
        recipe.LOG_PRICE: log_target(F.col(recipe.PRICE)),
    }


def feature_table_columns() -> list[str]:
    """Column order of the feature tables (features, bronze, silver)."""
    return recipe.KEYS + recipe.RAW_FEATURES + recipe.DERIVED_FEATURES + [recipe.PRICE, recipe.LOG_PRICE]


def engineer_features(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Raw house rows -> feature rows: keys, 13 raw features, 5 derived, medv and log1p_medv.

    Columns named in ``keep`` are carried through after the feature columns.
    """
    derived = derived_columns()
    return raw.select(
        *[F.col(c) for c in recipe.KEYS + recipe.RAW_FEATURES],
        *[derived[c].alias(c) for c in recipe.DERIVED_FEATURES],
        F.col(recipe.PRICE),
        derived[recipe.LOG_PRICE].alias(recipe.LOG_PRICE),
        *[F.col(c) for c in keep],
    )


def log_target(price: Column) -> Column:
    """Forward target transform: ln(1 + price)."""
    return F.log1p(price)


def to_price_scale(value: Column, target_col: Column | str) -> Column:
    """Inverse target transform chosen per row by the run's target name.

    ``log1p_medv`` maps through exp(x) - 1, ``medv`` stays.  Any other target raises at run
    time (``raise_error``), so a mislabelled run fails the job instead of slipping through.
    """
    target = F.col(target_col) if isinstance(target_col, str) else target_col
    return (
        F.when(target == F.lit(recipe.LOG_PRICE), F.expm1(value))
        .when(target == F.lit(recipe.PRICE), value)
        .otherwise(F.raise_error(F.concat(F.lit("unsupported target column: "), F.coalesce(target, F.lit("NULL")))))
        .cast("double")
    )


def is_complete(columns: Iterable[str]) -> Column:
    """True when every column is non-NULL and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond
