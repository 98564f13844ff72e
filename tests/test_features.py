"""Feature-layer reports against independent DuckDB statements of the same results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from pricewise.functions.features import engineer_features
from pricewise.operators.frames import training_windows
from pricewise.plans import features as fp
from tests.conftest import assert_frames_match, duck

KEY = ["run_date", "house_id"]


@pytest.mark.parametrize(
    "job, sql, key",
    [
        (fp.feature_rows, fp.FEATURE_ROWS_SQL, KEY),
        (fp.complete_training_rows, fp.TRAINING_FRAME_SQL, KEY),
        (fp.features_today_report, fp.FEATURES_TODAY_SQL, KEY),
        (fp.target_today_report, fp.TARGET_TODAY_SQL, KEY),
        (fp.rolling_split_report, fp.ROLLING_SPLIT_SQL, KEY),
        (fp.range_scan_report, fp.RANGE_SCAN_SQL, None),
        (fp.standardize_report, fp.STANDARDIZE_SQL, KEY + ["term"]),
    ],
)
def test_report_matches_sql(spark, tables, job, sql, key):
    expected = duck(tables).sql(sql)
    assert_frames_match(job(spark, tables), expected, key, rel=1e-9, abs_=1e-9)


def test_feature_rows_on_odd_rows(spark, odd_tables):
    expected = duck(odd_tables).sql(fp.FEATURE_ROWS_SQL)
    assert_frames_match(fp.feature_rows(spark, odd_tables), expected, KEY)


def test_derived_values_of_a_known_row(spark):
    # A made-up house with round numbers so the derived values are easy to state.
    row = {"run_date": date(2025, 1, 1), "house_id": 1, "crim": 2.0, "zn": 0.0, "indus": 0.0, "chas": 0,
           "nox": 0.5, "rm": 6.0, "age": 10.0, "dis": 4.0, "rad": 1, "tax": 400.0, "ptratio": 15.0,
           "b": 390.0, "lstat": 10.0, "medv": 20.0}
    out = engineer_features(spark.createDataFrame([row])).first()
    assert out.rm_sq == 36.0
    assert out.crime_tax_ratio == 0.005
    assert out.lstat_ptratio_interact == 150.0
    assert out.dis_rm_interact == 24.0
    assert out.tax_norm == 0.4


@pytest.mark.parametrize("tax", [0.0, -5.0, None, float("nan")])
def test_non_positive_tax_gives_null_ratio(spark, tax):
    df = spark.createDataFrame([(date(2025, 1, 1), 1, 1.0, tax, 20.0)], "run_date date, house_id long, crim double, tax double, medv double")
    for c in ["zn", "indus", "nox", "rm", "age", "dis", "ptratio", "b", "lstat"]:
        df = df.withColumn(c, F.lit(1.0))
    df = df.withColumn("chas", F.lit(0)).withColumn("rad", F.lit(1))
    assert engineer_features(df).first().crime_tax_ratio is None


def test_training_windows_of_an_anchor():
    w = training_windows(date(2001, 6, 4))
    assert w == {
        "train_start": date(2000, 11, 29),
        "train_end": date(2001, 5, 27),
        "valid_start": date(2001, 5, 28),
        "valid_end": date(2001, 6, 3),
    }


def test_range_scan_reversed_range_is_empty(spark, tables):
    assert fp.range_scan_report(spark, tables, date(2025, 9, 20), date(2025, 9, 10)).count() == 0


def test_missing_target_fails(spark, tables):
    from pricewise.operators.frames import training_frame

    with pytest.raises(ValueError, match="target column"):
        training_frame(fp.feature_rows(spark, tables).drop("log1p_medv"))
