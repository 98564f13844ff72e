"""Jobs that carry rows between layers: corrections, batches of other layouts, serving sync."""

from __future__ import annotations

from datetime import date, datetime
from pricewise.plans import ingest
from pricewise.plans.features import feature_rows
from pricewise.plans.warehouse import Warehouse
from pricewise.session import fresh_workspace


def _features(spark, rows):
    """Feature rows made up for the test: (day of January 2026, house, rm)."""
    return spark.createDataFrame([(date(2026, 1, d), h, rm) for d, h, rm in rows], "run_date date, house_id bigint, rm double")


def test_batches_are_conformed_or_refused(spark):
    wh = Warehouse(spark, fresh_workspace(spark, "test-batches"))
    batches = {
        "reversed": _features(spark, [(1, 1, 5.0), (1, 2, 6.0)]).select("rm", "house_id", "run_date"),
        "no id": _features(spark, [(2, 1, 5.0), (2, None, 6.0), (3, None, 6.0)]),
        "no day column": _features(spark, [(4, 1, 5.0)]).drop("run_date"),
        "overlap": _features(spark, [(1, 1, 7.0), (5, 1, 8.0), (5, 1, 8.0)]),
    }
    found = ingest.load_batches(wh, "bronze", batches)
    assert found["no id"] == {"status": "refused", "rows_without_key": 2}
    assert found["no day column"] == {"status": "refused", "rows_without_key": 1}
    stored = sorted((r.run_date.day, r.house_id, r.rm, r.tax) for r in wh.read("bronze").collect())
    assert stored == [(1, 1, 5.0, None), (1, 2, 6.0, None), (5, 1, 8.0, None)]
