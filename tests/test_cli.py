"""The command line runs the scheduled jobs end to end on a small warehouse."""

from __future__ import annotations

import os

from pricewise.__main__ import main
from pricewise.plans.warehouse import Warehouse
from pricewise.session import fresh_workspace


def test_jobs_from_the_command_line(spark, small_tables):
    root = fresh_workspace(spark, "test-cli")
    feed = os.path.join(small_tables, "housing_raw.parquet")
    snapshot = os.path.join(small_tables, "house_snapshot.parquet")
    common = ["--warehouse", root, "--ledger-base", small_tables]
    ingest = main(["ingest", *common, "--feed", feed, "--snapshot", snapshot, "--start", "2026-02-01", "--end", "2026-03-31"], spark)
    assert ingest["sync"]["status"] == "synced"
    wh = Warehouse(spark, root)
    assert wh.read("raw").count() == wh.read("features").count() == wh.read("bronze").count() > 0
    again = main(["ingest", *common, "--feed", feed, "--snapshot", snapshot, "--start", "2026-02-01", "--end", "2026-03-31"], spark)
    assert again["raw"]["days_filled"] == 0 and again["sync"]["rows_inserted"] == 0
    scored = main(["score", *common, "--start", "2026-03-01", "--end", "2026-03-29", "--now", "2026-03-30T00:15:00",
                   "--export-base", f"{root}/exports"], spark)
    assert scored["rows_scored"] == wh.read("gold").count() > 0
    assert {e["format"] for e in scored["exports"]} == {"csv", "parquet"}
    exported = main(["export", *common, "--table", "gold", "--format", "csv", "--base", f"{root}/again"], spark)
    assert exported["rows"] == scored["rows_scored"]
