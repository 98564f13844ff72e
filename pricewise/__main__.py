"""Command line for the scheduled jobs: ``python -m pricewise <job> [options]``.

Each job prints its result (counts, ids, statuses) as one JSON line, so any scheduler can run
it and keep the outcome.  Dates are ISO days; ``--now`` pins the job clock for reruns.

    ingest    raw feed -> raw, features and warehouse tables (daily, after the feed lands)
    retrain   weekly challenger for an anchor Monday, promoted only if clearly better
    promote   make a recorded run the champion (the first champion is set this way)
    score     score a day range with the champion and publish it (gold, exports)
    sync      new feature rows of a database -> warehouse table
    reconcile all differences between a database and the warehouse table, repaired
    export    export one warehouse table as CSV or Parquet
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import date, datetime, timedelta
from pathlib import Path

from pricewise import recipe
from pricewise.session import apply_settings, build_session


def _day(text: str) -> date:
    return date.fromisoformat(text)


def _time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m pricewise", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def common(sp):
        sp.add_argument("--warehouse", required=True, help="root folder of the layered tables")
        sp.add_argument("--ledger-base", default=None, help="folder of earlier ledger tables to read as well")
        sp.add_argument("--now", type=_time, default=None, help="job clock (UTC), default: now")

    ingest = sub.add_parser("ingest", help="bring raw, features and warehouse up to date")
    common(ingest)
    ingest.add_argument("--feed", required=True, help="Parquet path of the raw feed")
    ingest.add_argument("--new-files", action="store_true", help="read only feed files that arrived since the last such run")
    ingest.add_argument("--snapshot", required=True, help="Parquet path of the house snapshot")
    ingest.add_argument("--start", type=_day, default=recipe.FEED_START)
    ingest.add_argument("--end", type=_day, default=None, help="default: today")
    ingest.add_argument("--sample-size", type=int, default=recipe.SAMPLE_SIZE)
    ingest.add_argument("--seed", type=int, default=recipe.SAMPLE_SEED)

    retrain = sub.add_parser("retrain", help="weekly challenger, promoted only if clearly better")
    common(retrain)
    retrain.add_argument("--anchor", type=_day, required=True, help="the Monday being trained for")
    retrain.add_argument("--alpha", type=float, default=1.0)
    retrain.add_argument("--min-improvement", type=float, default=recipe.MIN_RELATIVE_IMPROVEMENT)

    refit = sub.add_parser("refit", help="fit weekly models again whose training rows were corrected since")
    common(refit)
    refit.add_argument("--feed", required=True, help="Parquet path of the raw feed, corrections included")

    promote = sub.add_parser("promote", help="make a recorded run the champion")
    common(promote)
    promote.add_argument("--run-id", required=True)
    promote.add_argument("--reason", default="manual promotion")

    score = sub.add_parser("score", help="score a day range with the champion and publish it")
    common(score)
    score.add_argument("--start", type=_day, default=None, help="default: yesterday")
    score.add_argument("--end", type=_day, default=None, help="default: --start")
    score.add_argument("--serving-url", default=None, help="JDBC URL of the serving database")
    score.add_argument("--serving-table", default="HOUSING_PREDICTIONS_DAILY")
    score.add_argument("--serving-properties", default=None, help="JSON file with connection properties such as user and password")
    score.add_argument("--export-base", default=None, help="folder for CSV and Parquet exports of gold")

    for name, text in (("sync", "copy new feature rows from a database"), ("reconcile", "repair all differences from a database")):
        source = sub.add_parser(name, help=text)
        common(source)
        source.add_argument("--source-url", required=True, help="JDBC URL of the database that holds the feature table")
        source.add_argument("--source-table", default="HOUSING_FEATURES")
        source.add_argument("--source-properties", default=None, help="JSON file with connection properties such as user and password")
        source.add_argument("--nan-flags", action="store_true", help="the table keeps NaN as NULL with a flag column")
        source.add_argument("--start", type=_day, default=recipe.FEED_START)
        source.add_argument("--end", type=_day, default=None, help="default: today")

    export = sub.add_parser("export", help="export a warehouse table")
    common(export)
    export.add_argument("--table", required=True, choices=["raw", "features", "bronze", "gold"])
    export.add_argument("--object-name", default=None, help="<layer>.<name> of the export, default: the table's own")
    export.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    export.add_argument("--base", required=True)
    return p


def run(args: argparse.Namespace, spark) -> dict:
    from pricewise.plans.ledger import Ledger
    from pricewise.plans.warehouse import SCORE_SCHEMA, TABLES, Warehouse

    wh = Warehouse(spark, args.warehouse)
    ledger = Ledger(wh, base=args.ledger_base)
    if args.job == "ingest":
        from pricewise.plans import ingest

        end = args.end or date.today()
        feed = args.feed if args.new_files else spark.read.parquet(args.feed)
        snapshot = spark.read.parquet(args.snapshot)
        return ingest.daily_ingest(wh, feed, snapshot, args.start, end, args.sample_size, args.seed, args.now)
    if args.job == "retrain":
        from pricewise.plans import training
        from pricewise.plans.fit_sums import refreshed_fit_sums

        sums = refreshed_fit_sums(wh)
        return training.retrain_and_promote(ledger, wh.read("features"), args.anchor, args.alpha, args.min_improvement, args.now, sums)
    if args.job == "refit":
        from pricewise.plans import refits

        return {row["run_id"]: row.asDict() for row in refits.refit_corrected_runs(ledger, spark.read.parquet(args.feed), args.now).collect()}
    if args.job == "promote":
        return ledger.promote(args.run_id, reason=args.reason, now=args.now)
    if args.job == "score":
        from pricewise.plans import scoring
        from pricewise.sources.jdbc import JdbcServing

        start = args.start or (date.today() - timedelta(days=1))
        end = args.end or start
        serving = None
        if args.serving_url:
            properties = json.loads(Path(args.serving_properties).read_text()) if args.serving_properties else None
            serving = JdbcServing(spark, args.serving_url, args.serving_table, recipe.KEYS, SCORE_SCHEMA, properties=properties)
        return scoring.score_and_publish(
            wh, ledger, wh.read("features"), start, end, args.now, serving=serving, export_base=args.export_base
        )
    if args.job in ("sync", "reconcile"):
        from pricewise.plans import ingest, reconcile

        properties = json.loads(Path(args.source_properties).read_text()) if args.source_properties else None
        source = args.source_url, args.source_table, args.start, args.end or date.today()
        if args.job == "sync":
            return ingest.sync_from_serving(wh, *source, nan_safe=args.nan_flags, properties=properties)
        found = reconcile.reconcile_with_serving(wh, *source, nan_safe=args.nan_flags, properties=properties)
        return {row["difference"]: row["count"] for row in found.groupBy("difference").count().collect()}
    if args.job == "export":
        from pricewise.sources.export import export_table

        name = args.object_name or TABLES[args.table][0].replace("/", ".", 1)
        return export_table(wh.read(args.table), name, args.format, args.base).__dict__
    raise ValueError(f"unknown job {args.job}")


def main(argv: list[str] | None = None, spark=None) -> dict:
    args = parser().parse_args(argv)
    spark = spark or build_session()
    apply_settings(spark)
    result = run(args, spark)
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
