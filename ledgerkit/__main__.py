"""Run one ledger job from the command line.

    spark-submit --py-files ledgerkit.zip -m ledgerkit JOB INPUT_FOLDER [--output FOLDER] [--show N]
    spark-submit --py-files ledgerkit.zip -m ledgerkit build-ledger INPUT_FOLDER [--after T --before T ...]
    spark-submit --py-files ledgerkit.zip -m ledgerkit refresh-ledger INPUT_FOLDER [--before T ...]
    python -m ledgerkit --list

JOB is any job of :mod:`ledgerkit.plans.jobs`.  The result is written as
Parquet to ``--output`` (replacing what is there), or its first rows are
printed.  ``--tune`` sizes shuffle and file partitions from the input first.

``build-ledger`` creates the silver and gold tables in the session's catalog, under the namespaces given, and
refuses if they exist.  ``refresh-ledger`` brings the same tables up to date with what the folder
holds by then.  Both take the latest version of each trade and the latest snapshot of each customer.
The tables outlast the command where the catalog does, as with a Hive metastore.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerkit.labels import BUY, SELL, SILVER_AFTER, SILVER_BEFORE
from ledgerkit.plans import build, jobs, reports, upkeep
from ledgerkit.session import tune_for_input
from ledgerkit.sources.inputs import Inputs
from ledgerkit.sources.tables import Layout


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]}


def keep_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the lasting tables, or refresh them."""
    i = Inputs(spark, args.folder)
    layout = Layout(*args.namespaces)
    customers = build.latest_rows(i.account_holders, "customer_id", "last_update")
    excluded = args.exclude if args.exclude is not None else i.blocked_names
    landed = (spark, layout, customers, excluded, reports.latest_trade_version(i.trades), i.price_ticks)
    if args.job == "build-ledger":
        upkeep.build_ledger(*landed, after=args.after, before=args.before, buy=args.buy, sell=args.sell)
        print(f"built {layout.gold_transactions} and {layout.gold_customers}")
    else:
        print(upkeep.refresh_ledger(*landed, cutoff=args.before, buy=args.buy, sell=args.sell))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerkit", description="Run one ledger job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--tune", action="store_true", help="size partitions from the input first")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    ledger = parser.add_argument_group("build-ledger and refresh-ledger")
    ledger.add_argument("--namespaces", nargs=3, default=["bronze", "silver", "gold"], metavar=("BRONZE", "SILVER", "GOLD"))
    ledger.add_argument("--after", default=SILVER_AFTER, help="the first build takes trades after this instant (UTC)")
    ledger.add_argument("--before", default=SILVER_BEFORE, help="the first build ends before this instant, and refreshes start after it")
    ledger.add_argument("--buy", default=BUY, help="type of trades that are purchases")
    ledger.add_argument("--sell", default=SELL, help="type of trades that are sales")
    ledger.add_argument("--exclude", nargs="*", help="names of customers to leave out, instead of the table blocked_names")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in {*known, "build-ledger", "refresh-ledger"} or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"ledgerkit-{args.job}").getOrCreate()
    if args.tune:
        tune_for_input(spark, args.folder)
    if args.job not in known:
        keep_ledger(spark, args)
        return 0
    result = known[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
