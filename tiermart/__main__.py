"""Command line: ``python -m tiermart run|publish --root <extracts> ...``.

``run`` builds the outreach mart from the extracts, validates it (unique key, then
drift against the latest run of the history) and prints its first ten rows; a
failed check ends the run with an error. ``publish`` is the scheduled run: it
writes, audits and publishes the mart in a store folder and records the run in
the store's history, whose earlier rows may be seeded from a history table.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tiermart.model import gold
from tiermart.operators.quality import CheckFailedError
from tiermart.plans.publish import MartStore, outreach_mart, publish_mart
from tiermart.sources.tables import scan_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tiermart")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="build and validate the outreach mart, print ten rows")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet extracts")
    pub = sub.add_parser("publish", help="write, audit and publish the mart, then record the run")
    pub.add_argument("--root", required=True, help="folder holding <table>.parquet extracts")
    pub.add_argument("--store", required=True, help="folder of the published mart and its history")
    pub.add_argument("--seed-history", action="append", default=[], help="read-only history table(s)")
    pub.add_argument("--when", help="run time, yyyy-MM-ddTHH:MM (UTC now by default)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("tiermart").getOrCreate()
    if args.command == "run":
        try:
            mart = outreach_mart(spark, args.root, scan_table(spark, args.root, "run_metadata"), strict=True)
        except CheckFailedError as failure:
            print(f"validation failed: {failure}", file=sys.stderr)
            return 1
        gold.preview(mart, 10).show(truncate=False)
        return 0
    when = datetime.fromisoformat(args.when) if args.when else datetime.now(timezone.utc)
    outcome = publish_mart(spark, args.root, MartStore(spark, args.store, args.seed_history), when)
    for row in outcome.rows:
        print(f"{row['check_name']:14s} {row['subject']:30s} {row['observed']} {'pass' if row['passed'] else 'FAIL'}")
    if not (outcome.published or outcome.already_published):
        print(f"not published: {outcome.reason}", file=sys.stderr)
        return 1
    print(f"published run {outcome.run_id}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
