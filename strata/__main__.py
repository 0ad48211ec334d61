"""Command line: run a warehouse load or a named job.

    python -m strata refresh SOURCE_DIR WAREHOUSE_DIR [--run-id ID] [--load-time TIME] [--as-of DATE] [--csv]
    python -m strata job NAME SOURCE_DIR OUTPUT_DIR

``refresh`` runs bronze, silver, gold and the quality report into WAREHOUSE_DIR
(resumable with the same run id) and prints the report. ``job`` runs one named job of
:mod:`strata.jobs` and writes its result as Parquet to OUTPUT_DIR.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from strata import jobs
from strata.plans.warehouse import Warehouse
from strata.sources.feeds import read_csv_feeds


def _job_names() -> list[str]:
    skip = {"Layers", "source_feeds", "new_warehouse", "jobs_warehouse", "published_warehouse", "stored_silver", "read_parquet_feed", "read_table", "new_workspace"}
    return sorted(n for n, f in vars(jobs).items() if callable(f) and not n.startswith("_") and n not in skip
                  and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="bronze -> silver -> gold -> quality report")
    refresh.add_argument("source_dir")
    refresh.add_argument("warehouse_dir")
    refresh.add_argument("--run-id", help="resume the run of this name; by default every refresh is a new run")
    refresh.add_argument("--load-time", type=dt.datetime.fromisoformat, help="stamp of the loaded rows, default now")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, help="last valid birth date, default the day of the load time")
    refresh.add_argument("--csv", action="store_true", help="the source is a delivery folder of CSV files")
    job = sub.add_parser("job", help="run one named job and store its result")
    job.add_argument("name", choices=_job_names())
    job.add_argument("source_dir")
    job.add_argument("output_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "refresh":
        feeds = read_csv_feeds(spark, args.source_dir) if args.csv else jobs.source_feeds(spark, args.source_dir)
        report = Warehouse(spark, args.warehouse_dir, args.as_of, args.load_time).refresh(feeds, run_id=args.run_id)
        report.show(len(report.columns) * 10, truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
