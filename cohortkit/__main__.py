"""Command line: run the nightly build or one job over a folder of raw tables.

    python -m cohortkit nightly TABLES_DIR --root WAREHOUSE [--as-of 2027-06-01T00:00:00]
    python -m cohortkit run JOB TABLES_DIR [--output PATH] [--show N]
    python -m cohortkit list

Uses the active Spark configuration (spark-submit or a local session).  Nightly
runs with the same ``--root`` continue its patient history; without one, a run
starts from an empty history in a new folder.  Other tables are written under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from cohortkit.plans import jobs
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortkit")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="extraction, snapshot, marts and data tests in one run")
    nightly.add_argument("tables_dir")
    nightly.add_argument("--as-of", default=None, help="snapshot instant, ISO format")
    nightly.add_argument("--root", default=None, help="folder that keeps the tables and the patient history from run to run")
    run = sub.add_parser("run", help="run one job and show or write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", default=None, help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return 0
    spark = SparkSession.builder.appName("cohortkit").getOrCreate()
    if args.command == "nightly":
        from cohortkit.plans.pipeline import run_nightly
        as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
        result = run_nightly(spark, args.tables_dir, as_of=as_of, root=args.root, raise_on_failure=False)
        result.quality_report.show(truncate=False)
        print(f"status: {result.status}; tables under {result.root}")
        return 0 if result.status == "succeeded" else 1
    jobs = _jobs()
    if args.job not in jobs:
        print(f"unknown job {args.job}; try: python -m cohortkit list", file=sys.stderr)
        return 2
    df = jobs[args.job](spark, args.tables_dir)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
