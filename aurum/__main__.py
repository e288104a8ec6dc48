"""Command line: run one job over a folder of tables and print its report.

    python -m aurum ingest  /data/eod     # parse landed responses, append raw loads
    python -m aurum build   /data/eod     # build, check keys, publish a snapshot
    python -m aurum check   /data/eod     # build, then the advisory quality report
    python -m aurum refresh /data/eod --warehouse /shared/eod   # ingest, build and check in one lasting folder
    python -m aurum golden  /data/eod     # show golden prices
    python -m aurum report  /data/eod dq_report   # any query by name

Written tables go under ``spark.checkpoint.dir`` (set it with --conf or the
cluster's defaults).  ``--master`` defaults to the session's own setting.
"""

from __future__ import annotations

import argparse

from aurum.plans import core, history, ingest, monitoring, pipeline, quality
from aurum.streaming import jobs as streaming

JOBS = {
    "ingest": pipeline.ingest_all_feeds,
    "build": pipeline.build_core,
    "check": pipeline.build_and_check,
    "golden": core.golden_prices,
}
MODULES = (core, quality, monitoring, history, ingest, pipeline, streaming)


def _query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="aurum", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=sorted(JOBS) + ["refresh", "report"])
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("query", nargs="?", help="query name for 'report'")
    parser.add_argument("--warehouse", help="shared folder that 'refresh' keeps its tables in")
    parser.add_argument("--master", default=None)
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    if args.command == "refresh" and not args.warehouse:
        parser.error("refresh needs --warehouse")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"aurum-{args.command}")
    if args.master:
        builder = builder.master(args.master)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.command == "refresh":
        catalog = pipeline.refresh(spark, args.root, args.warehouse)
        spark.read.parquet(f"{catalog.current()}/quality_report").show(args.rows, truncate=False)
        return
    fn = JOBS.get(args.command) or _query(args.query or "")
    fn(spark, args.root).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
