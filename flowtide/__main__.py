"""Command line for the flow store jobs and the table reports.

Examples::

    python -m flowtide ingest-messages --source /data/topic --store /data/store --batch-id 42
    python -m flowtide expire --store /data/store --days 180
    python -m flowtide compact --store /data/store --kind talker
    python -m flowtide report top_talkers --tables /data/tables --out /data/out/top
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from flowtide.plans import insight_reports, log_reports, store_jobs, traffic_reports, wire_reports

REPORT_MODULES = [traffic_reports, log_reports, wire_reports, insight_reports]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and name.upper() != name:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flowtide", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest-messages", help="decode, validate and store a folder of topic messages")
    p.add_argument("--source", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--batch-id", type=int, required=True)

    p = sub.add_parser("ingest-agent-lines", help="parse and store agent JSON lines from agent=<name>/ folders")
    p.add_argument("--lines", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--batch-id", type=int, required=True)

    p = sub.add_parser("expire", help="drop raw rows older than the retention")
    p.add_argument("--store", required=True)
    p.add_argument("--days", type=int, default=180)
    p.add_argument("--as-of", default=None)

    p = sub.add_parser("compact", help="compact a rollup into a new base")
    p.add_argument("--store", required=True)
    p.add_argument("--kind", choices=["talker", "minute", "daily"], required=True)

    p = sub.add_parser("compact-days", help="merge each day's per-batch raw files")
    p.add_argument("--store", required=True)

    p = sub.add_parser("truncate", help="empty the raw table, keeping the rollups")
    p.add_argument("--store", required=True)

    p = sub.add_parser("rebuild-rollups", help="explicit repair: recompute both rollups from raw rows")
    p.add_argument("--store", required=True)

    p = sub.add_parser("report", help="run a report over a folder of <table>.parquet files")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", default=None, help="write Parquet here instead of printing")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"flowtide {args.command}").getOrCreate()

    if args.command == "ingest-messages":
        result = store_jobs.ingest_flow_messages(spark, args.source, args.store, args.batch_id)
    elif args.command == "ingest-agent-lines":
        result = store_jobs.ingest_agent_lines(spark, args.lines, args.store, args.batch_id)
    elif args.command == "expire":
        result = store_jobs.expire_flows(spark, args.store, args.as_of, args.days)
    elif args.command == "compact":
        result = store_jobs.compact_rollup(spark, args.store, args.kind)
    elif args.command == "compact-days":
        result = store_jobs.compact_flow_days(spark, args.store)
    elif args.command == "truncate":
        result = store_jobs.truncate_flows(spark, args.store)
    elif args.command == "rebuild-rollups":
        result = store_jobs.rebuild_rollups_from_flows(spark, args.store)
    else:
        result = _report(args.name)(spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
            return 0
        result.show(50, truncate=False)
        return 0
    print(f"{args.command}: {result.count()} rows in the result")
    return 0


if __name__ == "__main__":
    sys.exit(main())
