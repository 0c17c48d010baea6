"""Command line: list the reports, run one, or run a streaming job.

    python -m shopfloor list
    python -m shopfloor run recent_data --tables /data/plant --out /data/out/recent_data
    python -m shopfloor run shift_occupancy --from 2027-01-04 --to 2027-01-11 --bucket-minutes 15 --tables /data/plant --out /data/out/occupancy
    python -m shopfloor run execution_intervals --tables /data/plant --out /data/tables/machine_execution_state --format parquet
    python -m shopfloor stream stream_recent_activity --feed machine_state=/data/feeds/state --workspace /data/streams/recent

Reports are written as JSON Lines with null fields kept, or as Parquet.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import os
import sys

from pyspark.sql import SparkSession

from shopfloor.functions.temporal import parse_instant
from shopfloor.jobs.catalog import REPORTS
from shopfloor.plans.period import ReportPeriod, period_until
from shopfloor.sources.sinks import write_json_lines, write_table
from shopfloor.sources.tables import read_table
from shopfloor.streaming import jobs as streams

STREAMS = {
    "stream_table_counts": streams.stream_table_counts,
    "stream_execution_intervals": streams.stream_execution_intervals,
    "stream_recent_activity": streams.stream_recent_activity,
    "stream_recent_data": streams.stream_recent_data,
    "stream_active_readings_all": streams.stream_active_readings_all,
    "stream_interval_reading_stats": streams.stream_interval_reading_stats,
    "stream_part_activity": streams.stream_part_activity,
    "stream_latest_machine_state": streams.stream_latest_machine_state,
    "stream_latest_readings": streams.stream_latest_readings,
    "stream_number_shifts": streams.stream_number_shifts,
    "stream_shift_segments": streams.stream_shift_segments,
    "stream_shift_occupancy": streams.stream_shift_occupancy,
}
ACCOUNT_STREAMS = {
    "stream_check_keys": streams.stream_check_keys,
    "stream_resolve_users": streams.stream_resolve_users,
    "stream_register_users": streams.stream_register_users,
}


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("shopfloor")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _add_period(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--from", dest="start", type=parse_instant, help="start of the reporting period (UTC if no zone is given); four weeks before its end by default")
    parser.add_argument("--to", dest="end", type=parse_instant, help="its end, which also closes what is still open; now by default")
    parser.add_argument("--bucket-minutes", type=int, help="length of the report's time buckets")


def _period(args: argparse.Namespace, job, parser: argparse.ArgumentParser) -> dict[str, ReportPeriod]:
    """The job's ``period`` argument, if it has one."""
    given = {}
    if args.start:
        given |= {"start": args.start, "occupancy_start": args.start}
    if args.bucket_minutes is not None:
        given["bucket_minutes"] = args.bucket_minutes
    if "period" not in inspect.signature(job).parameters:
        if given or args.end:
            parser.error(f"{args.name} covers its whole tables and takes no period")
        return {}
    end = args.end or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    period = dataclasses.replace(period_until(end), **given)
    if period.start >= period.end:
        parser.error("the period ends before it starts")
    return {"period": period}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopfloor")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and streaming jobs")
    run = sub.add_parser("run", help="run one report over a folder of tables")
    run.add_argument("name", choices=sorted(REPORTS))
    run.add_argument("--tables", required=True, help="folder holding NAME.parquet tables")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", choices=["json", "parquet"], default="json")
    run.add_argument("--master", default=None)
    _add_period(run)
    stream = sub.add_parser("stream", help="run a streaming job over feed folders")
    stream.add_argument("name", choices=sorted(STREAMS) + sorted(ACCOUNT_STREAMS))
    stream.add_argument("--feed", action="append", default=[], metavar="TABLE=FOLDER")
    stream.add_argument("--workspace", required=True, help="folder for progress and results")
    stream.add_argument("--users-tables", help="folder holding users.parquet (account streams)")
    stream.add_argument("--continuous", action="store_true", help="keep running for new files")
    stream.add_argument("--out", help="write the final result here as JSON Lines")
    stream.add_argument("--master", default=None)
    _add_period(stream)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS) + sorted(STREAMS) + sorted(ACCOUNT_STREAMS):
            print(name)
        return 0
    feeds = {}
    if args.command == "stream":
        feeds = dict(item.split("=", 1) for item in args.feed)
        for table, folder in feeds.items():
            if os.path.isfile(folder):
                parser.error(f"feed {table}={folder} is a file; a feed is a folder that new "
                             "Parquet files arrive in")
        if args.name in ACCOUNT_STREAMS and not args.users_tables:
            parser.error("account streams need --users-tables")
    job = {**REPORTS, **STREAMS, **ACCOUNT_STREAMS}[args.name]
    period = _period(args, job, parser)
    spark = _session(args.master)
    if args.command == "run":
        df = job(spark, args.tables, **period)
        if args.format == "json":
            write_json_lines(df, args.out)
        else:
            write_table(df, args.out)
        return 0
    available_now = not args.continuous
    if args.name in ACCOUNT_STREAMS:
        users = read_table(spark, args.users_tables, "users")
        outcome = job(spark, feeds, args.workspace, users, available_now=available_now)
    else:
        outcome = job(spark, feeds, args.workspace, available_now=available_now, **period)
    if args.continuous:
        outcome.query.awaitTermination()
        return 0
    if args.out:
        write_json_lines(outcome, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
