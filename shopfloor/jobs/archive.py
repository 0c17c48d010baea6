"""The archive of past reports: staff occupancy by week, shift segments by day.

Every run adds a folder ``run=N`` with the reports it made, as JSON Lines by report and
period, and then a ``listing`` of them. The newest run that lists a period holds its
current report, so running a period again replaces that period only. A run that stopped
early has no listing and counts for nothing. No stored file is changed or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from shopfloor.functions.temporal import instant_literal
from shopfloor.plans.archive import PERIOD, Periods, local_midnight, occupancy_by_period, segments_by_period
from shopfloor.plans.period import PLANT_PERIOD, ReportPeriod
from shopfloor.plans.timeclock import number_shifts
from shopfloor.sources.sinks import (child_folders, path_exists, read_json_lines, stage_table, workspace_dir,
                                     write_json_lines, write_table)
from shopfloor.sources.tables import read_table

#: Days in a period of each report.
REPORTS = {"weekly": 7, "shifts": 1}
SCHEMAS = {
    "weekly": "bucket int, date timestamp_ntz, employees array<bigint>, shifts array<bigint>",
    "shifts": "id bigint, employee_id bigint, shift_num int, date date, date_start timestamp, "
              "date_stop timestamp, segments array<array<double>>",
}
LISTING = "report string, period_start timestamp, period_end timestamp, report_rows bigint, items bigint"
_RUN = "run="


def store_reports(punches: DataFrame, archive: str, first: dt.date | str, last: dt.date | str,
                  as_of: dt.datetime | str, bucket_minutes: int = 15, zone: str = "America/New_York",
                  reports: tuple[str, ...] = tuple(REPORTS), max_hours: float = 13, gap_hours: float = 4) -> DataFrame:
    """Make and store the ``reports`` of all whole weeks and days from local day ``first``
    up to ``last``, and list them.

    Occupancy has buckets of ``bucket_minutes``; ``as_of`` closes punches still open.
    Shifts are numbered over all punches. Raises ValueError for dates that can't be read.
    """
    spark = punches.sparkSession
    first, last = (x if isinstance(x, dt.date) else dt.date.fromisoformat(x) for x in (first, last))
    taken = [int(name.removeprefix(_RUN)) for name in child_folders(spark, archive) if name.startswith(_RUN)]
    run, listings = f"{archive}/{_RUN}{max(taken, default=-1) + 1:08d}", []
    for report in reports:
        periods = Periods(first, last, REPORTS[report], zone)
        periods.bounds()
        if report == "weekly":
            rows = occupancy_by_period(punches, periods, as_of, bucket_minutes, max_hours)
        else:
            rows = segments_by_period(stage_table(number_shifts(punches, gap_hours), "numbered"), periods)
        write_json_lines(rows, f"{run}/report={report}", partition_by=[PERIOD])
        listings.append(_listing(spark, run, report, periods))
    listing = listings[0]
    for further in listings[1:]:
        listing = listing.unionByName(further)
    write_table(listing.coalesce(1), f"{run}/listing")
    return spark.read.schema(LISTING).parquet(f"{run}/listing")


def _listing(spark: SparkSession, run: str, report: str, periods: Periods) -> DataFrame:
    """What was stored for each period, zeros where the report is empty."""
    known = spark.createDataFrame(
        [(report, day, local_midnight(day, periods.zone), local_midnight(day + dt.timedelta(days=periods.days), periods.zone))
         for day in periods.starts()], f"report string, {PERIOD} date, period_start timestamp, period_end timestamp")
    items = F.sum("bucket" if report == "weekly" else F.size("segments"))
    stored = (_read(spark, f"{run}/report={report}", report).groupBy(PERIOD)
              .agg(F.count(F.lit(1)).alias("report_rows"), items.alias("items")))
    return known.join(stored, PERIOD, "left").select(
        "report", "period_start", "period_end", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("report_rows", "items")])


def _read(spark: SparkSession, path: str, report: str) -> DataFrame:
    schema = T.StructType([*T.StructType.fromDDL(SCHEMAS[report]).fields, T.StructField(PERIOD, T.DateType())])
    return read_json_lines(spark, path, schema)


def _runs(spark: SparkSession, archive: str) -> list[str]:
    """Runs that ended, oldest first."""
    runs = [name for name in child_folders(spark, archive) if name.startswith(_RUN)]
    return [name for name in runs if path_exists(spark, f"{archive}/{name}/listing/_SUCCESS")]


def read_listing(spark: SparkSession, archive: str) -> DataFrame:
    """The current report of each period, with the ``run`` that made it."""
    runs = _runs(spark, archive)
    if not runs:
        return spark.createDataFrame([], f"{LISTING}, run string")
    listed = spark.read.schema(LISTING).parquet(*[f"{archive}/{name}/listing" for name in runs]).select(
        "*", F.regexp_extract(F.col("_metadata.file_path"), f"{_RUN}[0-9]+", 0).alias("run"))
    newest = F.row_number().over(W.partitionBy("report", "period_start").orderBy(F.desc("run")))
    return listed.withColumn("_n", newest).where("_n = 1").drop("_n")


def read_report(spark: SparkSession, archive: str, report: str, day: dt.date | str,
                zone: str = "America/New_York") -> DataFrame:
    """The current ``report`` of the period that begins on local day ``day``; without rows
    if it has none or was never made."""
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    starts = F.col("period_start") == instant_literal(local_midnight(day, zone))
    listed = read_listing(spark, archive).where((F.col("report") == report) & starts & (F.col("report_rows") > 0)).first()
    if listed is None:
        return spark.createDataFrame([], SCHEMAS[report])
    return read_json_lines(spark, f"{archive}/{listed['run']}/report={report}/{PERIOD}={day}",
                           T.StructType.fromDDL(SCHEMAS[report]))


def report_archive(spark: SparkSession, tables_dir: str, period: ReportPeriod = PLANT_PERIOD,
                   archive: str | None = None) -> DataFrame:
    """Store the weekly and daily reports of the whole ``period`` and list them. Without
    an ``archive`` a fresh one is made under the session's shared checkpoint location."""
    return store_reports(
        read_table(spark, tables_dir, "timeclock_shifts"), archive or workspace_dir(spark, "archive", uuid.uuid4().hex),
        period.start.date(), period.end.date(), period.as_of, zone=period.zone,
        max_hours=period.max_punch_hours, gap_hours=period.shift_gap_hours)
