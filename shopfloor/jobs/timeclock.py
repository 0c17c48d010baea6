"""Time-clock report jobs over the ``timeclock_shifts`` punch table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans import timeclock as plan
from shopfloor.plans.period import PLANT_PERIOD, ReportPeriod
from shopfloor.sources.tables import read_table


def _punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timeclock_shifts")


def _numbered(spark: SparkSession, tables_dir: str, period: ReportPeriod) -> DataFrame:
    return plan.number_shifts(_punches(spark, tables_dir), period.shift_gap_hours)


def number_shifts(spark: SparkSession, tables_dir: str,
                  period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return _numbered(spark, tables_dir, period)


def punch_ticks(spark: SparkSession, tables_dir: str,
                period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.punch_ticks(_punches(spark, tables_dir), period.occupancy_start, period.end,
                            period.as_of, period.bucket_minutes, period.zone,
                            period.max_punch_hours)


def shift_occupancy(spark: SparkSession, tables_dir: str,
                    period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.shift_occupancy(_punches(spark, tables_dir), period.occupancy_start, period.end,
                                period.as_of, period.bucket_minutes, period.zone,
                                max_hours=period.max_punch_hours)


def shift_occupancy_counts(spark: SparkSession, tables_dir: str,
                           period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.shift_occupancy_counts(_punches(spark, tables_dir), period.occupancy_start,
                                       period.end, period.as_of, period.bucket_minutes,
                                       period.zone, max_hours=period.max_punch_hours)


def bucket_overlap_counts(spark: SparkSession, tables_dir: str,
                          period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.bucket_overlap_counts(_punches(spark, tables_dir), period.occupancy_start,
                                      period.end, period.as_of, period.bucket_minutes,
                                      period.max_punch_hours)


def shift_segments(spark: SparkSession, tables_dir: str,
                   period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.shift_segments(_numbered(spark, tables_dir, period), max_ts=period.end)


def shift_summary(spark: SparkSession, tables_dir: str,
                  period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.shift_summary(_numbered(spark, tables_dir, period))


def open_punches(spark: SparkSession, tables_dir: str,
                 period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.open_punches(_punches(spark, tables_dir), period.as_of, period.max_punch_hours)


def invalid_punches(spark: SparkSession, tables_dir: str,
                    period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.invalid_punches(_punches(spark, tables_dir), period.as_of, period.max_punch_hours)


def overlapping_punches(spark: SparkSession, tables_dir: str,
                        period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.overlapping_punches(_punches(spark, tables_dir), period.as_of)


def employee_daily_hours(spark: SparkSession, tables_dir: str,
                         period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.employee_daily_hours(_punches(spark, tables_dir), period.zone,
                                     period.max_punch_hours)


def shift_lengths(spark: SparkSession, tables_dir: str,
                  period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.shift_lengths(_numbered(spark, tables_dir, period), period.zone)


def payroll_timesheets(spark: SparkSession, tables_dir: str,
                       period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.payroll_timesheets(_punches(spark, tables_dir), period.zone, period.max_punch_hours)
