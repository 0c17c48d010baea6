"""Telemetry report jobs: read the plant tables from a folder and build a report.

Each job takes a SparkSession and the folder holding the Parquet tables, and
returns a lazy DataFrame; the caller writes or collects it. The reporting
period defaults to the plant's standard four weeks (see ``plans.period``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans import telemetry as plan
from shopfloor.plans.period import PLANT_PERIOD, ReportPeriod
from shopfloor.sources.sinks import stage_table
from shopfloor.sources.tables import read_table


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "machine_state")


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "machine_values")


def _intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution intervals computed in the same plan, for reports that read them once."""
    return plan.execution_intervals(_state(spark, tables_dir))


def _staged_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution intervals written once as a staged table, for reports whose plan
    reads them more than once (an as-of scan reads its input twice)."""
    return stage_table(_intervals(spark, tables_dir), "machine_execution_state")


def _staged_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_table(plan.cycles_for_matching(_state(spark, tables_dir)), "part_cycles")


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.table_counts(_state(spark, tables_dir), _values(spark, tables_dir))


def execution_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.execution_intervals(_state(spark, tables_dir))


def recent_activity(spark: SparkSession, tables_dir: str,
                    period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.recent_activity(_intervals(spark, tables_dir), period.recent_intervals)


def recent_data(spark: SparkSession, tables_dir: str,
                period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    top = stage_table(plan.recent_activity(_intervals(spark, tables_dir), period.recent_data_intervals),
                      "recent_intervals")
    return plan.readings_during(_values(spark, tables_dir), top, period.as_of)


def active_readings_all(spark: SparkSession, tables_dir: str,
                        period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.active_readings_all(_values(spark, tables_dir), _staged_intervals(spark, tables_dir),
                                    period.as_of)


def readings_outside_active(spark: SparkSession, tables_dir: str,
                            period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.readings_outside_active(_values(spark, tables_dir),
                                        _staged_intervals(spark, tables_dir), period.as_of)


def interval_reading_stats(spark: SparkSession, tables_dir: str,
                           period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.interval_reading_stats(active_readings_all(spark, tables_dir, period))


def first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.first_sightings(_state(spark, tables_dir))


def part_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.part_cycles(first_sightings(spark, tables_dir))


def part_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.part_activity(_state(spark, tables_dir), _staged_intervals(spark, tables_dir),
                              cycles=_staged_cycles(spark, tables_dir))


def cycle_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cycle_activity_counts(_state(spark, tables_dir),
                                      _staged_intervals(spark, tables_dir),
                                      cycles=_staged_cycles(spark, tables_dir))


def parts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.parts_per_day(first_sightings(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.counter_resets(_state(spark, tables_dir))


def latest_machine_state(spark: SparkSession, tables_dir: str,
                         period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.latest_machine_state(_state(spark, tables_dir), period.snapshot_at)


def latest_readings(spark: SparkSession, tables_dir: str,
                    period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.latest_readings(_values(spark, tables_dir), period.snapshot_at)


def late_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.late_telemetry(_state(spark, tables_dir), _values(spark, tables_dir))


def duplicate_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.duplicate_telemetry(_state(spark, tables_dir), _values(spark, tables_dir))


def sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.sentinel_counts(_state(spark, tables_dir), _values(spark, tables_dir))


def readings_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.readings_per_hour(_values(spark, tables_dir))


def state_durations_daily(spark: SparkSession, tables_dir: str,
                          period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.state_durations_daily(_intervals(spark, tables_dir), period.start, period.end,
                                      period.as_of)


def active_machines_per_bucket(spark: SparkSession, tables_dir: str,
                               period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.active_machines_per_bucket(_intervals(spark, tables_dir), period.start,
                                           period.end, period.as_of, period.bucket_minutes)


def merged_state_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.merged_state_runs(_staged_intervals(spark, tables_dir))


def machine_utilization_daily(spark: SparkSession, tables_dir: str,
                              period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.machine_utilization_daily(_intervals(spark, tables_dir), period.start,
                                          period.end, period.as_of)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.reading_gaps(_values(spark, tables_dir))
