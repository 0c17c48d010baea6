"""Machine history jobs over the telemetry tables in a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans import machine_history as plan
from shopfloor.plans import production
from shopfloor.plans.period import PLANT_PERIOD, ReportPeriod
from shopfloor.plans.stop_forecast import stop_forecast as forecast
from shopfloor.plans.telemetry import execution_intervals, merged_state_runs
from shopfloor.sources.sinks import stage_table
from shopfloor.sources.tables import read_table


def _staged_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_table(execution_intervals(read_table(spark, tables_dir, "machine_state")),
                       "machine_execution_state")


def _staged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_table(merged_state_runs(_staged_intervals(spark, tables_dir)), "state_runs")


def alarm_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.alarm_recovery(read_table(spark, tables_dir, "machine_state"), _staged_runs(spark, tables_dir))


def tool_cutting_time(spark: SparkSession, tables_dir: str,
                      period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.tool_cutting_time(read_table(spark, tables_dir, "machine_values"),
                                  _staged_intervals(spark, tables_dir), period.start, period.end)


def machine_timeline(spark: SparkSession, tables_dir: str,
                     period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return plan.machine_timeline(read_table(spark, tables_dir, "machine_state"),
                                 read_table(spark, tables_dir, "machine_values"),
                                 period.start, period.end)


def stop_forecast(spark: SparkSession, tables_dir: str, period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    """Forecasts for the last week of the period, learned from the time before."""
    return forecast(_staged_runs(spark, tables_dir), read_table(spark, tables_dir, "machine_values"),
                    period.start, period.end - dt.timedelta(days=7), period.end)


def production_runs(spark: SparkSession, tables_dir: str, period: ReportPeriod = PLANT_PERIOD) -> DataFrame:
    return production.production_runs(read_table(spark, tables_dir, "machine_state"),
                                      read_table(spark, tables_dir, "machine_values"), period.start, period.end)
