"""Ingest jobs: load a folder's raw tables into stored tables and return them.

Without an explicit target the stored table goes to a fresh folder under the
session's shared checkpoint location (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources import ingest
from shopfloor.sources.sinks import workspace_dir
from shopfloor.sources.tables import SCHEMAS, table_path


def _target(spark: SparkSession, name: str, target: str | None) -> str:
    return target or workspace_dir(spark, "ingest", f"{name}-{uuid.uuid4().hex}")


def _telemetry(spark: SparkSession, tables_dir: str, name: str, target: str | None) -> DataFrame:
    where = _target(spark, name, target)
    ingest.ingest_telemetry(spark, table_path(tables_dir, name), f"{where}/table",
                            f"{where}/quarantine", name)
    stored = ingest.read_telemetry_table(spark, f"{where}/table", name)
    return stored.select(*[F.col(f.name) for f in SCHEMAS[name].fields])


def ingest_machine_state(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the raw ``machine_state`` deliveries into a stored state table."""
    return _telemetry(spark, tables_dir, "machine_state", target)


def ingest_machine_values(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the raw ``machine_values`` deliveries into a stored readings table."""
    return _telemetry(spark, tables_dir, "machine_values", target)


def ingest_timeclock_shifts(spark: SparkSession, tables_dir: str,
                            target: str | None = None) -> DataFrame:
    """Upsert the raw ``timeclock_shifts`` punches into a stored punch table."""
    where = _target(spark, "timeclock_shifts", target)
    ingest.ingest_punches(spark, table_path(tables_dir, "timeclock_shifts"), f"{where}/table",
                          f"{where}/quarantine")
    return ingest.read_punch_table(spark, f"{where}/table")
