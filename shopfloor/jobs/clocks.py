"""Repaired telemetry: rows whose device time is missing or impossible get a usable one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.clocks import repaired_times
from shopfloor.plans.period import PLANT_PERIOD, ReportPeriod
from shopfloor.sources.sinks import workspace_dir, write_table
from shopfloor.sources.tables import SCHEMAS, read_table

TABLES = ("machine_state", "machine_values")


def repair_telemetry_clocks(spark: SparkSession, tables_dir: str, period: ReportPeriod = PLANT_PERIOD,
                            store: str | None = None) -> DataFrame:
    """Write both telemetry tables with repaired times and list the faulty rows.

    ``store`` gets ``NAME.parquet``, which holds every offset with a usable time once, and
    ``untimed/NAME.parquet`` with the rows that no time could be found for, for each of the
    two tables. It must not hold them yet; without one, a fresh folder is made under the
    session's shared checkpoint location.
    """
    store = store or workspace_dir(spark, "clocks", uuid.uuid4().hex)
    faults = []
    for name in TABLES:
        columns = [f.name for f in SCHEMAS[name].fields]
        # written once, since the repaired table, the rest and the list all come from it
        judged_at = f"{store}/judged/{name}.parquet"
        judged = repaired_times(read_table(spark, tables_dir, name).select(*columns), period.end)
        write_table(judged, judged_at)
        judged = spark.read.schema(judged.schema).parquet(judged_at)
        usable = F.col("repaired_timestamp").isNotNull()
        whole = judged.withColumn("timestamp", F.coalesce("repaired_timestamp", "timestamp"))
        write_table(whole.where(~F.col("faulty") | usable).select(*columns), f"{store}/{name}.parquet")
        write_table(judged.where(F.col("faulty") & ~usable).select(*columns), f"{store}/untimed/{name}.parquet")
        faults.append(judged.where("faulty").select(
            F.lit(name).alias("table_name"), "offset", "machine_id", "timestamp", "repaired_timestamp"))
    return faults[0].unionByName(faults[1])
