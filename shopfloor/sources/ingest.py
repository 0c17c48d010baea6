"""Load raw deliveries into the stored tables.

Telemetry is merged by ``offset``: a delivery whose offset is already stored adds
nothing, so repeated deliveries, reruns and a rerun after a crash in the middle
of a write all leave one row per offset. The stored table is partitioned by
``property``, so queries on one property read only its folder, and then by ranges of
offsets, so a load compares its rows with those ranges alone that it has offsets in.
Offsets grow in arrival order: new deliveries leave the older files unread.

Punches are upserted by ``id`` with a merge-on-read log: each load appends its
rows as a new numbered batch, and the current table is the latest copy of each
id (the later batch wins; within one load the row of the later file wins, and in one
file the later row). A load writes only rows that differ from the current copy, so a
rerun writes nothing, and a rerun after a crash adds what the stopped load left out.
No stored file is ever rewritten, which keeps a very large table append-only.

Rows that lack a required column go to a quarantine folder, one sub-folder per
load (``source=<input name>/load=<id>``); nothing stored is ever deleted.
"""

from __future__ import annotations

import dataclasses
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.sinks import append_table, child_folders, path_exists
from shopfloor.sources.tables import SCHEMAS, read_order, read_path

TELEMETRY_REQUIRED = ["machine_id", "property", "offset"]
PUNCH_REQUIRED = ["id", "date_start"]
_BATCH = "load_batch"
#: Offsets in one range of a stored telemetry table, as a power of two.
OFFSET_RANGE_BITS = 27
_RANGE = "offset_range"


@dataclasses.dataclass(frozen=True)
class IngestResult:
    table_path: str
    quarantine_path: str
    written: int
    quarantined: int


def _split_required(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.filter(ok), df.filter(~ok)


def _quarantine(bad: DataFrame, quarantine_path: str, source: str) -> int:
    """Write this load's rejected rows to a new quarantine sub-folder."""
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rstrip("/").split("/")[-1]) or "source"
    written = f"{quarantine_path}/source={tag}/load={uuid.uuid4().hex}"
    bad.write.mode("errorifexists").parquet(written)
    spark = bad.sparkSession
    return spark.read.schema(bad.schema).parquet(written).count() if path_exists(spark, written) else 0


def read_telemetry_table(spark: SparkSession, table_path: str, name: str = "machine_state") -> DataFrame:
    """The stored telemetry table, with its declared schema."""
    return _with_ranges(spark, table_path, name).drop(_RANGE)


def _with_ranges(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(_RANGE, T.LongType())])
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)


def ingest_telemetry(spark: SparkSession, source_path: str, table_path: str,
                     quarantine_path: str, name: str = "machine_state") -> IngestResult:
    """Merge raw telemetry deliveries into the stored table by offset.

    Reads ``source_path`` with the declared schema, quarantines rows lacking
    machine_id, property or offset, keeps one row per offset (copies are
    identical), drops offsets already stored and appends the rest partitioned by
    property and range of offsets. Running it twice, or on the input split into batches in any order,
    gives the same table.
    """
    raw = read_path(spark, source_path, name)
    good, bad = _split_required(raw, TELEMETRY_REQUIRED)
    quarantined = _quarantine(bad, quarantine_path, source_path)
    fresh = good.distinct().withColumn(_RANGE, F.shiftright("offset", OFFSET_RANGE_BITS))
    if path_exists(spark, table_path):
        # one number for each 2 ** OFFSET_RANGE_BITS offsets at most
        ranges = [x[0] for x in good.select(F.shiftright("offset", OFFSET_RANGE_BITS)).distinct().collect()]
        stored = _with_ranges(spark, table_path, name).where(F.col(_RANGE).isin(ranges)).select("offset")
        fresh = fresh.join(stored, "offset", "left_anti")
    written = Observation()
    append_table(fresh.select(*SCHEMAS[name].names, _RANGE)
                 .observe(written, F.count(F.lit(1)).alias("rows")), table_path, partition_by=["property", _RANGE])
    return IngestResult(table_path, quarantine_path, written.get["rows"], quarantined)


def _batches(spark: SparkSession, table_path: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in child_folders(spark, table_path)
                  if name.startswith(f"{_BATCH}="))


def read_punch_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current punch table: the latest stored copy of every id."""
    schema = SCHEMAS["timeclock_shifts"]
    if not _batches(spark, table_path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField(_BATCH, T.LongType())])).parquet(table_path)
    return latest_punches(log, F.col(_BATCH))


def latest_punches(punches: DataFrame, order: Column) -> DataFrame:
    """Of each punch id the row that is last in ``order``. Copies are reduced before the
    shuffle, so an id that is repeated very often burdens no single task."""
    cols = [f.name for f in SCHEMAS["timeclock_shifts"].fields]
    last = F.max(F.struct(order.alias("_order"), *[c for c in cols if c != "id"])).alias("_last")
    return punches.groupBy("id").agg(last).select(*[F.col(c if c == "id" else f"_last.{c}") for c in cols])


def ingest_punches(spark: SparkSession, source_path: str, table_path: str,
                   quarantine_path: str) -> IngestResult:
    """Upsert punches into the stored punch table by id.

    Quarantines rows lacking id or date_start. A punch read later replaces the
    stored copy, so a clock-out closes an open punch. Only rows that differ from
    the current copy are appended, as one new batch.
    """
    raw = read_path(spark, source_path, "timeclock_shifts").withColumn("_read", read_order())
    good, bad = _split_required(raw, PUNCH_REQUIRED)
    quarantined = _quarantine(bad.drop("_read"), quarantine_path, source_path)
    cols = [f.name for f in SCHEMAS["timeclock_shifts"].fields]
    latest_in_load = latest_punches(good, F.col("_read"))
    batches = _batches(spark, table_path)
    if batches:
        current = read_punch_table(spark, table_path)
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]
        changed = latest_in_load.alias("a").join(current.alias("b"), same, "left_anti")
    else:
        changed = latest_in_load
    batch = (batches[-1] + 1) if batches else 0
    out = changed.select(*cols).cache()
    try:
        written = out.count()
        if written or not batches:
            out.write.mode("errorifexists").parquet(f"{table_path}/{_BATCH}={batch}")
    finally:
        out.unpersist()
    return IngestResult(table_path, quarantine_path, written, quarantined)
