"""Ingest: one row per offset, idempotent reruns, any batch order, upserts by id."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from shopfloor.sources import ingest
from shopfloor.sources.tables import TELEMETRY_SCHEMA
from tests.compare import assert_same, duck


def _fresh():
    return tempfile.mkdtemp(prefix="ingest-test-")


def test_state_ingest_matches_distinct_offsets_and_reruns(spark, odd):
    where = _fresh()
    src = f"{odd}/machine_state.parquet"
    first = ingest.ingest_telemetry(spark, src, f"{where}/t", f"{where}/q")
    again = ingest.ingest_telemetry(spark, src, f"{where}/t", f"{where}/q")
    assert first.written > 0 and again.written == 0
    stored = ingest.read_telemetry_table(spark, f"{where}/t").select(
        "machine_id", "property", "value", "timestamp", "offset")
    sql = """SELECT DISTINCT machine_id, property, value, "timestamp", "offset" FROM machine_state
             WHERE machine_id IS NOT NULL AND property IS NOT NULL AND "offset" IS NOT NULL"""
    assert_same(stored, duck(odd), sql)


def test_batches_in_any_order_give_the_same_table(spark, odd):
    raw = spark.read.schema(TELEMETRY_SCHEMA).parquet(f"{odd}/machine_values.parquet")
    parts = f"{_fresh()}/parts"
    (raw.withColumn("part", F.pmod(F.hash("offset"), F.lit(3)))
        .write.partitionBy("part").parquet(parts))
    forward, backward = _fresh(), _fresh()
    for p in (0, 1, 2):
        ingest.ingest_telemetry(spark, f"{parts}/part={p}", f"{forward}/t", f"{forward}/q", "machine_values")
    for p in (2, 1, 0, 1):
        ingest.ingest_telemetry(spark, f"{parts}/part={p}", f"{backward}/t", f"{backward}/q", "machine_values")
    a = ingest.read_telemetry_table(spark, f"{forward}/t", "machine_values")
    b = ingest.read_telemetry_table(spark, f"{backward}/t", "machine_values")
    assert a.count() == b.count() == a.select("offset").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_punch_upsert_later_copy_wins(spark):
    where = _fresh()
    ddl = "id bigint, employee_id bigint, date_start timestamp, date_stop timestamp"
    first = spark.createDataFrame([], ddl).unionByName(spark.sql(
        "SELECT 1L AS id, 10L AS employee_id, TIMESTAMP'2026-10-12 08:00:00' AS date_start, "
        "CAST(NULL AS TIMESTAMP) AS date_stop UNION ALL "
        "SELECT 2L, NULL, TIMESTAMP'2026-10-12 09:00:00', TIMESTAMP'2026-10-12 10:00:00' UNION ALL "
        "SELECT NULL, 11L, TIMESTAMP'2026-10-12 09:00:00', NULL"))
    closed = spark.sql("SELECT 1L AS id, 10L AS employee_id, TIMESTAMP'2026-10-12 08:00:00' AS date_start, "
                       "TIMESTAMP'2026-10-12 16:00:00' AS date_stop")
    first.write.parquet(f"{where}/load1")
    closed.write.parquet(f"{where}/load2")
    r1 = ingest.ingest_punches(spark, f"{where}/load1", f"{where}/t", f"{where}/q")
    r2 = ingest.ingest_punches(spark, f"{where}/load2", f"{where}/t", f"{where}/q")
    r3 = ingest.ingest_punches(spark, f"{where}/load2", f"{where}/t", f"{where}/q")
    assert (r1.written, r1.quarantined, r2.written, r3.written) == (2, 1, 1, 0)
    rows = {r.id: r.date_stop for r in ingest.read_punch_table(spark, f"{where}/t").collect()}
    assert rows[1] is not None and set(rows) == {1, 2}


PUNCH_DDL = "id bigint, employee_id bigint, date_start timestamp, date_stop timestamp"


def _punch(spark, number, stop):
    start = dt.datetime(2026, 10, 12, 8, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, 10, start, stop and start + dt.timedelta(hours=stop)) for i in range(number)],
                                 PUNCH_DDL).coalesce(1)


def test_later_file_of_one_load_wins_whatever_its_size(spark):
    for sizes in ((1, 2_000), (2_000, 1)):
        where = _fresh()
        _punch(spark, sizes[0], None).write.parquet(f"{where}/load/z")
        time.sleep(0.05)  # the evening file must be written later by the clock
        _punch(spark, sizes[1], 8).write.parquet(f"{where}/load/a")
        ingest.ingest_punches(spark, f"{where}/load/*", f"{where}/t", f"{where}/q")
        rows = {r.id: r.date_stop for r in ingest.read_punch_table(spark, f"{where}/t").collect()}
        assert len(rows) == 2_000 and rows[0] is not None


def test_loads_go_on_after_a_first_write_that_stopped(spark, odd):
    where = _fresh()
    os.makedirs(f"{where}/t/load_batch=0/_temporary/0")
    _punch(spark, 3, None).write.parquet(f"{where}/load")
    assert ingest.read_punch_table(spark, f"{where}/t").count() == 0
    assert ingest.ingest_punches(spark, f"{where}/load", f"{where}/t", f"{where}/q").written == 3
    assert ingest.ingest_punches(spark, f"{where}/load", f"{where}/t", f"{where}/q").written == 0
    assert ingest.read_punch_table(spark, f"{where}/t").count() == 3
    os.makedirs(f"{where}/s/_temporary/0")
    first = ingest.ingest_telemetry(spark, f"{odd}/machine_state.parquet", f"{where}/s", f"{where}/q")
    assert first.written == ingest.read_telemetry_table(spark, f"{where}/s").count() > 0


def test_new_offsets_leave_older_files_unread(spark, monkeypatch):
    monkeypatch.setattr(ingest, "OFFSET_RANGE_BITS", 4)
    where = _fresh()

    def load(name, start, end):
        (spark.range(start, end).select(F.lit("m").alias("machine_id"), F.lit("execution").alias("property"),
                                        F.lit("ACTIVE").alias("value"), F.col("id").alias("timestamp"), F.col("id").alias("offset"))
         .write.parquet(f"{where}/{name}"))
        return ingest.ingest_telemetry(spark, f"{where}/{name}", f"{where}/t", f"{where}/q").written

    assert load("first", 0, 40) == 40
    old = [f"{folder}/{name}" for folder, _, names in os.walk(f"{where}/t") if folder.endswith("=0") for name in names
           if name.endswith(".parquet")]
    kept = {path: open(path, "rb").read() for path in old}
    for path in old:  # whoever reads these now fails
        with open(path, "wb") as f:
            f.write(b"no table")
        if os.path.exists(crc := f"{os.path.dirname(path)}/.{os.path.basename(path)}.crc"):
            os.remove(crc)
    assert old and load("second", 35, 60) == 20
    for path, data in kept.items():
        with open(path, "wb") as f:
            f.write(data)
    assert load("third", 0, 61) == 1
    assert ingest.read_telemetry_table(spark, f"{where}/t").select("offset").distinct().count() == 61
