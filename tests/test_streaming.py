"""Registration as a stream: answers and appended accounts equal the batch rule,
across micro-batches, a stop and a restart, and a copy of a request arriving later."""

import dataclasses
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.plans import accounts
from shopfloor.sources.tables import read_table
from shopfloor.streaming import store

USERS = [(1, "ana", "ana@example.com", "h1", None, None, None),
         (2, "Bo", "Bo@Example.com", "h2", None, None, None)]
T0 = dt.datetime(2026, 10, 12, 8, tzinfo=dt.timezone.utc)

# Made-up registration requests; passwords are placeholder hashes.
FIRST = [(10, "cy", "cy@example.com", "h3", ("Cy", None, "Ray"), T0),
         (20, "ana", "other@example.com", "h4", None, T0),
         (30, "di", "cy@example.com", "h5", None, T0)]
SECOND = [(40, "ed", "", "h6", None, T0), (50, "fay", "fay@example.com", "h7", None, T0),
          (60, "cy", "cy2@example.com", "h8", None, T0),
          (10, "cy", "cy@example.com", "h3", ("Cy", None, "Ray"), T0)]


def _feed(spark, tables, name, key, folder):
    """A table as two files, the lower half of its keys first."""
    rows = read_table(spark, tables, name)
    middle = rows.approxQuantile(key, [0.5], 0)[0]
    for i, part in enumerate((rows.filter(F.col(key) <= middle), rows.filter(F.col(key) > middle))):
        part.coalesce(1).write.parquet(f"{folder}/{name}/part-{i}")
    return f"{folder}/{name}/*"


TELEMETRY = {"machine_state": "offset", "machine_values": "offset"}
PUNCHES = {"timeclock_shifts": "id"}


# Made-up telemetry: the late row at 40 ends the interval that began at 0 early.
STATES = [[("m", "execution", "ACTIVE", 0, 1), ("m", "execution", "READY", 100_000, 2)], [("m", "execution", "READY", 40_000, 3)],
          [("m", "execution", "ACTIVE", 60_000, 4)]]
READINGS = [[("m", "temperature", "5", 10_000, 1), ("m", "temperature", "9", 50_000, 2), ("m", "program", "P1", 50_000, 3),
             ("m", "temperature", "1", 70_000, 4)], [("m", "temperature", "5", 10_000, 1)], [("m", "temperature", " 7.5", 20_000, 5)]]


def test_later_batches_read_a_summary_and_the_epochs_since(spark, tmp_path):
    view = store.KeyedView(spark, f"{tmp_path}/view", T.StructType([T.StructField("x", T.LongType())]))
    for epoch in range(30):
        rows = spark.createDataFrame([("a", epoch), (str(epoch % 3), epoch)], "_group string, x long")
        view.replace(epoch, rows, rows.unionByName(spark.createDataFrame([("b", 0)], rows.schema)))
    assert sorted(x.x for x in view.current().collect()) == [27, 28, 29, 29]
    assert sorted(x.x for x in view.current(before=12).collect()) == [9, 10, 11, 11]
    summary, _, since = view.log._files(None)
    assert len(since) <= 8 and spark.read.parquet(summary).count() == 4


# Made-up telemetry of one machine; its clock was not set yet when it sent the last state.
HOUR = [("m", "execution", "ACTIVE" if i % 2 else "READY", 1_790_000_000_000 + i * 60_000, i) for i in range(60)]
UNSET = [("m", "execution", "READY", 946_684_800_000, 60)]


# Made-up telemetry that follows that hour: an hour later, a late end of an interval, a late interval, a copy.
LATER = [[(m, p, v, t + 3_600_000, i + 100) for m, p, v, t, i in HOUR],
         [("m", "execution", "READY", HOUR[59][3] + 3_630_000, 200), ("m", "execution", "ACTIVE", HOUR[58][3] + 3_600_001, 201),
          ("m", "execution", "ACTIVE", HOUR[10][3], 202), ("m", "execution", "ACTIVE", None, 203), HOUR[59]]]


# Made-up punches of two employees; the later ones correct, bridge and hand over earlier ones.
def _punch(i, employee, start, stop):
    return i, employee, T0 + dt.timedelta(hours=start), T0 + dt.timedelta(hours=stop)


PUNCHED = [[_punch(1, 7, 0, 1), _punch(2, 7, 10, 11), _punch(3, 7, 20, 21), _punch(4, 8, 0, 1), _punch(5, None, 0, 1)],
           [_punch(6, 7, 14, 17)], [_punch(4, 7, 30, 31), _punch(5, 8, 2, 3)]]
