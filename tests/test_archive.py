import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import archive
from shopfloor.plans import timeclock
from shopfloor.plans.archive import local_midnight
from shopfloor.plans.period import PLANT_PERIOD
from shopfloor.sources.tables import SCHEMAS, read_table

ZONE = "America/New_York"


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_archive_holds_what_each_report_alone_gives(spark, tables, tmp_path, request):
    tables = request.getfixturevalue(tables)
    listing = {(x.report, x.period_start.astimezone(dt.timezone.utc)): x for x in
               archive.report_archive(spark, tables, archive=str(tmp_path)).collect()}
    assert len(listing) == 32
    punches = read_table(spark, tables, "timeclock_shifts").cache()
    numbered = timeclock.number_shifts(punches).cache()
    # a week with the change of clocks, the first and last days, and days around the change
    for report, day, days in [("weekly", "2026-10-12", 7), ("weekly", "2026-10-26", 7), ("shifts", "2026-10-12", 1),
                              ("shifts", "2026-11-01", 1), ("shifts", "2026-11-08", 1)]:
        day = dt.date.fromisoformat(day)
        start, end = local_midnight(day, ZONE), local_midnight(day + dt.timedelta(days=days), ZONE)
        if report == "weekly":
            alone, items = timeclock.shift_occupancy(punches, start, end, PLANT_PERIOD.as_of, 15), F.sum("bucket")
        else:
            alone, items = timeclock.shift_segments(numbered, start, end), F.sum(F.size("segments"))
        assert rows(archive.read_report(spark, str(tmp_path), report, day)) == rows(alone)
        found = listing[report, start]
        assert (found.report_rows, found.items) == (alone.count(), alone.agg(items).first()[0] or 0)
        assert found.period_end.astimezone(dt.timezone.utc) == end
    assert (local_midnight(dt.date(2026, 11, 2), ZONE) - local_midnight(dt.date(2026, 10, 26), ZONE)).total_seconds() == 169 * 3600


def punch_table(spark, punches):
    return spark.createDataFrame([(i, e, dt.datetime.fromisoformat(a + "+00:00"), b and dt.datetime.fromisoformat(b + "+00:00"))
                                  for i, e, a, b in punches], SCHEMAS["timeclock_shifts"])


def test_running_a_period_again_replaces_that_period_only(spark, tmp_path):
    store = str(tmp_path)
    first = punch_table(spark, [(1, 7, "2026-10-12 12:00", "2026-10-12 14:00"), (2, 7, "2026-10-13 12:00", "2026-10-13 13:00")])
    archive.store_reports(first, store, "2026-10-12", "2026-10-19", "2026-11-09")
    before = archive.read_listing(spark, store).drop("run").collect()
    later = punch_table(spark, [(2, 7, "2026-10-13 12:00", "2026-10-13 13:00"), (3, 8, "2026-10-13 12:00", "2026-10-13 15:00")])
    archive.store_reports(later, store, "2026-10-13", "2026-10-14", "2026-11-09", reports=("shifts",))
    after = archive.read_listing(spark, store).drop("run").collect()
    assert len(after) == 8
    changed = set(after) - set(before)
    assert [(x.report, x.period_start.astimezone(dt.timezone.utc).day, x.report_rows) for x in changed] == [("shifts", 13, 2)]
    assert [x.id for x in archive.read_report(spark, store, "shifts", "2026-10-12").collect()] == [1]
    # an empty report replaces one with rows
    archive.store_reports(later.where("false"), store, "2026-10-13", "2026-10-14", "2026-11-09", reports=("shifts",))
    assert archive.read_report(spark, store, "shifts", "2026-10-13").count() == 0
    # a run without a listing stopped early
    os.makedirs(f"{store}/run=00000009/report=shifts")
    assert archive.read_listing(spark, store).count() == 8


def test_stored_lines_have_plain_digits(spark, tmp_path):
    punches = punch_table(spark, [(1, 7, "2026-10-12 12:00:00.5", None)])
    archive.store_reports(punches, str(tmp_path), "2026-10-12", "2026-10-13", "2026-11-09", reports=("shifts",))
    line = spark.read.text(f"{tmp_path}/run=00000000/report=shifts/period=2026-10-12").first()[0]
    assert '"segments":[[1791806400.500000,null]]' in line


def test_bad_parameters_are_refused(spark, tmp_path):
    punches = punch_table(spark, [])
    for change in ({"first": "soon"}, {"last": "2026-10-12"}, {"bucket_minutes": 0}, {"as_of": "later"}):
        with pytest.raises(ValueError):
            archive.store_reports(punches, str(tmp_path / "x"), **{"first": "2026-10-12", "last": "2026-10-19", "as_of": "2026-11-09"} | change)
