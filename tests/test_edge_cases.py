"""Worked examples with answers derived by hand, on small rows built here.

Times are seconds after 2024-01-15 00:00:00 UTC unless stated.
"""

import datetime as dt

from pyspark.sql import functions as F

from shopfloor.plans import telemetry as T
from shopfloor.plans import timeclock as C

BASE = 1705276800  # 2024-01-15 00:00:00 UTC
UTC = dt.timezone.utc
TELEMETRY = "machine_id string, property string, value string, timestamp bigint, offset bigint"
PUNCHES = "id bigint, employee_id bigint, date_start timestamp, date_stop timestamp"


def at(seconds):
    """The instant as Spark returns it in a UTC session: a naive UTC datetime."""
    return dt.datetime.fromtimestamp(BASE + seconds, UTC).replace(tzinfo=None)


def at_utc(seconds):
    return dt.datetime.fromtimestamp(BASE + seconds, UTC)


def ms(seconds):
    return None if seconds is None else int(round((BASE + seconds) * 1000))


def state_rows(spark, rows):
    return spark.createDataFrame(
        [(m, "execution", v, ms(t), o) for m, v, t, o in rows], TELEMETRY)


def test_execution_intervals_chain_and_copies(spark):
    state = state_rows(spark, [("m1", "ACTIVE", 10, 1), ("m1", "ACTIVE", 20, 2),
                               ("m1", "READY", 30, 3), ("m1", "READY", 30, 3),
                               ("m1", "ACTIVE", None, 4)])
    got = {r.offset: (r.timestamp, r.next_timestamp) for r in T.execution_intervals(state).collect()}
    assert got == {1: (at(10), at(20)), 2: (at(20), at(30)), 3: (at(30), None), 4: (None, None)}


def test_recent_activity_ties_nulls_and_case(spark):
    rows = [("m1", "ACTIVE", t, t) for t in range(10, 111, 10)]
    rows += [("m1", "ACTIVE", 110, 1110), ("m1", "READY", 120, 120),
             ("m2", "ACTIVE", None, 201), ("m2", "ACTIVE", 5, 202),
             ("m3", "active", 5, 301), ("m3", "ACTIVE ", 6, 302)]
    got = T.recent_activity(T.execution_intervals(state_rows(spark, rows)), 9).collect()
    m1 = sorted((r.r, r.offset) for r in got if r.machine_id == "m1")
    assert [r for r, _ in m1] == [1, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert {o for _, o in m1} == {110, 1110, 100, 90, 80, 70, 60, 50, 40, 30}
    m2 = sorted((r.r, r.offset) for r in got if r.machine_id == "m2")
    assert m2 == [(1, 201), (2, 202)]
    assert not [r for r in got if r.machine_id == "m3"]


def test_recent_data_truncation_and_bounds(spark):
    state = state_rows(spark, [("m1", "ACTIVE", 100, 1), ("m1", "READY", 200, 2),
                               ("m1", "ACTIVE", 300.5, 3)])
    readings = spark.createDataFrame([
        ("m1", "temperature", "1", ms(99.999), 11), ("m1", "temperature", "2", ms(100), 12),
        ("m1", "temperature", "3", ms(199.999), 13), ("m1", "temperature", "4", ms(200), 14),
        ("m1", "temperature", "5", ms(300.7), 15), ("m1", "temperature", "6", ms(301), 16),
        ("m1", "temperature", "UNAVAILABLE", ms(350), 17), ("m1", "temperature", None, ms(360), 18),
        ("m1", "temperature", "9", ms(400), 19), ("m2", "temperature", "10", ms(150), 20),
        ("m1", "temperature", "6", ms(301), 16)], TELEMETRY)
    got = T.recent_data(readings, T.execution_intervals(state), at_utc(400), 20).collect()
    assert sorted((r.offset, r.timestamp, r.r) for r in got) == [
        (12, at(100), 2), (13, at(199), 2), (16, at(301), 1)]


def test_part_activity_cycles_and_resets(spark):
    counts = [(100, "1", 1), (150, "1", 2), (200, "2", 3), (250, "UNAVAILABLE", 4),
              (300, "3", 5), (400, "1", 6), (500, "4", 7)]
    active = [(50, 11), (60, 12), (100, 13), (110, 14), (120, 15), (130, 16), (160, 17),
              (210, 18), (300, 19), (310, 20), (350, 21), (360, 22), (450, 23)]
    rows = [("m1", "part_count", v, ms(t), o) for t, v, o in counts]
    # ACTIVE at each start, READY at each end, so intervals are (start, end).
    for i, (t, o) in enumerate(active):
        rows.append(("m1", "execution", "ACTIVE" if i % 2 == 0 or t == 450 else "READY", ms(t), o))
    state = spark.createDataFrame(rows, TELEMETRY)
    got = T.part_activity(state, T.execution_intervals(state)).collect()
    assert sorted((r.part_count, r.part_count_timestamp, r.part_count_prev_timestamp, r.timestamp)
                  for r in got) == [
        ("2", at(200), at(100), at(120)), ("2", at(200), at(100), at(160)),
        ("4", at(500), at(300), at(350)), ("4", at(500), at(300), at(450))]
    assert [r.part_count for r in got][:2] == ["4", "4"]
    resets = T.counter_resets(state).collect()
    assert [(r.value, r.prev_value) for r in resets] == [(1, 3)]


def punches(spark, rows, day="2024-01-15"):
    def ts(hhmm):
        if hhmm is None:
            return None
        h, m = hhmm.split(":")
        return dt.datetime.fromisoformat(f"{day}T{int(h):02d}:{m}:00+00:00")
    return spark.createDataFrame([(i, e, ts(a), ts(b)) for i, e, a, b in rows], PUNCHES)


OCCUPANCY = [(1, 10, "13:00", "14:00"), (2, 11, "13:20", "14:10"), (3, 12, "14:40", None),
             (4, 13, "06:00", "19:00"), (5, 14, "14:00", "13:00"), (6, 10, "14:10", "14:20"),
             (7, None, "13:35", "13:40")]


def wall(hhmm, day="2024-01-15"):
    return dt.datetime.fromisoformat(f"{day}T{hhmm}:00")


def test_shift_occupancy_by_ticks(spark):
    p = punches(spark, OCCUPANCY)
    as_of = dt.datetime(2024, 1, 15, 15, 10, tzinfo=UTC)
    got = C.shift_occupancy(p, "2024-01-15T00:00:00Z", "2024-01-16T00:00:00Z", as_of).collect()
    assert [(r.date, r.bucket, r.employees, r.shifts) for r in got] == [
        (wall("08:00"), 2, [10, 11], [1, 2]),
        (wall("08:30"), 3, [10, 11, None], [1, 2, 7]),
        (wall("09:00"), 2, [10, 10], [1, 6]),
        (wall("09:30"), 1, [12], [3]),
        (wall("10:00"), 1, [12], [3])]
    narrow = C.shift_occupancy(p, "2024-01-15T13:00:00Z", "2024-01-15T14:00:00Z", as_of).collect()
    assert [(r.date, r.shifts) for r in narrow] == [(wall("08:30"), [1, 2, 7]), (wall("09:00"), [1])]
    in_utc = C.shift_occupancy(p, "2024-01-15T13:00:00Z", "2024-01-15T14:00:00Z", as_of,
                               bounds_zone="UTC").collect()
    assert in_utc == []


def test_shift_occupancy_merges_repeated_hour(spark):
    p = punches(spark, [(8, 20, "05:00", "06:30")], day="2024-11-03")
    got = C.shift_occupancy(p, "2024-11-03T00:00:00Z", "2024-11-04T00:00:00Z",
                            "2024-11-04T00:00:00Z").collect()
    assert [(r.date, r.bucket, r.employees, r.shifts) for r in got] == [
        (wall("01:00", "2024-11-03"), 2, [20, 20], [8, 8]),
        (wall("01:30", "2024-11-03"), 2, [20, 20], [8, 8])]


def test_bad_occupancy_arguments(spark):
    p = punches(spark, OCCUPANCY)
    for bad in (0, -5, 1.5):
        try:
            C.shift_occupancy(p, "2024-01-15T00:00:00Z", "2024-01-16T00:00:00Z",
                              "2024-01-16T00:00:00Z", bucket_minutes=bad)
        except ValueError:
            continue
        raise AssertionError(f"bucket size {bad} was accepted")
    try:
        C.shift_occupancy(p, "not a date", "2024-01-16T00:00:00Z", "2024-01-16T00:00:00Z")
    except ValueError:
        pass
    else:
        raise AssertionError("an unparsable bound was accepted")


def test_shift_segments_and_reversed_bounds(spark):
    rows = [(1, 10, 1, 100, 200), (2, 10, 1, 300, 400), (3, 10, 2, 900, None),
            (4, 11, 1, 50, 250), (5, 12, None, 300, 400), (6, 11, 2, 1000, 1100)]
    numbered = spark.createDataFrame(
        [(i, e, at(a), at(b) if b is not None else None, n) for i, e, n, a, b in rows],
        PUNCHES + ", shift_num bigint").withColumn("date", F.to_date("date_start"))
    got = {r.id: r.segments for r in C.shift_segments(numbered, at_utc(250), at_utc(1000)).collect()}
    assert got == {2: [[BASE + 100.0, BASE + 200.0], [BASE + 300.0, BASE + 400.0]],
                   3: [[BASE + 900.0, None]]}
    reversed_ids = sorted(r.id for r in C.shift_segments(numbered, at_utc(350), at_utc(150)).collect())
    assert reversed_ids == [1, 2, 4]


def test_number_shifts_breaks(spark):
    p = punches(spark, [(1, 7, "01:00", "02:00"), (2, 7, "06:00", "07:00"),
                        (3, 7, "11:01", "12:00"), (4, None, "01:00", None)])
    got = {r.id: r.shift_num for r in C.number_shifts(p).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: None}


def test_overlapping_punches_across_midnight(spark):
    p = spark.createDataFrame([
        (1, 5, dt.datetime(2024, 1, 15, 22, tzinfo=UTC), dt.datetime(2024, 1, 16, 3, tzinfo=UTC)),
        (2, 5, dt.datetime(2024, 1, 16, 1, tzinfo=UTC), dt.datetime(2024, 1, 16, 2, tzinfo=UTC)),
        (3, 5, dt.datetime(2024, 1, 16, 3, tzinfo=UTC), dt.datetime(2024, 1, 16, 4, tzinfo=UTC)),
        (4, 5, dt.datetime(2024, 1, 15, 23, tzinfo=UTC), None)], PUNCHES)
    got = sorted((r.id_a, r.id_b, r.overlap_seconds)
                 for r in C.overlapping_punches(p, "2024-01-16T05:00:00Z").collect())
    assert got == [(1, 2, 3600.0), (1, 4, 4 * 3600.0), (2, 4, 3600.0), (3, 4, 3600.0)]
