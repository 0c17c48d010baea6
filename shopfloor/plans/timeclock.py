"""Time-clock queries: shift numbering, staff occupancy, shift segments and the
audits of punches that those queries drop or mishandle.

Input is the ``timeclock_shifts`` frame of punches: id, employee_id, date_start
and date_stop (UTC instants, null stop while clocked in).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.temporal import (
    epoch_seconds,
    epoch_seconds_to_wall_clock,
    instant_literal,
    instant_micros,
    instant_wall_clock,
    local_date,
    parse_instant,
    round_epoch_seconds,
    utc_date,
)
from shopfloor.operators import scan
from shopfloor.plans.period import PUNCH_SCAN_US

HOUR_US = 3_600 * 1_000_000
DAY_US = 24 * HOUR_US


def _us(instant: dt.datetime | str) -> int:
    return instant_micros(instant)


def _ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _end_or(as_of: dt.datetime | str) -> Column:
    """The punch end, an open punch closed at ``as_of``."""
    return F.coalesce(F.col("date_stop"), instant_literal(as_of))


def _length_us(as_of: dt.datetime | str) -> Column:
    return F.unix_micros(_end_or(as_of)) - F.unix_micros("date_start")


# --------------------------------------------------------------------------
# Shift numbering


def number_shifts(punches: DataFrame, gap_hours: float = 4,
                  scan_width_us: int = PUNCH_SCAN_US, carry: DataFrame | None = None) -> DataFrame:
    """Group each employee's punches into numbered shifts.

    Per employee, in (date_start, id) order, a punch opens the next shift when it
    starts more than ``gap_hours`` after the latest ``coalesce(date_stop,
    date_start)`` of all earlier punches. Both steps, the running maximum of
    earlier ends and the running count of breaks, are bucketed scans, so an
    employee with a very long history is still split over many tasks. Punches
    without an employee get a null ``shift_num``. ``date`` is the UTC date of
    the start.

    ``carry`` continues a numbering: for each employee it gives ``reach`` (the
    latest end, in epoch microseconds, of the punches before these) and
    ``shift_num`` (the number of the last of them), so only the later punches of
    an employee need to be numbered again.
    """
    gap_us = int(gap_hours * HOUR_US)
    base = punches.select("id", "employee_id", "date_start", "date_stop")
    named = (base.filter(F.col("employee_id").isNotNull())
             .withColumn("_s", F.unix_micros("date_start"))
             .withColumn("_reach", F.unix_micros(F.coalesce("date_stop", "date_start"))))
    reach = scan.running_max(named, ["employee_id"], ["_s", "id"], "_reach", scan_width_us,
                             out="_prior", inclusive=False)
    start_num = F.lit(1)
    if carry is not None:
        reach = reach.join(carry.select("employee_id", F.col("reach").alias("_carry_reach"),
                                        F.col("shift_num").alias("_carry_num")),
                           "employee_id", "left")
        reach = reach.withColumn("_prior", F.greatest("_prior", "_carry_reach"))
        start_num = F.coalesce(F.col("_carry_num"), F.lit(1))
    flagged = reach.withColumn(
        "_break", F.when(F.col("_prior").isNotNull()
                         & (F.col("_s") - F.col("_prior") > F.lit(gap_us)), 1).otherwise(0))
    numbered = scan.running_sum(flagged, ["employee_id"], ["_s", "id"], "_break", scan_width_us,
                                out="_breaks")
    named_out = numbered.select("id", "employee_id", "date_start", "date_stop",
                                (F.col("_breaks") + start_num).cast("long").alias("shift_num"))
    unnamed = base.filter(F.col("employee_id").isNull()).withColumn(
        "shift_num", F.lit(None).cast("long"))
    return (named_out.unionByName(unnamed)
            .withColumn("date", utc_date("date_start")))


# --------------------------------------------------------------------------
# Occupancy by ticks


def _check_bucket(bucket_minutes) -> int:
    if isinstance(bucket_minutes, bool) or not isinstance(bucket_minutes, int) or bucket_minutes < 1:
        raise ValueError(f"bucket size must be a whole number of minutes >= 1: {bucket_minutes!r}")
    return bucket_minutes


def punch_ticks(punches: DataFrame, start: dt.datetime | str, end: dt.datetime | str,
                as_of: dt.datetime | str, bucket_minutes: int = 30,
                zone: str = "America/New_York", max_hours: float = 13,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """The ticks each counted punch emits before occupancy grouping, with the columns
    of the punch to ``keep``.

    A punch counts when its length (open punches closed at ``as_of``) is under
    ``max_hours``, it has not stopped by ``start`` and it began before ``end``.
    Its rounded start and end (whole epoch seconds, halves up) give ticks every
    bucket from the start while at or before the end; each tick is snapped down
    to the bucket grid and labelled with wall-clock time in ``zone``.
    """
    step = _check_bucket(bucket_minutes) * 60
    lo, hi = parse_instant(start), parse_instant(end)
    kept = punches.filter(
        (_length_us(as_of) < F.lit(int(max_hours * HOUR_US)))
        & (F.col("date_stop").isNull() | (F.col("date_stop") > instant_literal(lo)))
        & (F.col("date_start") < instant_literal(hi)))
    s = round_epoch_seconds("date_start")
    e = round_epoch_seconds(_end_or(as_of))
    ticks = kept.select(
        "id", "employee_id", *keep,
        F.explode(F.when(e >= s, F.sequence(s, e, F.lit(step).cast("long")))).alias("tick"))
    snapped = F.floor(F.col("tick") / F.lit(step)).cast("long") * F.lit(step)
    return (ticks.withColumn("snapped", snapped)
            .withColumn("label", epoch_seconds_to_wall_clock("snapped", zone)))


def _labelled_ticks(punches: DataFrame, start, end, as_of, bucket_minutes, zone, bounds_zone,
                    max_hours) -> DataFrame:
    lo, hi = parse_instant(start), parse_instant(end)
    ticks = punch_ticks(punches, lo, hi, as_of, bucket_minutes, zone, max_hours)
    bz = bounds_zone or zone
    return ticks.filter((F.col("label") > _ntz_literal(instant_wall_clock(lo, bz)))
                        & (F.col("label") <= _ntz_literal(instant_wall_clock(hi, bz))))


def shift_occupancy(punches: DataFrame, start: dt.datetime | str, end: dt.datetime | str,
                    as_of: dt.datetime | str, bucket_minutes: int = 30,
                    zone: str = "America/New_York", bounds_zone: str | None = None,
                    max_hours: float = 13) -> DataFrame:
    """Staff on the clock per wall-clock bucket, counted by ticks from each start.

    ``bucket`` is the number of ticks in the bucket and ``date`` its label;
    ``shifts`` lists the ticking punch ids ascending and ``employees`` their
    employee ids in the same order, repeats and nulls kept. Labels are kept when
    ``start < label <= end``, both bounds read as wall-clock time in
    ``bounds_zone`` (default ``zone``). Rows are sorted by label. The id lists
    grow with the workforce; :func:`shift_occupancy_counts` leaves them out.
    """
    ticks = _labelled_ticks(punches, start, end, as_of, bucket_minutes, zone, bounds_zone,
                            max_hours)
    return occupancy_rows(ticks).orderBy("date")


def occupancy_rows(ticks: DataFrame, *by: str) -> DataFrame:
    """One row per label (and ``by`` columns) with its ticks' number, employees and punches."""
    items = F.array_sort(F.collect_list(F.struct("id", "employee_id")))
    grouped = ticks.groupBy(*by, F.col("label").alias("date")).agg(
        F.count(F.lit(1)).cast("int").alias("bucket"), items.alias("_items"))
    return grouped.select(
        *by, "bucket", "date",
        F.transform("_items", lambda x: x["employee_id"]).alias("employees"),
        F.transform("_items", lambda x: x["id"]).alias("shifts"))


def shift_occupancy_counts(punches: DataFrame, start: dt.datetime | str,
                           end: dt.datetime | str, as_of: dt.datetime | str,
                           bucket_minutes: int = 30, zone: str = "America/New_York",
                           bounds_zone: str | None = None, max_hours: float = 13) -> DataFrame:
    """:func:`shift_occupancy` without the id lists: a plain count per label."""
    ticks = _labelled_ticks(punches, start, end, as_of, bucket_minutes, zone, bounds_zone,
                            max_hours)
    return (ticks.groupBy(F.col("label").alias("date"))
            .agg(F.count(F.lit(1)).cast("int").alias("bucket"))
            .orderBy("date"))


def bucket_overlap_counts(punches: DataFrame, start: dt.datetime | str, end: dt.datetime | str,
                          as_of: dt.datetime | str, bucket_minutes: int = 30,
                          max_hours: float = 13) -> DataFrame:
    """Punches and distinct employees on the clock at any time in each UTC bucket.

    Each punch is expanded over the grid buckets it overlaps, clipped to the
    window, so its cost is bounded by the window length.
    """
    step = _check_bucket(bucket_minutes) * 60 * 1_000_000
    lo, hi = _us(start), _us(end)
    length = _length_us(as_of)
    s = F.unix_micros("date_start")
    e = F.unix_micros(_end_or(as_of))
    kept = punches.filter((length > 0) & (length < F.lit(int(max_hours * HOUR_US)))
                          & (F.col("date_stop").isNull() | (F.col("date_stop") > instant_literal(start)))
                          & (F.col("date_start") < instant_literal(end)))
    first = F.greatest(F.floor(s / F.lit(step)), F.lit(-(-lo // step))).cast("long")
    last = F.least(F.floor((e - F.lit(1)) / F.lit(step)), F.lit((hi - 1) // step)).cast("long")
    cells = (kept.select("id", "employee_id", first.alias("_first"), last.alias("_last"))
             .filter(F.col("_last") >= F.col("_first"))
             .select("id", "employee_id",
                     F.explode(F.sequence("_first", "_last")).alias("_cell")))
    return (cells.groupBy(F.timestamp_micros(F.col("_cell") * F.lit(step)).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("punches"),
                 F.countDistinct("employee_id").alias("employees")))


# --------------------------------------------------------------------------
# Shift segments


def _segment_items() -> Column:
    return F.array_sort(F.collect_list(F.struct(
        F.unix_micros("date_start").alias("_s"), F.col("id").alias("_id"),
        epoch_seconds("date_start").alias("_a"), epoch_seconds("date_stop").alias("_b"))))


def _as_pairs(items: str) -> Column:
    return F.transform(items, lambda x: F.array(x["_a"], x["_b"]))


def in_range(min_ts: dt.datetime | str | None = None, max_ts: dt.datetime | str | None = None) -> Column:
    """Whether a punch is in the range of :func:`shift_segments`."""
    hi = parse_instant(max_ts) if max_ts is not None else dt.datetime.now(dt.timezone.utc)
    lo = parse_instant(min_ts) if min_ts is not None else hi - dt.timedelta(hours=24)
    lo_c, hi_c = instant_literal(lo), instant_literal(hi)
    overlaps = ((F.col("date_stop").isNull() | (F.col("date_stop") > lo_c))
                & (F.col("date_start") < hi_c))
    covers = (F.col("date_start") < lo_c) & (F.col("date_stop") > hi_c)
    return overlaps | covers


def shift_segments(numbered: DataFrame, min_ts: dt.datetime | str | None = None,
                   max_ts: dt.datetime | str | None = None) -> DataFrame:
    """Punches in a time range, each with ``[start, stop]`` epoch seconds of every
    punch of its shift, ordered by start then id.

    A punch is in range when it overlaps ``(min, max)`` (an open punch is
    unbounded) or strictly covers it. ``max`` defaults to now and ``min`` to 24
    hours before ``max``. Segments are collected only for the shifts that have a
    punch in range, so a short range does not aggregate the whole history.
    """
    named = numbered.filter(F.col("employee_id").isNotNull() & F.col("shift_num").isNotNull())
    kept = named.filter(in_range(min_ts, max_ts))
    wanted = kept.select("employee_id", "shift_num").distinct()
    members = named.join(wanted, ["employee_id", "shift_num"], "left_semi")
    segs = (members.groupBy("employee_id", "shift_num")
            .agg(_segment_items().alias("_items"))
            .select("employee_id", "shift_num", _as_pairs("_items").alias("segments")))
    return (kept.join(segs, ["employee_id", "shift_num"])
            .select("id", "employee_id", F.col("shift_num").cast("int").alias("shift_num"),
                    "date", "date_start", "date_stop", "segments"))


def shift_summary(numbered: DataFrame) -> DataFrame:
    """One row per numbered shift: punch count, first clock-in, last clock-out
    (null while any punch is open) and all segments."""
    named = numbered.filter(F.col("employee_id").isNotNull())
    return (named.groupBy("employee_id", "shift_num")
            .agg(F.count(F.lit(1)).alias("punches"),
                 F.min("date_start").alias("first_start"),
                 F.when(F.count_if(F.col("date_stop").isNull()) > 0, F.lit(None))
                  .otherwise(F.max("date_stop")).cast("timestamp").alias("last_stop"),
                 _segment_items().alias("_items"))
            .select("employee_id", "shift_num", "punches", "first_start", "last_stop",
                    _as_pairs("_items").alias("segments")))


# --------------------------------------------------------------------------
# Punch audits


def open_punches(punches: DataFrame, as_of: dt.datetime | str, max_hours: float = 13) -> DataFrame:
    """Punches still clocked in at ``as_of``, how long they have been open and
    whether occupancy still counts them (open for less than ``max_hours``)."""
    opened = punches.filter(F.col("date_stop").isNull()
                            & (F.col("date_start") <= instant_literal(as_of)))
    secs = (F.lit(_us(as_of)) - F.unix_micros("date_start")) / F.lit(1_000_000.0)
    return opened.select("id", "employee_id", "date_start", secs.alias("open_seconds"),
                         (secs < F.lit(max_hours * 3600.0)).alias("counted"))


def invalid_punches(punches: DataFrame, as_of: dt.datetime | str, max_hours: float = 13) -> DataFrame:
    """One row per punch and reason the occupancy and shift queries drop or
    mishandle it: ``null_employee``, ``negative_duration`` or ``overlong``."""
    length = _length_us(as_of)
    reasons = F.array(
        F.when(F.col("employee_id").isNull(), F.lit("null_employee")),
        F.when(F.col("date_stop") < F.col("date_start"), F.lit("negative_duration")),
        F.when(length >= F.lit(int(max_hours * HOUR_US)), F.lit("overlong")))
    return (punches.select("*", F.explode(F.array_compact(reasons)).alias("reason"),
                           (length / F.lit(float(HOUR_US))).alias("hours"))
            .select("id", "reason", "employee_id", "date_start", "date_stop", "hours"))


def overlapping_punches(punches: DataFrame, as_of: dt.datetime | str,
                        bin_us: int = HOUR_US) -> DataFrame:
    """Pairs of punches of one employee that overlap in time, with the overlap.

    Each punch is listed under every hour it covers and pairs are matched on
    (employee, hour), so only punches open in the same hour are compared, even
    for a badge shared by many people. A pair is reported only under the hour its
    overlap begins, so no pair is counted twice and no de-duplication is needed.
    """
    s = F.unix_micros("date_start")
    e = F.unix_micros(_end_or(as_of))
    spans = (punches.filter(F.col("employee_id").isNotNull())
             .select("id", "employee_id", s.alias("_s"), e.alias("_e"))
             .filter(F.col("_e") > F.col("_s")))
    binned = spans.withColumn("_bin", F.explode(F.sequence(
        F.floor(F.col("_s") / F.lit(bin_us)).cast("long"),
        F.floor((F.col("_e") - F.lit(1)) / F.lit(bin_us)).cast("long"))))
    a, b = binned.alias("a"), binned.alias("b")
    start = F.greatest(F.col("a._s"), F.col("b._s"))
    pairs = a.join(b, (F.col("a.employee_id") == F.col("b.employee_id"))
                   & (F.col("a._bin") == F.col("b._bin"))
                   & (F.col("a.id") < F.col("b.id"))
                   & (F.col("a._s") < F.col("b._e")) & (F.col("b._s") < F.col("a._e")))
    return (pairs.filter(F.floor(start / F.lit(bin_us)).cast("long") == F.col("a._bin"))
            .select(F.col("a.employee_id").alias("employee_id"), F.col("a.id").alias("id_a"),
                    F.col("b.id").alias("id_b"),
                    ((F.least(F.col("a._e"), F.col("b._e")) - start) / F.lit(1_000_000.0))
                    .alias("overlap_seconds")))


def employee_daily_hours(punches: DataFrame, zone: str = "America/New_York",
                         max_hours: float = 13) -> DataFrame:
    """Hours each employee was clocked in per local calendar day, closed punches
    only, each punch split at local midnights (a 25-hour day is handled)."""
    length = F.unix_micros("date_stop") - F.unix_micros("date_start")
    closed = punches.filter(F.col("employee_id").isNotNull() & F.col("date_stop").isNotNull()
                            & (length > 0) & (length < F.lit(int(max_hours * HOUR_US))))
    days = closed.withColumn("day", F.explode(F.sequence(
        local_date("date_start", zone), local_date("date_stop", zone))))
    midnight = F.make_timestamp(F.year("day"), F.month("day"), F.dayofmonth("day"),
                                F.lit(0), F.lit(0), F.lit(0), F.lit(zone))
    next_day = F.date_add("day", 1)
    next_midnight = F.make_timestamp(F.year(next_day), F.month(next_day), F.dayofmonth(next_day),
                                     F.lit(0), F.lit(0), F.lit(0), F.lit(zone))
    inside = (F.least(F.unix_micros("date_stop"), F.unix_micros(next_midnight))
              - F.greatest(F.unix_micros("date_start"), F.unix_micros(midnight)))
    return (days.withColumn("_us", inside).filter(F.col("_us") > 0)
            .groupBy("employee_id", "day")
            .agg((F.sum("_us") / F.lit(float(HOUR_US))).alias("hours"),
                 F.count(F.lit(1)).alias("punches")))


def shift_lengths(numbered: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Length of every numbered shift, for overtime and double-shift reporting.

    One row per employee and shift: ``day`` is the local date of its first
    clock-in, ``punches`` its punches, ``open_punches`` those still clocked in,
    ``clocked_hours`` the summed length of its closed punches with a positive
    length, and ``span_hours`` the time from the first clock-in to the last
    clock-out (null while a punch is open).
    """
    named = numbered.filter(F.col("employee_id").isNotNull())
    length = F.unix_micros("date_stop") - F.unix_micros("date_start")
    closed = F.when(F.col("date_stop").isNotNull() & (length > 0), length)
    grouped = named.groupBy("employee_id", "shift_num").agg(
        F.min("date_start").alias("first_start"),
        F.count(F.lit(1)).alias("punches"),
        F.count_if(F.col("date_stop").isNull()).alias("open_punches"),
        F.max("date_stop").alias("_last_stop"),
        (F.coalesce(F.sum(closed), F.lit(0)) / F.lit(float(HOUR_US))).alias("clocked_hours"))
    last_stop = F.when(F.col("open_punches") == 0, F.col("_last_stop"))
    return grouped.select(
        "employee_id", "shift_num", local_date("first_start", zone).alias("day"), "punches",
        "open_punches", "first_start", last_stop.alias("last_stop"), "clocked_hours",
        ((F.unix_micros(last_stop) - F.unix_micros("first_start")) / F.lit(float(HOUR_US)))
        .alias("span_hours"))


def _local_midnight(day: Column, zone: str) -> Column:
    """The instant at which a calendar day begins in ``zone``, in epoch microseconds."""
    return F.unix_micros(F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                                          F.lit(0), F.lit(0), F.lit(0), F.lit(zone)))


def payroll_timesheets(punches: DataFrame, zone: str = "America/New_York", max_hours: float = 13,
                       weekly_hours: float = 40, scan_width_us: int = PUNCH_SCAN_US) -> DataFrame:
    """Weekly hours and overtime per employee, and the punches to correct first.

    A closed punch of more than nothing and less than ``max_hours`` is paid; any other
    is unresolved and only counted. In order of their starts, each paid punch adds the
    time after the latest end of the punches before it, so time that several of them
    cover is paid once. That latest end is a bucketed scan. Weeks run from Monday to
    Monday in ``zone``; a punch across their bound is split there.
    """
    length = F.unix_micros("date_stop") - F.unix_micros("date_start")
    good = F.coalesce((length > 0) & (length < F.lit(int(max_hours * HOUR_US))), F.lit(False))
    monday = lambda ts: F.date_sub(F.next_day(local_date(ts, zone), "Mon"), 7)
    named = punches.filter(F.col("employee_id").isNotNull() & F.col("date_start").isNotNull())
    paid = named.filter(good).select("employee_id", "id", F.unix_micros("date_start").alias("_s"),
                                     F.unix_micros("date_stop").alias("_e"))
    fresh = (scan.running_max(paid, ["employee_id"], ["_s", "id"], "_e", scan_width_us,
                              out="_before", inclusive=False)
             .withColumn("_s", F.greatest("_s", "_before")).filter(F.col("_e") > F.col("_s")))
    weeks = fresh.withColumn("week", F.explode(F.sequence(
        monday(F.timestamp_micros("_s")), monday(F.timestamp_micros(F.col("_e") - 1)), F.expr("interval 7 days"))))
    inside = (F.least("_e", _local_midnight(F.date_add("week", 7), zone))
              - F.greatest("_s", _local_midnight(F.col("week"), zone)))
    worked = weeks.select("employee_id", "week", inside.alias("_us"), F.lit(0).alias("_open"))
    unresolved = named.filter(~good).select("employee_id", monday("date_start").alias("week"),
                                            F.lit(0).cast("long").alias("_us"), F.lit(1).alias("_open"))
    hours = F.sum("_us") / F.lit(float(HOUR_US))
    return (worked.unionByName(unresolved).groupBy("employee_id", "week")
            .agg(hours.alias("hours"),
                 F.greatest(hours - F.lit(float(weekly_hours)), F.lit(0.0)).alias("overtime_hours"),
                 F.sum("_open").alias("unresolved_punches")))
