"""Machine telemetry queries: execution intervals, recent activity, readings
during activity, part cycles and the audits around them.

Inputs are the raw ``machine_state`` and ``machine_values`` frames (five columns:
machine_id, property, value, timestamp in epoch ms, offset). Every function
returns a lazy DataFrame built from built-in Spark operators only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shopfloor.functions.temporal import (
    instant_micros,
    millis_to_instant,
    truncated_second_millis,
    utc_date_of_millis,
)
from shopfloor.functions.text import counter_value, decimal_value, is_usable_reading
from shopfloor.operators import scan
from shopfloor.plans.period import OFFSET_SCAN_WIDTH, TELEMETRY_SCAN_MS

ACTIVE = "ACTIVE"
EXECUTION = "execution"
PART_COUNT = "part_count"


def _ms(instant: dt.datetime | str) -> int:
    return instant_micros(instant) // 1000


def one_per_offset(df: DataFrame) -> DataFrame:
    """Rows that share an offset are copies of one delivery; keep one of each.

    Copies are identical rows, so a ``distinct`` over the selected columns is the
    same as one row per offset. It runs as a hash aggregate with no buffers, and
    copies collapse map-side before any row is shuffled: even an offset delivered
    millions of times reaches its reducer as at most one row per map task. Plans
    de-duplicate before their scans and joins for that reason.
    """
    return df.distinct()


# --------------------------------------------------------------------------
# Row counts


def table_counts(state: DataFrame, values: DataFrame) -> DataFrame:
    """Row counts of both raw telemetry tables, every delivered row included.

    Always two rows (``machine_state`` then ``machine_values``), 0 for an empty
    table. Each count is a global aggregate with map-side partial counts.
    """
    def count_of(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(name).alias("table_name"), F.col("count").cast("long"))

    return count_of(state, "machine_state").unionByName(count_of(values, "machine_values"))


# --------------------------------------------------------------------------
# Execution intervals


def execution_intervals(state: DataFrame, property_name: str = EXECUTION,
                        scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Each execution-state row lasts until the same machine's next row.

    One row per distinct offset of ``property = 'execution'``; ``next_timestamp``
    is the timestamp of the next row of the machine in (timestamp, offset) order,
    null for the last. Rows with a null timestamp keep null on both ends and are
    never another row's next. Repeated states are not merged.
    """
    return state_intervals(execution_rows(state, property_name), scan_width_ms)


def execution_rows(state: DataFrame, property_name: str = EXECUTION) -> DataFrame:
    """The rows that begin execution intervals, one per offset."""
    return one_per_offset(execution_copies(state, property_name))


def execution_copies(state: DataFrame, property_name: str = EXECUTION) -> DataFrame:
    """:func:`execution_rows` with every copy of a delivery."""
    return state.filter(F.col("property") == F.lit(property_name)).select("machine_id", "value", "timestamp", "offset")


def state_intervals(rows: DataFrame, scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """:func:`execution_intervals` of rows from :func:`execution_rows`; further columns are kept."""
    more = [c for c in rows.columns if c not in ("machine_id", "value", "timestamp", "offset")]
    timed = rows.filter(F.col("timestamp").isNotNull())
    nexted = scan.next_row(timed, ["machine_id"], ["timestamp", "offset"], ["timestamp"],
                           scan_width_ms, out="_next")
    with_next = nexted.select(
        "machine_id", "value",
        millis_to_instant("timestamp").alias("timestamp"),
        millis_to_instant(F.col("_next")["timestamp"]).alias("next_timestamp"),
        "offset", *more)
    untimed = rows.filter(F.col("timestamp").isNull()).select(
        "machine_id", "value",
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("timestamp").alias("next_timestamp"),
        "offset", *more)
    return with_next.unionByName(untimed)


def recency_rank() -> Column:
    """Dense rank of interval starts per machine, newest first, null first."""
    return F.dense_rank().over(
        W.partitionBy("machine_id").orderBy(F.col("timestamp").desc_nulls_first()))


def recent_activity(intervals: DataFrame, k: int = 9) -> DataFrame:
    """Each machine's ``k`` most recent distinct ACTIVE start times, ties kept.

    The filter on ``r <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so even the busiest machine sends only ``k`` ranks per task.
    """
    active = intervals.filter(F.col("value") == F.lit(ACTIVE))
    ranked = active.withColumn("r", recency_rank())
    return ranked.filter(F.col("r") <= F.lit(k)).withColumn("r", F.col("r").cast("int"))


# --------------------------------------------------------------------------
# Readings tagged with the interval that contains them


def usable_readings(values: DataFrame) -> DataFrame:
    """Readings that carry a value: not null and not exactly ``UNAVAILABLE``, one
    per offset, with the reading time cut to the whole second (``_t_ms``)."""
    return (one_per_offset(values.filter(is_usable_reading("value"))
                           .select("machine_id", "property", "value", "timestamp", "offset"))
            .withColumn("_t_ms", truncated_second_millis("timestamp")))


def tag_readings(readings: DataFrame, intervals: DataFrame, as_of: dt.datetime | str,
                 extra: list[str] | None = None,
                 scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Attach to each reading the interval of its machine that contains it.

    ``readings`` come from :func:`usable_readings`; ``intervals`` have machine_id,
    timestamp, next_timestamp, offset and any ``extra`` columns, and must not
    overlap within a machine (execution intervals never do). An open end becomes
    ``as_of``. The match is ``start <= time < end``.

    This is an as-of join: intervals and readings are put in one frame and each
    reading takes the latest interval start at or before it through a bucketed
    scan, then checks the end. No interval is expanded and no pair of rows is
    compared, so a machine with millions of intervals costs the same per row as a
    small one. Readings with a null time are dropped; readings in no interval
    keep null ``interval_*`` columns.
    """
    extra = extra or []
    as_of_ms = _ms(as_of)
    marks = (intervals.filter(F.col("timestamp").isNotNull())
             .select(
                 "machine_id",
                 (F.unix_micros("timestamp") / 1000).cast("long").alias("_start_ms"),
                 F.coalesce((F.unix_micros("next_timestamp") / 1000).cast("long"),
                            F.lit(as_of_ms)).alias("_end_ms"),
                 F.col("offset").alias("interval_offset"),
                 F.col("timestamp").alias("interval_start"),
                 *extra))
    marker = F.struct("_start_ms", "_end_ms", "interval_offset", "interval_start", *extra)
    mark_rows = marks.select(
        "machine_id",
        F.col("_start_ms").alias("_ord_t"), F.lit(0).alias("_ord_kind"),
        F.col("_end_ms").alias("_ord_tie"), F.col("interval_offset").alias("_ord_id"),
        marker.alias("_mark"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("property", "string"), ("value", "string"), ("_t_ms", "long"), ("offset", "long"))])
    probe_rows = readings.filter(F.col("_t_ms").isNotNull()).select(
        "machine_id",
        F.col("_t_ms").alias("_ord_t"), F.lit(1).alias("_ord_kind"),
        F.col("offset").alias("_ord_tie"), F.col("offset").alias("_ord_id"),
        F.lit(None).cast(marker_type(marks, extra)).alias("_mark"),
        "property", "value", "_t_ms", "offset")
    both = mark_rows.unionByName(probe_rows)
    tagged = scan.last_marker(both, ["machine_id"], ["_ord_t", "_ord_kind", "_ord_tie", "_ord_id"],
                              "_mark", scan_width_ms, out="_in")
    probes = tagged.filter(F.col("_ord_kind") == F.lit(1))
    inside = (F.col("_in").isNotNull() & (F.col("_in")["_start_ms"] <= F.col("_t_ms"))
              & (F.col("_t_ms") < F.col("_in")["_end_ms"]))
    cols = [
        "machine_id", "property", "value",
        millis_to_instant("_t_ms").alias("timestamp"),
        "offset",
        F.when(inside, F.col("_in")["interval_offset"]).alias("interval_offset"),
        F.when(inside, F.col("_in")["interval_start"]).alias("interval_start"),
    ] + [F.when(inside, F.col("_in")[c]).alias(c) for c in extra]
    return probes.select(*cols)


def marker_type(marks: DataFrame, extra: list[str]) -> str:
    """DDL type of the interval struct carried through the as-of scan."""
    fields = ["_start_ms", "_end_ms", "interval_offset", "interval_start", *extra]
    types = dict((f.name, f.dataType.simpleString()) for f in marks.schema.fields)
    return "struct<" + ",".join(f"{f}:{types[f]}" for f in fields) + ">"


def active_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.filter(F.col("value") == F.lit(ACTIVE))


def recent_data(values: DataFrame, intervals: DataFrame, as_of: dt.datetime | str,
                k: int = 20) -> DataFrame:
    """Readings taken during each machine's ``k`` most recent ACTIVE intervals.

    Intervals are ranked as in :func:`recent_activity`; an open end becomes
    ``as_of``; readings are matched on whole seconds with ``start <= t < end``.
    """
    return readings_during(values, recent_activity(intervals, k), as_of)


def readings_during(values: DataFrame, top: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Readings taken during the ranked intervals ``top`` of their machine.

    Readings from before the oldest of a machine's intervals are dropped first, by one
    small row per machine, so the shuffles that follow carry recent readings only.
    """
    oldest = top.groupBy("machine_id").agg(F.min(F.unix_micros("timestamp")).alias("_oldest"))
    recent = (values.join(oldest, "machine_id")
              .filter(truncated_second_millis("timestamp") * F.lit(1000) >= F.col("_oldest")).drop("_oldest"))
    tagged = tag_readings(usable_readings(recent), top, as_of, extra=["r"])
    return (tagged.filter(F.col("interval_offset").isNotNull())
            .select("machine_id", "property", "value", "timestamp", "offset", "r"))


def active_readings_all(values: DataFrame, intervals: DataFrame,
                        as_of: dt.datetime | str) -> DataFrame:
    """Every usable reading inside an ACTIVE interval of its machine, whole history."""
    tagged = tag_readings(usable_readings(values), active_intervals(intervals), as_of)
    return tagged.filter(F.col("interval_offset").isNotNull())


def readings_outside_active(values: DataFrame, intervals: DataFrame,
                            as_of: dt.datetime | str) -> DataFrame:
    """Usable readings with a time that lie in no ACTIVE interval of their machine,
    including machines that report no state at all."""
    tagged = tag_readings(usable_readings(values), active_intervals(intervals), as_of)
    return (tagged.filter(F.col("interval_offset").isNull())
            .select("machine_id", "property", "value", "timestamp", "offset"))


def interval_reading_stats(tagged: DataFrame) -> DataFrame:
    """Reading counts and numeric summaries per ACTIVE interval and property."""
    num = F.col("_num")
    return (tagged.withColumn("_num", decimal_value("value"))
            .groupBy("interval_offset", "property", "machine_id")  # an interval has one machine
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(num).alias("numeric_readings"),
                 F.min(num).alias("min_value"),
                 F.max(num).alias("max_value"),
                 F.avg(num).alias("avg_value")))


def interval_value_stats(counts: DataFrame) -> DataFrame:
    """:func:`interval_reading_stats` from the number ``n`` of readings of each value."""
    num, n = F.col("_num"), F.col("n")
    numeric = F.sum(F.when(num.isNotNull(), n).otherwise(0))
    return (counts.withColumn("_num", decimal_value("value"))
            .groupBy("interval_offset", "property", "machine_id")
            .agg(F.sum(n).alias("readings"), numeric.alias("numeric_readings"),
                 F.min(num).alias("min_value"), F.max(num).alias("max_value"),
                 F.try_divide(F.sum(num * n), numeric).alias("avg_value")))


# --------------------------------------------------------------------------
# Part counters


def part_count_rows(state: DataFrame) -> DataFrame:
    """Usable part-counter rows, one per offset."""
    return one_per_offset(
        state.filter((F.col("property") == F.lit(PART_COUNT)) & is_usable_reading("value"))
             .select("machine_id", "value", "timestamp", "offset"))


def first_sightings(state: DataFrame) -> DataFrame:
    """The first report of each part-count value per machine, ties kept.

    The earliest time per (machine, value) is a partial aggregate; rows are then
    kept by an equi-join on (machine, value, timestamp), which spreads a value
    seen millions of times over its distinct times instead of one task.
    """
    rows = part_count_rows(state)
    firsts = rows.groupBy("machine_id", "value").agg(F.min("timestamp").alias("timestamp"))
    timed = rows.join(firsts.filter(F.col("timestamp").isNotNull()),
                      ["machine_id", "value", "timestamp"], "left_semi")
    never_timed = rows.filter(F.col("timestamp").isNull()).join(
        firsts.filter(F.col("timestamp").isNull()).select("machine_id", "value"),
        ["machine_id", "value"], "left_semi")
    return timed.unionByName(never_timed).select("machine_id", "value", "timestamp", "offset")


def part_cycles(sightings: DataFrame, scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Each first sighting with the previous first sighting of its machine.

    Order per machine: second-truncated time, raw milliseconds, offset, nulls
    last. ``cycle_seconds`` is the gap in whole seconds.
    """
    return _ordered_cycles(sightings, scan_width_ms).drop("_o_ms")


def _ordered_cycles(sightings: DataFrame, scan_width_ms: int) -> DataFrame:
    base = sightings.select(
        "machine_id", F.col("value").alias("part_count"), "timestamp", "offset",
        truncated_second_millis("timestamp").alias("_t_ms"))
    ordered = (base.withColumn("_o_t", scan.nulls_last("_t_ms"))
                   .withColumn("_o_ms", scan.nulls_last("timestamp")))
    prev = scan.previous_row(ordered, ["machine_id"], ["_o_t", "_o_ms", "offset"], ["_t_ms"],
                             scan_width_ms, out="_prev")
    prev_ms = F.col("_prev")["_t_ms"]
    return prev.select(
        "machine_id", "part_count",
        millis_to_instant("_t_ms").alias("part_count_timestamp"),
        millis_to_instant(prev_ms).alias("part_count_prev_timestamp"),
        ((F.col("_t_ms") - prev_ms) / 1000).cast("long").alias("cycle_seconds"),
        "offset", "_o_ms")


def _cycle_of_active_start(cycles: DataFrame, intervals: DataFrame,
                           scan_width_ms: int) -> DataFrame:
    """For each ACTIVE interval start, the part cycle (prev, t) strictly around it.

    Cycles of a machine are consecutive and disjoint, so a start lies in at most
    one: the first cycle end after it, provided that cycle began before it. A
    forward as-of scan finds that cycle without pairing rows.
    """
    cyc = cycles.filter(F.col("part_count_timestamp").isNotNull()).select(
        "machine_id",
        (F.unix_micros("part_count_timestamp") / 1000).cast("long").alias("_ord_t"),
        F.lit(0).alias("_ord_kind"),
        F.col("_o_ms").alias("_ord_tie"), F.col("offset").alias("_ord_tie2"),
        F.struct(
            F.col("offset").alias("cycle_offset"), "part_count", "part_count_timestamp",
            "part_count_prev_timestamp").alias("_mark"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("timestamp").alias("next_timestamp"))
    starts = (active_intervals(intervals).filter(F.col("timestamp").isNotNull())
              .select(
                  "machine_id",
                  (F.unix_micros("timestamp") / 1000).cast("long").alias("_ord_t"),
                  F.lit(1).alias("_ord_kind"),
                  F.lit(0).cast("long").alias("_ord_tie"), F.col("offset").alias("_ord_tie2"),
                  F.lit(None).cast(
                      "struct<cycle_offset:bigint,part_count:string,"
                      "part_count_timestamp:timestamp,part_count_prev_timestamp:timestamp>"
                  ).alias("_mark"),
                  "timestamp", "next_timestamp"))
    both = cyc.unionByName(starts)
    found = scan.first_marker(both, ["machine_id"], ["_ord_t", "_ord_kind", "_ord_tie", "_ord_tie2"],
                              "_mark", scan_width_ms, out="_cycle")
    m = F.col("_cycle")
    inside = (m.isNotNull() & m["part_count_prev_timestamp"].isNotNull()
              & (m["part_count_prev_timestamp"] < F.col("timestamp")))
    return (found.filter((F.col("_ord_kind") == F.lit(1)) & inside)
            .select("machine_id", m["cycle_offset"].alias("cycle_offset"),
                    m["part_count"].alias("part_count"),
                    m["part_count_timestamp"].alias("part_count_timestamp"),
                    m["part_count_prev_timestamp"].alias("part_count_prev_timestamp"),
                    "timestamp", "next_timestamp"))


def cycles_for_matching(state: DataFrame, scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Part cycles with their ordering key, the input of :func:`part_activity` and
    :func:`cycle_activity_counts`; stage it when both are computed."""
    return _ordered_cycles(first_sightings(state), scan_width_ms)


def part_activity(state: DataFrame, intervals: DataFrame,
                  scan_width_ms: int = TELEMETRY_SCAN_MS,
                  cycles: DataFrame | None = None) -> DataFrame:
    """ACTIVE intervals that began inside each part cycle, newest cycle first.

    A cycle runs between the first sightings of successive counter values; an
    interval matches when its start is strictly inside. Counter resets are not
    handled: a repeated value is not a new sighting. ``cycles`` may pass in a
    stored result of :func:`cycles_for_matching`.
    """
    if cycles is None:
        cycles = cycles_for_matching(state, scan_width_ms)
    matched = _cycle_of_active_start(cycles, intervals, scan_width_ms)
    return (matched.select("part_count", "machine_id", "part_count_timestamp",
                           "part_count_prev_timestamp", "timestamp", "next_timestamp")
            .orderBy(F.col("part_count_timestamp").desc_nulls_first()))


def cycle_activity_counts(state: DataFrame, intervals: DataFrame,
                          scan_width_ms: int = TELEMETRY_SCAN_MS,
                          cycles: DataFrame | None = None) -> DataFrame:
    """For every complete part cycle, the number of ACTIVE intervals begun in it.
    ``cycles`` may pass in a stored result of :func:`cycles_for_matching`."""
    if cycles is None:
        cycles = cycles_for_matching(state, scan_width_ms)
    matched = _cycle_of_active_start(cycles, intervals, scan_width_ms)
    counts = matched.groupBy("cycle_offset").agg(F.count(F.lit(1)).alias("active_starts"))
    complete = cycles.filter(F.col("part_count_timestamp").isNotNull()
                             & F.col("part_count_prev_timestamp").isNotNull())
    return (complete.drop("_o_ms")
            .join(counts, complete["offset"] == counts["cycle_offset"], "left")
            .select("offset", "machine_id", "part_count", "part_count_timestamp",
                    "part_count_prev_timestamp",
                    F.coalesce("active_starts", F.lit(0)).cast("long").alias("active_starts")))


def parts_per_day(sightings: DataFrame) -> DataFrame:
    """New counter values first seen per machine and UTC day."""
    timed = sightings.filter(F.col("timestamp").isNotNull())
    return (timed.groupBy("machine_id", utc_date_of_millis("timestamp").alias("day"))
            .agg(F.countDistinct("value").alias("parts"),
                 millis_to_instant(F.min("timestamp")).alias("first_value_at"),
                 millis_to_instant(F.max("timestamp")).alias("last_value_at")))


def counter_resets(state: DataFrame, scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Counter readings lower than the machine's reading just before them."""
    rows = one_per_offset(state.filter(F.col("property") == F.lit(PART_COUNT))
                          .select("machine_id", "value", "timestamp", "offset"))
    nums = (rows.filter(F.col("timestamp").isNotNull())
                .withColumn("_n", counter_value("value"))
                .filter(F.col("_n").isNotNull()))
    prev = scan.previous_row(nums, ["machine_id"], ["timestamp", "offset"], ["_n"],
                             scan_width_ms, out="_prev")
    return (prev.filter(F.col("_n") < F.col("_prev")["_n"])
            .select("machine_id", "offset", millis_to_instant("timestamp").alias("timestamp"),
                    F.col("_n").alias("value"), F.col("_prev")["_n"].alias("prev_value")))


# --------------------------------------------------------------------------
# Latest values


def latest_values(df: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per machine and property, the row with the greatest timestamp at or before
    ``as_of`` (ties to the greatest offset); arrival order does not matter.

    A max over a (timestamp, offset, value) struct is a partial aggregate, so a
    busy machine is reduced map-side before the shuffle.
    """
    # Copies cannot change a maximum, so no de-duplication is needed.
    rows = df.filter(F.col("timestamp").isNotNull() & (F.col("timestamp") <= F.lit(_ms(as_of))))
    best = rows.groupBy("machine_id", "property").agg(
        F.max(F.struct("timestamp", "offset", "value")).alias("_best"))
    return best.select("machine_id", "property", F.col("_best")["value"].alias("value"),
                       millis_to_instant(F.col("_best")["timestamp"]).alias("timestamp"),
                       F.col("_best")["offset"].alias("offset"))


def latest_machine_state(state: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each machine's last reported value of every state property as of ``as_of``."""
    return latest_values(state, as_of)


def latest_readings(values: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Each machine's last usable reading of every sensor property as of ``as_of``."""
    return latest_values(values.filter(is_usable_reading("value")), as_of)


# --------------------------------------------------------------------------
# Delivery audits


def late_rows(df: DataFrame, table_name: str,
              scan_width: int = OFFSET_SCAN_WIDTH) -> DataFrame:
    """Rows that arrived after a later-timed row of the same machine.

    A running maximum of the timestamp in offset (arrival) order, excluding the
    row itself, is the latest time seen before it; the row is late by the gap.
    """
    rows = one_per_offset(df.filter(F.col("timestamp").isNotNull())
                          .select("machine_id", "timestamp", "offset"))
    seen = scan.running_max(rows, ["machine_id"], ["offset"], "timestamp", scan_width,
                            out="_seen", inclusive=False)
    return (seen.filter(F.col("_seen") > F.col("timestamp"))
            .select(F.lit(table_name).alias("table_name"), "machine_id", "offset", "timestamp",
                    (F.col("_seen") - F.col("timestamp")).alias("lateness_ms")))


def late_telemetry(state: DataFrame, values: DataFrame) -> DataFrame:
    return late_rows(state, "machine_state").unionByName(late_rows(values, "machine_values"))


def duplicate_offsets(df: DataFrame, table_name: str) -> DataFrame:
    """Offsets delivered more than once, with the number of copies."""
    return (df.groupBy("offset", "machine_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(table_name).alias("table_name"), "offset", "machine_id", "copies"))


def duplicate_telemetry(state: DataFrame, values: DataFrame) -> DataFrame:
    return (duplicate_offsets(state, "machine_state")
            .unionByName(duplicate_offsets(values, "machine_values")))


def sentinel_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per machine and property: delivered rows, sentinels, nulls and usable rows."""
    kind = F.when(F.col("value").isNull(), 2).when(F.col("value") == F.lit("UNAVAILABLE"), 1).otherwise(0)
    rows = one_per_offset(df.select("machine_id", "property", "offset", kind.alias("_kind")))
    unavailable, nulls = F.count_if(F.col("_kind") == 1), F.count_if(F.col("_kind") == 2)
    return (rows.groupBy("machine_id", "property")
            .agg(F.count(F.lit(1)).alias("readings"), unavailable.alias("unavailable"),
                 nulls.alias("null_values"))
            .select(F.lit(table_name).alias("table_name"), "machine_id", "property", "readings",
                    "unavailable", "null_values",
                    (F.col("readings") - F.col("unavailable") - F.col("null_values"))
                    .alias("usable")))


def sentinel_counts(state: DataFrame, values: DataFrame) -> DataFrame:
    return (sentinel_profile(state, "machine_state")
            .unionByName(sentinel_profile(values, "machine_values")))


def readings_per_hour(values: DataFrame) -> DataFrame:
    """Hourly roll-up per machine and property: deliveries, sentinels, numbers."""
    rows = one_per_offset(values.filter(F.col("timestamp").isNotNull()))
    hour_ms = F.floor(F.col("timestamp") / F.lit(3_600_000)).cast("long") * F.lit(3_600_000)
    num = F.col("_num")
    return (rows.withColumn("_num", decimal_value("value"))
            .groupBy("machine_id", "property", millis_to_instant(hour_ms).alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("value") == F.lit("UNAVAILABLE")).alias("unavailable"),
                 F.count(num).alias("numeric_readings"),
                 F.min(num).alias("min_value"), F.max(num).alias("max_value"),
                 F.avg(num).alias("avg_value")))


# --------------------------------------------------------------------------
# State time accounting


def _clip_to_window(intervals: DataFrame, start: dt.datetime | str, end: dt.datetime | str,
                    as_of: dt.datetime | str) -> DataFrame:
    """Intervals with a start, the open end closed at ``as_of``, clipped to the
    window, in epoch microseconds; empty ones dropped."""
    lo, hi, close = instant_micros(start), instant_micros(end), instant_micros(as_of)
    s = F.unix_micros("timestamp")
    e = F.coalesce(F.unix_micros("next_timestamp"), F.lit(close))
    return (intervals.filter(F.col("timestamp").isNotNull())
            .withColumn("_s", F.greatest(s, F.lit(lo)))
            .withColumn("_e", F.least(e, F.lit(hi)))
            .filter((e > s) & (F.col("_e") > F.col("_s"))))


def _split_on_grid(df: DataFrame, step_us: int) -> DataFrame:
    """One row per grid cell ``[_cell, _cell + step)`` that ``[_s, _e)`` overlaps,
    with the overlap in seconds as ``_seconds``."""
    first = F.floor(F.col("_s") / F.lit(step_us)).cast("long")
    last = F.floor((F.col("_e") - F.lit(1)) / F.lit(step_us)).cast("long")
    cells = (df.withColumn("_cell", F.explode(F.sequence(first, last)))
               .withColumn("_cell", F.col("_cell") * F.lit(step_us)))
    overlap = (F.least(F.col("_e"), F.col("_cell") + F.lit(step_us))
               - F.greatest(F.col("_s"), F.col("_cell")))
    return cells.withColumn("_seconds", overlap / F.lit(1_000_000.0))


def state_durations_daily(intervals: DataFrame, start: dt.datetime | str,
                          end: dt.datetime | str, as_of: dt.datetime | str) -> DataFrame:
    """Seconds each machine spent in each execution state per UTC day."""
    day_us = 86_400 * 1_000_000
    cells = _split_on_grid(_clip_to_window(intervals, start, end, as_of), day_us)
    return (cells.groupBy("machine_id", "value",
                          F.date_from_unix_date((F.col("_cell") / F.lit(day_us)).cast("int"))
                          .alias("day"))
            .agg(F.sum("_seconds").alias("seconds"))
            .filter(F.col("seconds") > 0))


def active_machines_per_bucket(intervals: DataFrame, start: dt.datetime | str,
                               end: dt.datetime | str, as_of: dt.datetime | str,
                               bucket_minutes: int = 30) -> DataFrame:
    """Machines with ACTIVE time and the total ACTIVE seconds per UTC bucket."""
    step = bucket_minutes * 60 * 1_000_000
    cells = _split_on_grid(_clip_to_window(active_intervals(intervals), start, end, as_of), step)
    return (cells.groupBy(F.timestamp_micros("_cell").alias("bucket_start"))
            .agg(F.countDistinct("machine_id").alias("machines"),
                 F.sum("_seconds").alias("active_seconds")))


def merged_state_runs(intervals: DataFrame, scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Runs of consecutive equal execution states per machine.

    A run starts where the value differs from the previous row's (nulls equal
    each other); a running count of starts numbers the runs, and each run is one
    group of a partial aggregate.
    """
    rows = (intervals.filter(F.col("timestamp").isNotNull())
            .withColumn("_ms", (F.unix_micros("timestamp") / 1000).cast("long")))
    prev = scan.previous_row(rows, ["machine_id"], ["_ms", "offset"], ["value"],
                             scan_width_ms, out="_prev")
    flagged = prev.withColumn(
        "_starts", F.when(F.col("_prev").isNull()
                          | ~F.col("value").eqNullSafe(F.col("_prev")["value"]), 1).otherwise(0))
    numbered = scan.running_sum(flagged, ["machine_id"], ["_ms", "offset"], "_starts",
                                scan_width_ms, out="_run")
    first = F.min(F.struct("_ms", "offset", "timestamp"))
    last = F.max(F.struct("_ms", "offset", "next_timestamp"))
    return (numbered.groupBy("machine_id", "_run")
            .agg(F.first("value").alias("value"), first.alias("_first"), last.alias("_last"),
                 F.count(F.lit(1)).alias("intervals"))
            .select("machine_id", "value",
                    F.col("_first")["timestamp"].alias("run_start"),
                    F.col("_last")["next_timestamp"].alias("run_end"),
                    "intervals", F.col("_first")["offset"].alias("first_offset")))


def machine_utilization_daily(intervals: DataFrame, start: dt.datetime | str,
                              end: dt.datetime | str, as_of: dt.datetime | str) -> DataFrame:
    """Share of each machine's reported time per UTC day that it was ACTIVE.

    Built on :func:`state_durations_daily`: ``covered_seconds`` is the time the
    machine's state intervals cover in the day, ``active_seconds`` the part of it
    in state ``ACTIVE``, and ``utilization`` their ratio.
    """
    durations = state_durations_daily(intervals, start, end, as_of)
    active = F.sum(F.when(F.col("value") == F.lit(ACTIVE), F.col("seconds")).otherwise(0.0))
    return (durations.groupBy("machine_id", "day")
            .agg(active.alias("active_seconds"), F.sum("seconds").alias("covered_seconds"))
            .withColumn("utilization", F.col("active_seconds") / F.col("covered_seconds")))


def reading_gaps(values: DataFrame, min_gap_seconds: float = 900,
                 scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Sensor outages: gaps longer than ``min_gap_seconds`` between consecutive
    usable readings of one machine and property (device time order).

    Each usable reading with a time is paired with the previous one of its
    machine and property by a bucketed scan, after copies of a delivery are
    collapsed. ``gap_start`` and ``gap_end`` are the two readings' times and
    ``offset`` is the reading that ends the gap.
    """
    rows = one_per_offset(values.filter(is_usable_reading("value") & F.col("timestamp").isNotNull())
                          .select("machine_id", "property", "timestamp", "offset"))
    prev = scan.previous_row(rows, ["machine_id", "property"], ["timestamp", "offset"],
                             ["timestamp"], scan_width_ms, out="_prev")
    gap = F.col("timestamp") - F.col("_prev")["timestamp"]
    return (prev.filter(gap > F.lit(int(min_gap_seconds * 1000)))
            .select("machine_id", "property",
                    millis_to_instant(F.col("_prev")["timestamp"]).alias("gap_start"),
                    millis_to_instant("timestamp").alias("gap_end"),
                    (gap / F.lit(1000.0)).alias("gap_seconds"), "offset"))
