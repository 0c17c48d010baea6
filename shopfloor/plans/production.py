"""What each run of a program took and made, for costing and quoting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.temporal import instant_micros, millis_to_instant
from shopfloor.functions.text import is_usable_reading
from shopfloor.operators import scan
from shopfloor.plans.period import TELEMETRY_SCAN_MS
from shopfloor.plans.telemetry import ACTIVE, EXECUTION, PART_COUNT, one_per_offset

_RUN = "struct<offset:bigint,program:string,run_start:bigint,run_end:bigint>"


def program_runs(values: DataFrame, end_ms: int, scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """``machine_id`` and ``run`` (offset, program, start and end) for every sequence of a
    machine's program readings with the same value. The last one ends at ``end_ms``."""
    readings = one_per_offset(values.where((F.col("property") == "program") & is_usable_reading("value"))
                              .select("machine_id", "value", "timestamp", "offset"))
    key, order = ["machine_id"], ["timestamp", "offset"]
    before = scan.previous_row(readings, key, order, ["value"], scan_width_ms, out="_before")
    starts = before.where(~F.col("value").eqNullSafe(F.col("_before")["value"])).drop("_before")
    after = scan.next_row(starts, key, order, ["timestamp"], scan_width_ms, out="_after")
    return after.select("machine_id", F.struct(
        "offset", F.col("value").alias("program"), F.col("timestamp").alias("run_start"),
        F.coalesce(F.col("_after")["timestamp"], F.lit(end_ms)).alias("run_end")).cast(_RUN).alias("run"))


def parts_made(state: DataFrame, scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Each counter row with the ``parts`` made since the machine's previous one. A counter
    that went down was reset and has counted from zero; the first one tells nothing."""
    counters = one_per_offset(
        state.where((F.col("property") == PART_COUNT) & F.col("value").rlike("^[0-9]{1,9}$"))
        .select("machine_id", F.col("value").cast("long").alias("n"), "timestamp", "offset"))
    found = scan.previous_row(counters, ["machine_id"], ["timestamp", "offset"], ["n"], scan_width_ms, out="_before")
    before = F.col("_before")["n"]
    parts = F.when(before.isNull(), 0).when(F.col("n") < before, F.col("n")).otherwise(F.col("n") - before)
    return found.select("machine_id", "timestamp", "offset", parts.cast("long").alias("parts"))


def production_runs(state: DataFrame, values: DataFrame, start: dt.datetime | str, end: dt.datetime | str,
                    scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """One row per program run between ``start`` and ``end``: its bounds, the seconds the
    machine was ACTIVE in it, and the parts it made.

    Program runs, state changes and counters become one sequence of events per machine.
    Between two events neither the program nor the state changes, so each event adds the
    time until the next one, and its parts, to the run it is in. No run is joined with the
    rows inside it, and a busy machine is split over time.
    """
    lo, hi = instant_micros(start) // 1000, instant_micros(end) // 1000
    inside = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    state, values = state.where(inside), values.where(inside)

    def event(kind: int, at: Column, offset: Column, run=None, active=None, parts=None) -> list[Column]:
        return ["machine_id", at.alias("_t"), F.lit(kind).alias("_kind"), offset.alias("_offset"),
                F.lit(run).cast(_RUN).alias("_run"), F.lit(active).cast("boolean").alias("_active"),
                F.lit(parts).cast("long").alias("_parts")]

    time, offset = F.col("timestamp"), F.col("offset")
    changes = one_per_offset(state.where(F.col("property") == EXECUTION).select("machine_id", "value", "timestamp", "offset"))
    events = (program_runs(values, hi, scan_width_ms)
              .select(*event(0, F.col("run.run_start"), F.col("run.offset"), run=F.col("run")))
              .unionByName(changes.select(*event(1, time, offset, active=F.col("value").eqNullSafe(ACTIVE))))
              .unionByName(parts_made(state, scan_width_ms).select(*event(2, time, offset, parts=F.col("parts")))))
    key, order = ["machine_id"], ["_t", "_kind", "_offset"]
    events = scan.next_row(events, key, order, ["_t"], scan_width_ms, out="_until")
    events = scan.last_marker(events, key, order, "_active", scan_width_ms, out="_running")
    events = scan.last_marker(events, key, order, "_run", scan_width_ms, out="_in")
    lasted = F.coalesce(F.col("_until")["_t"], F.lit(hi)) - F.col("_t")
    return (events.where(F.col("_in").isNotNull())
            .select("machine_id", "_in.*", F.when(F.col("_running"), lasted).otherwise(0).alias("_ms"), "_parts")
            .groupBy("offset", "machine_id", "program", "run_start", "run_end")
            .agg(F.sum("_ms").alias("_ms"), F.coalesce(F.sum("_parts"), F.lit(0)).alias("parts"))
            .select("offset", "machine_id", "program", millis_to_instant("run_start").alias("run_start"),
                    millis_to_instant("run_end").alias("run_end"),
                    (F.col("_ms") / F.lit(1000.0)).alias("running_seconds"), "parts"))
