"""Machine histories that put states, alarms, tools and readings on one time line.

Inputs are the raw ``machine_state`` and ``machine_values`` frames and the relations
that ``plans.telemetry`` derives from them. All results are lazy and built-in only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shopfloor.functions.temporal import instant_micros, millis_to_instant, truncated_second_millis
from shopfloor.functions.text import is_usable_reading
from shopfloor.operators import scan
from shopfloor.plans.period import TELEMETRY_SCAN_MS
from shopfloor.plans.telemetry import ACTIVE, one_per_offset

STATE_PROPERTIES = ("execution", "part_count", "controller_mode", "emergency_stop")
READING_PROPERTIES = ("spindle_speed", "spindle_load", "path_feedrate", "temperature", "x_pos",
                      "y_pos", "z_pos", "program", "tool_number")


def _millis(instant: Column | str) -> Column:
    return (F.unix_micros(instant) / 1000).cast("long")


def alarm_recovery(state: DataFrame, runs: DataFrame,
                   scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """What each alarm cost: the state it was raised in, when the machine next resumed,
    and the running time lost until then.

    ``runs`` are the machine's merged state runs. They follow each other without gaps,
    so between an alarm and the next ACTIVE run only the run that the alarm falls into
    can be a running one: the loss counts from that run's end, or else from the alarm.
    Both runs are as-of lookups over one frame of runs and alarms.
    """
    alarms = one_per_offset(
        state.filter((F.col("property") == F.lit("alarm")) & is_usable_reading("value")
                     & F.col("timestamp").isNotNull())
        .select("machine_id", "value", "timestamp", "offset"))
    start, end = _millis("run_start"), _millis("run_end")
    lasting = F.col("run_end").isNull() | (end > start)
    marks = runs.select(
        "machine_id", start.alias("_t"), F.lit(0).alias("_kind"), F.col("first_offset").alias("offset"),
        F.when(lasting, F.struct(F.col("value").alias("value"), end.alias("end"))).alias("_run"),
        F.when(F.col("value") == F.lit(ACTIVE), start).alias("_resume"),
        F.lit(None).cast("string").alias("alarm"))
    probes = alarms.select(
        "machine_id", F.col("timestamp").alias("_t"), F.lit(1).alias("_kind"), "offset",
        F.lit(None).cast("struct<value:string,end:bigint>").alias("_run"),
        F.lit(None).cast("long").alias("_resume"), F.col("value").alias("alarm"))
    order = ["_t", "_kind", "offset"]
    within = scan.last_marker(marks.unionByName(probes), ["machine_id"], order, "_run",
                              scan_width_ms, out="_in")
    ahead = scan.first_marker(within, ["machine_id"], order, "_resume", scan_width_ms, out="_next")
    inside = F.col("_in").isNotNull() & (F.col("_in")["end"].isNull() | (F.col("_t") < F.col("_in")["end"]))
    running = inside & F.col("_in")["value"].eqNullSafe(F.lit(ACTIVE))
    lost_from = F.when(running, F.col("_in")["end"]).otherwise(F.col("_t"))
    return (ahead.filter(F.col("_kind") == F.lit(1))
            .select("offset", "machine_id", "alarm", millis_to_instant("_t").alias("raised_at"),
                    F.when(inside, F.col("_in")["value"]).alias("state"),
                    millis_to_instant("_next").alias("resumed_at"),
                    ((F.col("_next") - lost_from) / F.lit(1000.0)).alias("lost_seconds")))


def tool_cutting_time(values: DataFrame, intervals: DataFrame, start: dt.datetime | str,
                      end: dt.datetime | str, scan_width_ms: int = TELEMETRY_SCAN_MS) -> DataFrame:
    """Running time of every tool on every machine between ``start`` and ``end``.

    A tool is in use from its reading until the machine's next tool reading. Tool
    readings and state changes become one sequence of events per machine; between two
    events neither the tool nor the state changes, so each event adds the time until the
    next one to its tool if the machine is ACTIVE. ``mounts`` counts the readings whose
    predecessor names another tool.
    """
    lo, hi = instant_micros(start) // 1000, instant_micros(end) // 1000
    tools = one_per_offset(
        values.filter((F.col("property") == F.lit("tool_number")) & is_usable_reading("value")
                      & F.col("timestamp").isNotNull())
        .select("machine_id", "value", "timestamp", "offset"))
    mounted = tools.select(
        "machine_id", truncated_second_millis("timestamp").alias("_t"), F.col("timestamp").alias("_raw"),
        "offset", F.lit(0).alias("_kind"), F.col("value").alias("_tool"),
        F.lit(None).cast("boolean").alias("_active"))
    changes = intervals.filter(F.col("timestamp").isNotNull()).select(
        "machine_id", _millis("timestamp").alias("_t"), _millis("timestamp").alias("_raw"), "offset",
        F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_tool"),
        F.col("value").eqNullSafe(F.lit(ACTIVE)).alias("_active"))
    key, order = ["machine_id"], ["_t", "_raw", "offset", "_kind"]
    events = scan.next_row(mounted.unionByName(changes), key, order, ["_t"], scan_width_ms, out="_until")
    events = scan.last_marker(events, key, order, "_active", scan_width_ms, out="_running")
    events = scan.last_marker(events, key, order, "_tool", scan_width_ms, out="_before", inclusive=False)
    until = F.least(F.coalesce(F.col("_until")["_t"], F.lit(hi)), F.lit(hi))
    used = F.greatest(until - F.greatest("_t", F.lit(lo)), F.lit(0))
    is_mount = F.col("_tool").isNotNull() & ~F.col("_tool").eqNullSafe(F.col("_before"))
    return (events.withColumn("tool", F.coalesce("_tool", "_before"))
            .filter(F.col("tool").isNotNull())
            .groupBy("machine_id", "tool")
            .agg((F.sum(F.when(F.col("_running"), used).otherwise(F.lit(0))) / F.lit(1000.0))
                 .alias("active_seconds"),
                 F.count_if(is_mount).alias("mounts")))


def machine_timeline(state: DataFrame, values: DataFrame, start: dt.datetime | str,
                     end: dt.datetime | str, step_minutes: int = 15) -> DataFrame:
    """Every ``step_minutes``, each machine's states and latest readings side by side.

    One row per machine and grid time after ``start`` up to ``end``, from the machine's
    first timed row on. Rows are first reduced to the last one of each property and grid
    cell, with partial aggregation; what a window then carries forward is at most one row
    per machine and cell, a number that the period bounds and the data don't.
    """
    lo, hi, step = instant_micros(start) // 1000, instant_micros(end) // 1000, step_minutes * 60_000
    cells = (hi - lo) // step
    cell = F.greatest(F.ceil((F.col("timestamp") - F.lit(lo)) / F.lit(step)), F.lit(1)).cast("long")

    def last_in_cell(df: DataFrame, names: tuple[str, ...], usable: Column) -> DataFrame:
        latest = F.max(F.when(usable, F.struct("timestamp", "offset", "value")))
        return (df.filter(F.col("timestamp") <= F.lit(lo + cells * step))
                .groupBy("machine_id", F.when(F.col("property").isin(*names), F.col("property")).alias("property"),
                         cell.alias("cell"))
                .agg(latest.alias("latest")))

    found = (last_in_cell(state, STATE_PROPERTIES, F.lit(True))
             .unionByName(last_in_cell(values, READING_PROPERTIES, is_usable_reading("value"))))
    names = [*STATE_PROPERTIES, *READING_PROPERTIES]
    wide = found.groupBy("machine_id", "cell").agg(
        *[F.max(F.when(F.col("property") == F.lit(n), F.col("latest"))).alias(n) for n in names])
    machine = W.partitionBy("machine_id").orderBy("cell")
    so_far = machine.rowsBetween(W.unboundedPreceding, 0)
    carried = wide.select(
        "machine_id", "cell", F.lead("cell", 1, cells + 1).over(machine).alias("_next"),
        *[F.last(n, ignorenulls=True).over(so_far)["value"].alias(n) for n in names])
    return (carried.withColumn("cell", F.explode(F.sequence("cell", F.col("_next") - 1)))
            .select("machine_id", millis_to_instant(F.lit(lo) + F.col("cell") * F.lit(step)).alias("at"), *names))
