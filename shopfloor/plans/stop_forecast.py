"""The chance that a running machine stops within the next hour.

A logistic regression over hours at which machines were running. It knows of each hour
what was known then: how often the machine has stopped in such hours, how long it has
been running, how restless its last day was, and how its readings of the last hour differ
from what is usual for it. Rows timed after an hour change nothing in that hour's
forecast, and the model learns from rows timed before the first forecast only.

Telemetry is reduced to one row per machine and hour before anything is joined, so a
machine that sends very much costs no more than others from there on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.temporal import instant_micros, millis_to_instant
from shopfloor.functions.text import decimal_value, is_usable_reading
from shopfloor.plans.telemetry import ACTIVE
from shopfloor.sources.sinks import stage_table

HOUR_MS = 3_600_000
WEEK_HOURS = 168
#: Readings whose greatest value of the last hour counts.
SIGNALS = ("spindle_load", "spindle_speed", "path_feedrate", "temperature")
#: Hours of all machines that a machine's own share of stops is mixed with.
PRIOR_HOURS = 5.0
FEATURES = ["own", "running", "restless", *SIGNALS]


def _hour_of(millis: Column) -> Column:
    """The first full hour at or after a time, in hours since 1970."""
    return F.ceil(millis / HOUR_MS)


def running_hours(runs: DataFrame, start: int, end: int) -> DataFrame:
    """Each full ``hour`` from ``start`` up to ``end`` at which a machine was in an ACTIVE
    run, whether it ``stopped`` within the hour after, and ``age``, the run's hours so far."""
    begun, ended = F.unix_millis("run_start"), F.unix_millis("run_end")
    first = F.greatest(_hour_of(begun), F.lit(start))
    last = F.least(F.coalesce(_hour_of(ended), F.lit(end)), F.lit(end)) - 1
    hours = (runs.where(F.col("value") == ACTIVE)
             .select("machine_id", begun.alias("begun"), ended.alias("ended"),
                     F.explode(F.when(first <= last, F.sequence(first, last))).alias("hour")))
    return hours.select(
        "machine_id", "hour", F.coalesce(F.col("ended") <= (F.col("hour") + 1) * HOUR_MS, F.lit(False)).alias("stopped"),
        (F.col("hour") - F.col("begun") / HOUR_MS).alias("age"))


def _restlessness(runs: DataFrame, start: int, end: int) -> DataFrame:
    """``runs`` begun in the 24 hours up to each ``hour``, where there were any."""
    begun = _hour_of(F.unix_millis("run_start"))
    hourly = (runs.where(begun.between(start - 23, end)).groupBy("machine_id", begun.alias("begun"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (hourly.select("machine_id", "n", F.explode(F.sequence("begun", F.col("begun") + 23)).alias("hour"))
            .groupBy("machine_id", "hour").agg(F.sum("n").alias("runs")))


def _signals(values: DataFrame, start: int, cut: int, end: int) -> DataFrame:
    """Readings of the hour up to each ``hour``, in standard deviations from what the
    machine had before ``cut``. Greatest values, since copies can't change those."""
    hour = _hour_of(F.col("timestamp"))
    hourly = stage_table(
        values.where(F.col("property").isin(*SIGNALS) & is_usable_reading("value") & hour.between(start, end))
        .groupBy("machine_id", hour.alias("hour"))
        .agg(*[F.max(F.when(F.col("property") == p, decimal_value("value"))).alias(p) for p in SIGNALS]), "hourly-readings")
    usual = (hourly.where(F.col("hour") < cut).groupBy("machine_id")
             .agg(*[f(p).alias(f"{name}_{p}") for p in SIGNALS for name, f in (("mean", F.mean), ("spread", F.stddev_pop))]))

    def score(p: str) -> Column:
        far = (F.col(p) - F.col(f"mean_{p}")) / F.when(F.col(f"spread_{p}") > 0, F.col(f"spread_{p}"))
        return F.greatest(F.lit(-4.0), F.least(F.lit(4.0), far)).alias(p)

    return hourly.join(usual, "machine_id").select("machine_id", "hour", *[score(p) for p in SIGNALS])


def stop_forecast(runs: DataFrame, values: DataFrame, history_start: dt.datetime | str,
                  cut: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """``probability`` that a machine stops within an hour after each full ``hour`` from
    ``cut`` up to ``end`` at which it is running, and whether it ``stopped``.

    ``runs`` come from ``telemetry.merged_state_runs``; the model learns from the hours
    since ``history_start``. Without any history every machine gets the same even odds.
    """
    start, cut, end = (instant_micros(x) // (1000 * HOUR_MS) for x in (history_start, cut, end))
    hours = stage_table(running_hours(runs, start, end), "running-hours")
    # whether a machine stopped after the last hour is known at the cut only
    past = hours.where(F.col("hour") < cut - 1)
    week = F.floor((F.col("hour") - cut) / WEEK_HOURS).alias("week")
    weekly = past.groupBy("machine_id", week).agg(F.count(F.lit(1)).alias("n"), F.count_if("stopped").alias("k"))
    total = weekly.groupBy("machine_id").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    everywhere = weekly.agg(F.sum("n"), F.sum("k")).first()
    usual = ((everywhere[1] or 0) + 1) / ((everywhere[0] or 0) + 2)
    # an hour to learn from must not know its own outcome, so its week is left out of the share
    n, k = (F.coalesce(f"all_{c}", F.lit(0)) - F.coalesce(c, F.lit(0)) for c in ("n", "k"))
    share = (k + PRIOR_HOURS * usual) / (n + PRIOR_HOURS)

    known = (hours.withColumn("week", week)
             .join(weekly, ["machine_id", "week"], "left").join(total, "machine_id", "left")
             .join(_restlessness(runs, start, end), ["machine_id", "hour"], "left")
             .join(_signals(values, start, cut, end), ["machine_id", "hour"], "left")
             .select("machine_id", "hour", "stopped", F.ln(share / (1 - share)).alias("own"),
                     F.log1p(F.least("age", F.lit(float(WEEK_HOURS)))).alias("running"),
                     F.log1p(F.coalesce("runs", F.lit(0))).alias("restless"),
                     *[F.coalesce(p, F.lit(0.0)).alias(p) for p in SIGNALS]))
    rows = stage_table(known, "stop-features")
    lesson = rows.where(F.col("hour") < cut - 1).select(F.col("stopped").cast("double").alias("label"), *FEATURES)
    # an imagined hour of each outcome keeps the model defined where only one was seen
    imagined = rows.sparkSession.createDataFrame([(float(x), *[0.0] * len(FEATURES)) for x in (0, 1)], lesson.schema)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(assembler.transform(lesson.unionByName(imagined)))
    return model.transform(assembler.transform(rows.where(F.col("hour") >= cut))).select(
        "machine_id", millis_to_instant(F.col("hour") * HOUR_MS).alias("hour"), "stopped",
        vector_to_array("probability")[1].alias("probability"))
