"""Summaries with stated error bounds, built from mergeable partial aggregates
so that a hot machine or day is reduced map-side. Where an exact answer costs
no more than a sketch of the required precision, the answer is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shopfloor.functions.temporal import local_date
from shopfloor.functions.text import decimal_value
from shopfloor.plans.telemetry import one_per_offset

_ZERO_BUCKET = -(1 << 30)


def log_bucket_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, int],
                         relative_error: float = 0.005) -> DataFrame:
    """Per group, estimates of the q-quantiles of a non-negative ``value`` within
    ``relative_error`` of the exact quantile (exactly 0 when it is 0).

    The q-quantile is the smallest v with at least q * n values <= v. Values go
    into logarithmic buckets ``(g^(i-1), g^i]`` with ``g = (1+a)/(1-a)``, and each
    bucket is counted with a partial aggregate (the idea of the DDSketch). A
    window over each group's buckets (at most a few thousand, whatever the row
    count) finds the bucket where the running count reaches q * n; its midpoint
    ``2 g^i / (g + 1)`` is within ``a`` of every value inside it. ``quantiles``
    maps output column names to q in whole percent.
    """
    gamma = (1 + relative_error) / (1 - relative_error)
    v = F.col(value).cast("double")
    bucket = (F.when(v <= 0, F.lit(_ZERO_BUCKET))
              .otherwise(F.ceil(F.log(v) / F.lit(math.log(gamma))).cast("int")))
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*keys, bucket.alias("_bucket"))
              .agg(F.count(F.lit(1)).alias("_n")))
    running = (counts
               .withColumn("_cum", F.sum("_n").over(
                   W.partitionBy(*keys).orderBy("_bucket").rowsBetween(W.unboundedPreceding, 0)))
               .withColumn("_total", F.sum("_n").over(W.partitionBy(*keys))))
    estimate = F.when(F.col("_bucket") == F.lit(_ZERO_BUCKET), F.lit(0.0)).otherwise(
        F.lit(2.0 / (gamma + 1)) * F.pow(F.lit(gamma), F.col("_bucket").cast("double")))
    aggs = [F.first("_total").alias("_total")]
    for name, pct in quantiles.items():
        reached = F.col("_cum") * 100 >= F.col("_total") * pct
        aggs.append(F.min(F.when(reached, F.struct(F.col("_bucket"), estimate.alias("v"))))["v"]
                    .alias(name))
    return running.groupBy(*keys).agg(*aggs)


def approx_cycle_time_quantiles(cycles: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Median and 90th percentile of part-cycle length per machine, within 1%."""
    timed = cycles.filter(F.col("cycle_seconds").isNotNull())
    q = log_bucket_quantiles(timed, ["machine_id"], "cycle_seconds",
                             {"p50_seconds": 50, "p90_seconds": 90}, relative_error)
    return q.select("machine_id", F.col("_total").cast("long").alias("cycles"),
                    "p50_seconds", "p90_seconds")


def approx_reading_quantiles(values: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median, 95th and 99th percentile of each numeric sensor property per machine.

    ``percentile_approx`` keeps a mergeable rank summary per group; its answers
    are values of the group whose rank is within n / ``accuracy`` of the exact
    rank (n / 1000 by default, ten times inside a 1% bound).
    """
    nums = (one_per_offset(values.select("machine_id", "property", "value", "offset"))
            .withColumn("_x", decimal_value("value"))
            .filter(F.col("_x").isNotNull()))
    pct = F.percentile_approx("_x", [0.5, 0.95, 0.99], accuracy)
    return (nums.groupBy("machine_id", "property")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("machine_id", "property", "n", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")))


def approx_distinct_employees_daily(punches: DataFrame,
                                    zone: str = "America/New_York") -> DataFrame:
    """Distinct employees who clocked in per local calendar day, and the punches.

    The count is exact, by a two-level aggregate: (day, employee) pairs are
    de-duplicated map-side, then counted per day. The pairs are bounded by the
    workforce times the days, so this shuffle is small, and unlike a sketch the
    answer is exact at every size; a HyperLogLog sketch precise enough for a 2%
    bound carries tens of thousands of registers per day and task, which costs
    more than the pairs do.
    """
    named = (punches.filter(F.col("employee_id").isNotNull())
             .select("employee_id", local_date("date_start", zone).alias("day")))
    pairs = named.groupBy("day", "employee_id").agg(F.count(F.lit(1)).alias("_punches"))
    return (pairs.groupBy("day")
            .agg(F.sum("_punches").alias("punches"), F.count(F.lit(1)).alias("employees")))


def approx_heavy_machines(values: DataFrame, share: float = 0.01) -> DataFrame:
    """Machines producing at least ``share`` of all readings, with their counts.

    Counts per machine are partial aggregates (one small record per machine and
    task), which answers exactly at the cost of a sketch. The total is a scalar
    subquery over the per-machine counts, evaluated once and used as a constant.
    """
    per_machine = (one_per_offset(values.select("machine_id", "offset"))
                   .groupBy("machine_id").agg(F.count(F.lit(1)).alias("readings")))
    total = per_machine.select(F.sum("readings")).scalar()
    return (per_machine.filter(F.col("readings") >= total * F.lit(share))
            .select("machine_id", "readings"))
