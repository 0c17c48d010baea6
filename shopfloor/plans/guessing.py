"""Accounts whose passwords are being guessed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators import scan
from shopfloor.plans.accounts import resolve_users
from shopfloor.plans.period import PUNCH_SCAN_US


def password_guessing(requests: DataFrame, users: DataFrame, hours: float = 24,
                      scan_width_us: int = PUNCH_SCAN_US) -> DataFrame:
    """For each account named in sign-in requests, the greatest number of different
    passwords tried on it within ``hours``, and the start of the earliest such span.

    A span starts at an attempt. An attempt is the first with its password in every span
    that starts after the previous attempt with that password, and not more than ``hours``
    before itself. So it adds one to the spans between these times, and a running sum of
    such steps gives the number of passwords of every span: nothing is paired with what
    came within a day of it, and an account that everyone asks for is split over time.
    """
    attempts = requests.where(F.col("password").isNotNull() & (F.col("password") != "")).distinct()
    matched = resolve_users(attempts, users).where("status = 'matched'").select("request_id", "id", "username")
    tried = (attempts.join(matched.withColumnRenamed("username", "account"), "request_id")
             .select("id", "account", "password", "request_id", F.unix_micros("requested_at").alias("t")))
    before = scan.previous_row(tried, ["id", "password"], ["t", "request_id"], ["t"], scan_width_us, out="_before")
    since = F.greatest(F.col("_before")["t"], F.col("t") - F.lit(int(hours * 3_600_000_000)))
    # at equal times a span's start comes before the steps, which count for later starts only
    steps = before.select("id", "account", "request_id", F.inline(F.array(
        F.struct(F.col("t").alias("at"), F.lit(0).alias("kind"), F.lit(0).alias("step")),
        F.struct(since.alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("step")),
        F.struct(F.col("t").alias("at"), F.lit(2).alias("kind"), F.lit(-1).alias("step")))))
    counted = scan.running_sum(steps, ["id"], ["at", "kind", "request_id"], "step", scan_width_us, out="passwords")
    peak = F.max(F.struct("passwords", (-F.col("at")).alias("earliest")))
    return (counted.where("kind = 0").groupBy("id", "account")
            .agg(F.count(F.lit(1)).alias("attempts"), peak.alias("peak"))
            .select("id", F.col("account").alias("username"), "attempts", F.col("peak.passwords").alias("peak_passwords"),
                    F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start")))
