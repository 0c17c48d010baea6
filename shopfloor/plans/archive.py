"""Occupancy and shift reports for many periods at once.

Periods follow each other without gaps, a fixed number of days long, from midnight to
midnight in the plant's time zone. All punches are read once and dealt out to the
periods they belong to, so the work doesn't grow with the number of periods but with
the rows that the reports have.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.temporal import local_date, wall_clock
from shopfloor.plans import timeclock

PERIOD = "period"


def local_midnight(day: dt.date, zone: str) -> dt.datetime:
    """The instant at which a day begins in a time zone."""
    return dt.datetime.combine(day, dt.time(), ZoneInfo(zone)).astimezone(dt.timezone.utc)


@dataclasses.dataclass(frozen=True)
class Periods:
    """As many whole periods of ``days`` as fit between two local dates."""

    first: dt.date
    last: dt.date
    days: int
    zone: str = "America/New_York"

    def starts(self) -> list[dt.date]:
        """The first day of each period."""
        count = (self.last - self.first).days // self.days
        return [self.first + dt.timedelta(days=self.days * i) for i in range(count)]

    def bounds(self) -> tuple[dt.datetime, dt.datetime]:
        """Where the first period begins and the last one ends."""
        starts = self.starts()
        if not starts:
            raise ValueError(f"no period of {self.days} days fits between {self.first} and {self.last}")
        return local_midnight(starts[0], self.zone), local_midnight(starts[-1] + dt.timedelta(days=self.days), self.zone)

    def number(self, day: Column) -> Column:
        """The number of the period that a local date is in, from 0; others lie outside."""
        return F.floor(F.date_diff(day, F.lit(self.first)) / self.days).cast("int")

    def start(self, number: Column) -> Column:
        return F.date_add(F.lit(self.first), number * self.days)


def occupancy_by_period(punches: DataFrame, periods: Periods, as_of: dt.datetime | str,
                        bucket_minutes: int, max_hours: float = 13) -> DataFrame:
    """``timeclock.shift_occupancy`` of every period, with the period's first day as ``period``.

    A label belongs to the period that it ends or lies in. One at the very end counts only
    punches begun before it, as the report of that period alone would.
    """
    start, end = periods.bounds()
    ticks = timeclock.punch_ticks(punches, start, end, as_of, bucket_minutes, periods.zone, max_hours,
                                  keep=("date_start",))
    before = F.col("label") - F.expr("interval 1 microsecond")
    number = periods.number(F.to_date(before))
    closing = periods.start(F.col("_number") + 1).cast("timestamp_ntz")
    dealt = (ticks.withColumn("_number", number)
             .where(F.col("_number").between(0, len(periods.starts()) - 1)
                    & ((F.col("label") < closing) | (wall_clock("date_start", periods.zone) < closing)))
             .withColumn(PERIOD, periods.start(F.col("_number"))))
    return timeclock.occupancy_rows(dealt, PERIOD)


def segments_by_period(numbered: DataFrame, periods: Periods) -> DataFrame:
    """``timeclock.shift_segments`` of every period, with the period's first day as
    ``period``. A punch is in each period that it reaches into, an open one in all from
    its start on."""
    start, end = periods.bounds()
    rows = timeclock.shift_segments(numbered, start, end)
    latest = len(periods.starts()) - 1
    first = F.greatest(periods.number(local_date("date_start", periods.zone)), F.lit(0))
    stop = local_date(F.col("date_stop") - F.expr("interval 1 microsecond"), periods.zone)
    last = F.least(F.coalesce(periods.number(stop), F.lit(latest)), F.lit(latest))
    return (rows.withColumn("_number", F.explode(F.when(first <= last, F.sequence(first, last))))
            .select(periods.start(F.col("_number")).alias(PERIOD), *rows.columns))
