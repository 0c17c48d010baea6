"""Time conversions used by the telemetry and time-clock queries.

Every helper here is a built-in Spark expression, so it stays inside whole-stage
code generation. None of them depends on ``spark.sql.session.timeZone``: instants
are turned into epoch micro- or milliseconds first, and wall-clock values are
built from those numbers, so a job gives the same answer in any session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _epoch_ntz() -> Column:
    """Midnight of 1970-01-01 as a wall-clock value; epoch offsets are added to it."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_instant(ms: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(col_of(ms))


def millis_to_whole_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second.

    The remainder follows the sign of the dividend, so the cut is toward zero, as
    integer ``ms / 1000`` is in SQL.
    """
    c = col_of(ms)
    return F.timestamp_millis(c - c % F.lit(1000))


def truncated_second_millis(ms: Column | str) -> Column:
    """Epoch milliseconds cut to the whole second (toward zero), still in milliseconds."""
    c = col_of(ms)
    return c - c % F.lit(1000)


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Fractional epoch seconds of an instant, as a double."""
    return F.unix_micros(col_of(ts)) / F.lit(float(MICROS_PER_SECOND))


def round_epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of an instant rounded to the whole second, halves up."""
    us = F.unix_micros(col_of(ts))
    return F.floor((us + F.lit(MICROS_PER_SECOND // 2)) / F.lit(MICROS_PER_SECOND)).cast("long")


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    us = F.unix_micros(col_of(ts))
    return _epoch_ntz() + F.make_dt_interval(secs=(us / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)"))


def epoch_seconds_to_wall_clock(seconds: Column | str, zone: str) -> Column:
    """Whole epoch seconds to wall-clock time in ``zone`` (``timestamp_ntz``)."""
    utc = _epoch_ntz() + F.make_dt_interval(secs=col_of(seconds).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def wall_clock(ts: Column | str, zone: str) -> Column:
    """The wall-clock time in ``zone`` of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    us = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_of_millis(ms: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(col_of(ms) / F.lit(86_400_000)).cast("int"))


def local_date(ts: Column | str, zone: str) -> Column:
    """The calendar date of an instant in ``zone``."""
    return F.to_date(wall_clock(ts, zone))


def instant_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal from an aware datetime or an ISO string (UTC if naive)."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def parse_instant(value: dt.datetime | str) -> dt.datetime:
    """Parse an instant; a naive value is read as UTC. Raises ValueError if unparsable."""
    if isinstance(value, dt.datetime):
        parsed = value
    elif isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        parsed = dt.datetime.fromisoformat(text)
    else:
        raise ValueError(f"not a date: {value!r}")
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed


def instant_micros(value: dt.datetime | str) -> int:
    parsed = parse_instant(value)
    delta = parsed - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant_wall_clock(value: dt.datetime | str, zone: str) -> dt.datetime:
    """The naive wall-clock time of an instant in ``zone``, computed on the driver."""
    from zoneinfo import ZoneInfo

    return parse_instant(value).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
