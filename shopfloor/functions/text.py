"""Text predicates shared by the queries.

Values in the telemetry tables stay text. These helpers decide, with built-in
regular expressions, which text counts as present, numeric or a counter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.temporal import col_of

# A finite decimal number: optional sign, digits, then optionally a point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A counter reading in plain digits: no sign, no spaces, no point.
PLAIN_DIGITS_PATTERN = r"^[0-9]+\z"
# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

UNAVAILABLE = "UNAVAILABLE"


def is_present(c: Column | str) -> Column:
    """True when the value is neither null nor the empty string."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def present_or_null(c: Column | str) -> Column:
    """The value itself, or null when it is null or empty."""
    c = col_of(c)
    return F.when(is_present(c), c)


def is_usable_reading(value: Column | str) -> Column:
    """A reading value that is neither null nor exactly the ``UNAVAILABLE`` sentinel."""
    v = col_of(value)
    return v.isNotNull() & (v != F.lit(UNAVAILABLE))


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (all Unicode white space)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def decimal_value(value: Column | str) -> Column:
    """The value as a double when, stripped of surrounding space, it is a finite
    decimal number; otherwise null. ``NaN``, empty text and labels give null."""
    s = strip_space(value)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def counter_value(value: Column | str) -> Column:
    """The value as a bigint when it is a whole number in plain digits, else null."""
    v = col_of(value)
    return F.when(v.rlike(PLAIN_DIGITS_PATTERN), v.try_cast("bigint"))


def normalized_key(c: Column | str) -> Column:
    """A key with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(c))
