"""Ordered scans per key that stay parallel when one key holds most of the rows.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to one
task. One busy machine can hold a large share of all telemetry, so that task would
hold a large share of the data. The scans here split each key's rows into time
buckets instead:

1. the scan runs inside each ``(key, bucket)`` partition with an ordinary window;
2. each bucket is reduced to one summary row (partial aggregation, map-side);
3. a window over the summaries (one row per non-empty bucket, so small) carries
   the state of all earlier buckets into each bucket;
4. a join on ``(key, bucket)`` brings that carried state to the rows, and the two
   parts are combined.

The rows are shuffled once, by ``(key, bucket)``. The summaries are minima,
maxima or sums computed from the input rows with map-side partial aggregation
(copies of a row cannot change a minimum or maximum), so only one small record
per bucket and task moves for them.

This is a two-level parallel prefix scan. Bucketing by the first order column
keeps every bucket's rows contiguous in the key's order, so the combination is
exact. ``width`` is the bucket size in units of that column; it bounds the rows
per task by the key's row rate instead of the key's total row count.

Order columns must be non-null; :func:`nulls_last` maps a nullable column to a key
that sorts nulls after every value. Rows with a null key never receive carried
state from other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

_BUCKET = "_scan_bucket"
_LOCAL = "_scan_local"
_CARRY = "_scan_carry"
_SUMMARY = "_scan_summary"

LONG_MAX = 9_223_372_036_854_775_807


def nulls_last(c: Column | str) -> Column:
    """A non-null ordering key for a bigint column that puts nulls after all values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("long"), F.lit(LONG_MAX))


def _with_bucket(df: DataFrame, order: Sequence[str], width: int) -> DataFrame:
    return df.withColumn(_BUCKET, F.floor(F.col(order[0]) / F.lit(width)).cast("long"))


def _prepare(df: DataFrame, keys: Sequence[str], order: Sequence[str], width: int,
             drop_copies: bool) -> DataFrame:
    """Add the bucket column; with ``drop_copies``, keep one of rows that are equal
    on every order column.

    Copies sort next to each other inside their (key, bucket) partition, so a
    ``lag`` in the scan's own window finds them: no separate de-duplication
    shuffle is needed, and the scan's window reuses the same partitioning.
    """
    b = _with_bucket(df, order, width)
    if not drop_copies:
        return b
    spec = W.partitionBy(*keys, _BUCKET).orderBy(*order)
    here = F.struct(*[F.col(o) for o in order])
    return (b.withColumn("_scan_prev", F.lag(here, 1).over(spec))
            .filter(F.col("_scan_prev").isNull() | (F.col("_scan_prev") != here))
            .drop("_scan_prev"))


def _record(order: Sequence[str], payload: Sequence[str]) -> Column:
    """A struct that compares in scan order: the order fields first, then the payload."""
    fields = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    return F.struct(*fields)


def _finish(df: DataFrame, keys: Sequence[str], carry: DataFrame, combined: Column,
            out: str) -> DataFrame:
    joined = df.join(carry, on=[*keys, _BUCKET], how="left")
    return joined.withColumn(out, combined).drop(_LOCAL, _CARRY, _BUCKET)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 payload: Sequence[str], width: int, out: str = "_previous",
                 drop_copies: bool = False) -> DataFrame:
    """Add struct column ``out`` holding ``payload`` of the previous row of the same
    key in ``order`` (null for the first row), like ``lag(1)`` over the key."""
    return _neighbour(df, keys, order, payload, width, out, drop_copies, before=True)


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             payload: Sequence[str], width: int, out: str = "_next",
             drop_copies: bool = False) -> DataFrame:
    """Add struct column ``out`` holding ``payload`` of the next row of the same key
    in ``order`` (null for the last row), like ``lead(1)`` over the key."""
    return _neighbour(df, keys, order, payload, width, out, drop_copies, before=False)


def _neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               payload: Sequence[str], width: int, out: str, drop_copies: bool,
               before: bool) -> DataFrame:
    rec = _record(order, payload)
    raw = _with_bucket(df, order, width)
    b = _prepare(df, keys, order, width, drop_copies)
    within = W.partitionBy(*keys, _BUCKET).orderBy(*order)
    across = W.partitionBy(*keys).orderBy(_BUCKET)
    shift = F.lag if before else F.lead
    extreme = F.max if before else F.min
    local = b.withColumn(_LOCAL, shift(rec, 1).over(within))
    if list(payload) == [order[0]]:
        # The carried value is the first order column itself: a plain minimum or
        # maximum, which aggregates by hashing instead of sorting.
        first = order[0]
        summary = raw.groupBy(*keys, _BUCKET).agg(extreme(first).alias(_SUMMARY))
        carry = summary.select(*keys, _BUCKET, shift(_SUMMARY, 1).over(across).alias(_CARRY))
        value = F.coalesce(F.col(_LOCAL)[first], F.col(_CARRY))
        combined = F.when(value.isNotNull(), F.struct(value.alias(first)))
        return _finish(local, keys, carry, combined, out)
    summary = raw.groupBy(*keys, _BUCKET).agg(extreme(rec).alias(_SUMMARY))
    carry = summary.select(*keys, _BUCKET, shift(_SUMMARY, 1).over(across).alias(_CARRY))
    return _finish(local, keys, carry, F.coalesce(F.col(_LOCAL), F.col(_CARRY)), out)


def last_marker(df: DataFrame, keys: Sequence[str], order: Sequence[str], marker: str,
                width: int, out: str = "_last_marker", inclusive: bool = True,
                drop_copies: bool = False) -> DataFrame:
    """Add column ``out``: the latest non-null value of column ``marker`` among the
    rows of the same key at or before this row (strictly before if not
    ``inclusive``). This is the as-of lookup: put markers and probes in one frame,
    with probes sorting after markers at equal times."""
    return _marker_scan(df, keys, order, marker, width, out, inclusive, drop_copies, latest=True)


def first_marker(df: DataFrame, keys: Sequence[str], order: Sequence[str], marker: str,
                 width: int, out: str = "_first_marker", inclusive: bool = True,
                 drop_copies: bool = False) -> DataFrame:
    """Add column ``out``: the earliest non-null value of column ``marker`` among the
    rows of the same key at or after this row (strictly after if not
    ``inclusive``); the forward as-of lookup."""
    return _marker_scan(df, keys, order, marker, width, out, inclusive, drop_copies, latest=False)


def _marker_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], marker: str,
                 width: int, out: str, inclusive: bool, drop_copies: bool,
                 latest: bool) -> DataFrame:
    rec = F.when(F.col(marker).isNotNull(), F.struct(
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(marker).alias("m")))
    raw = _with_bucket(df, order, width)
    b = _prepare(df, keys, order, width, drop_copies)
    pick = F.max if latest else F.min
    # Scanning forward takes the latest marker so far; scanning backward the
    # earliest one ahead. Both are running frames; a frame ending at "unbounded
    # following" would be recomputed for every row.
    direction = [F.col(o) for o in order] if latest else [F.desc(o) for o in order]
    frame = W.partitionBy(*keys, _BUCKET).orderBy(*direction).rowsBetween(
        W.unboundedPreceding, 0 if inclusive else -1)
    local = b.withColumn(_LOCAL, pick(rec).over(frame))
    # Summaries: every bucket that has rows (a hash aggregate without payload),
    # with the extreme marker of the bucket, aggregated over marker rows only.
    buckets = raw.select(*keys, _BUCKET).distinct()
    marked = (raw.filter(F.col(marker).isNotNull()).groupBy(*keys, _BUCKET)
              .agg(pick(rec).alias(_SUMMARY)))
    summary = buckets.join(marked, [*keys, _BUCKET], "left")
    ahead = F.col(_BUCKET) if latest else F.desc(_BUCKET)
    carry = summary.select(*keys, _BUCKET, pick(_SUMMARY).over(
        W.partitionBy(*keys).orderBy(ahead).rowsBetween(W.unboundedPreceding, -1)).alias(_CARRY))
    return _finish(local, keys, carry, F.coalesce(F.col(_LOCAL), F.col(_CARRY))["m"], out)


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                width: int, out: str = "_running_max", inclusive: bool = True,
                drop_copies: bool = False) -> DataFrame:
    """Add column ``out``: the maximum of ``value`` over the rows of the same key up
    to this row in ``order`` (excluding it if not ``inclusive``); nulls are skipped."""
    raw = _with_bucket(df, order, width)
    b = _prepare(df, keys, order, width, drop_copies)
    frame = W.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(
        W.unboundedPreceding, 0 if inclusive else -1)
    local = b.withColumn(_LOCAL, F.max(value).over(frame))
    summary = raw.groupBy(*keys, _BUCKET).agg(F.max(value).alias(_SUMMARY))
    carry = summary.select(*keys, _BUCKET, F.max(_SUMMARY).over(
        W.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(W.unboundedPreceding, -1)).alias(_CARRY))
    return _finish(local, keys, carry, F.greatest(F.col(_LOCAL), F.col(_CARRY)), out)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                width: int, out: str = "_running_sum") -> DataFrame:
    """Add column ``out``: the sum of ``value`` over the rows of the same key up to
    and including this row in ``order``, as a bigint."""
    b = _with_bucket(df, order, width)
    frame = W.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    local = b.withColumn(_LOCAL, F.sum(F.col(value).cast("long")).over(frame))
    summary = b.groupBy(*keys, _BUCKET).agg(F.sum(F.col(value).cast("long")).alias(_SUMMARY))
    carry = summary.select(*keys, _BUCKET, F.sum(_SUMMARY).over(
        W.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(W.unboundedPreceding, -1)).alias(_CARRY))
    return _finish(local, keys, carry,
                   F.coalesce(F.col(_CARRY), F.lit(0)) + F.coalesce(F.col(_LOCAL), F.lit(0)), out)


def global_rank(df: DataFrame, order: Sequence[str], width: int, out: str = "_rank") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` over the whole frame without moving every
    row into one partition (a running count with no key)."""
    counted = df.withColumn("_scan_one", F.lit(1)).withColumn("_scan_key", F.lit(0))
    ranked = running_sum(counted, ["_scan_key"], order, "_scan_one", width, out)
    return ranked.drop("_scan_one", "_scan_key")
