"""Join points to the intervals that contain them, for intervals that may overlap.

A plain join on the key with a range condition compares every point of a key with
every interval of that key. Here each interval is listed under every time bin it
covers, each point under its one bin, and the join is an equi-join on (key, bin)
with the bounds checked afterwards. A point meets only the intervals that share
its bin, and since a point has exactly one bin each (point, interval) pair is
produced once, without de-duplication. Long intervals are listed under all of
their bins; no interval is cut short.

When intervals of a key never overlap, the as-of lookup in
:mod:`shopfloor.operators.scan` needs no expansion at all and is preferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BIN = "_join_bin"


def _bounds(point: Column, start: Column, end: Column, closed: str) -> Column:
    low = point >= start if closed in ("left", "both") else point > start
    high = point <= end if closed in ("right", "both") else point < end
    return low & high


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point_time: str,
                  start: str, end: str, bin_width: int, closed: str = "left") -> DataFrame:
    """Inner join of ``points`` to ``intervals`` of the same ``keys`` whose range
    contains the point's ``point_time``.

    ``start`` and ``end`` are interval columns, all three numeric on one scale
    (for example epoch milliseconds); ``bin_width`` is in the same unit.
    ``closed`` says which ends belong to the interval: ``left`` (start <= t <
    end), ``right``, ``both`` or ``neither``. Rows with a null time, start or end
    match nothing. Column names of the two sides other than ``keys`` must differ.
    """
    if closed not in ("left", "right", "both", "neither"):
        raise ValueError(f"closed must be left, right, both or neither: {closed!r}")
    width = F.lit(bin_width)
    spans = (intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull()
                              & (F.col(end) >= F.col(start)))
             .withColumn(_BIN, F.explode(F.sequence(
                 F.floor(F.col(start) / width).cast("long"),
                 F.floor(F.col(end) / width).cast("long")))))
    binned = (points.filter(F.col(point_time).isNotNull())
              .withColumn(_BIN, F.floor(F.col(point_time) / width).cast("long")))
    joined = binned.join(spans, [*keys, _BIN])
    return joined.filter(_bounds(F.col(point_time), F.col(start), F.col(end), closed)).drop(_BIN)
