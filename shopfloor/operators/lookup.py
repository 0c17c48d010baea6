"""Joins with one row per key in which many rows may share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_single(rows: DataFrame, single: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``single``, which has at most one row for each ``key``.

    Adaptive execution splits a hot key's rows only where both sides are shuffled for
    the join itself. An aggregate by ``key`` already has its layout and would prevent
    that, so the join also compares a hash of the key, for which both are laid out anew.
    """
    return (rows.withColumn("_key_hash", F.hash(key))
            .join(single.withColumn("_key_hash", F.hash(key)), [key, "_key_hash"]).drop("_key_hash"))
