"""The binned interval join equals a plain range join, for overlapping intervals."""

import random

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.interval_join import interval_join


def _data(spark, seed):
    rng = random.Random(seed)
    points = [(rng.choice(["a", "b", "hot", "hot"]), i, rng.choice([None, rng.randint(0, 500)]))
              for i in range(300)]
    intervals = []
    for j in range(80):
        s = rng.choice([None, rng.randint(0, 480)])
        e = None if s is None else s + rng.choice([0, 1, 5, 40, 300])
        intervals.append((rng.choice(["a", "b", "hot"]), j, s, e))
    p = spark.createDataFrame(points, "k string, pid int, t bigint")
    i = spark.createDataFrame(intervals, "k string, iid int, s bigint, e bigint")
    return p, i


@pytest.mark.parametrize("closed", ["left", "right", "both", "neither"])
def test_binned_join_equals_range_join(spark, closed):
    p, i = _data(spark, 7)
    got = sorted(tuple(r) for r in interval_join(p, i, ["k"], "t", "s", "e", 16, closed)
                 .select("pid", "iid").collect())
    lo = (F.col("t") >= F.col("s")) if closed in ("left", "both") else (F.col("t") > F.col("s"))
    hi = (F.col("t") <= F.col("e")) if closed in ("right", "both") else (F.col("t") < F.col("e"))
    want = sorted(tuple(r) for r in p.join(i, "k").filter(lo & hi).select("pid", "iid").collect())
    assert got == want and len(want) > 0
