"""The bucketed scans equal plain per-key windows, on random rows with many
buckets per key, repeated order values, copies and several keys."""

import random

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopfloor.operators import scan

DDL = "k string, t bigint, o bigint, v bigint, m bigint"


def random_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        k = rng.choice(["hot", "hot", "hot", "a", "b", None])
        t = rng.randint(0, 60)
        v = rng.choice([None, rng.randint(-5, 50)])
        m = rng.choice([None, None, rng.randint(0, 1000)])
        rows.append((k, t, i, v, m))
    return rows


def collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_previous_and_next_rows(spark):
    df = spark.createDataFrame(random_rows(1), DDL).filter(F.col("k").isNotNull())
    spec = W.partitionBy("k").orderBy("t", "o")
    want_prev = df.withColumn("p", F.lag("v").over(spec)).withColumn("pt", F.lag("t").over(spec))
    got_prev = scan.previous_row(df, ["k"], ["t", "o"], ["v", "t"], 7, out="_p").select(
        "k", "t", "o", F.col("_p")["v"].alias("p"), F.col("_p")["t"].alias("pt"))
    assert collect(got_prev, ["k", "o", "p", "pt"]) == collect(want_prev, ["k", "o", "p", "pt"])
    want_next = df.withColumn("n", F.lead("t").over(spec))
    got_next = scan.next_row(df, ["k"], ["t", "o"], ["t"], 5, out="_n").select(
        "k", "o", F.col("_n")["t"].alias("n"))
    assert collect(got_next, ["k", "o", "n"]) == collect(want_next, ["k", "o", "n"])


def test_markers_as_of(spark):
    df = spark.createDataFrame(random_rows(2), DDL).filter(F.col("k").isNotNull())
    spec = W.partitionBy("k").orderBy("t", "o")
    want_last = df.withColumn("x", F.last("m", ignorenulls=True).over(
        spec.rowsBetween(W.unboundedPreceding, 0)))
    got_last = scan.last_marker(df, ["k"], ["t", "o"], "m", 6, out="x")
    assert collect(got_last, ["k", "o", "x"]) == collect(want_last, ["k", "o", "x"])
    want_first = df.withColumn("x", F.first("m", ignorenulls=True).over(
        spec.rowsBetween(1, W.unboundedFollowing)))
    got_first = scan.first_marker(df, ["k"], ["t", "o"], "m", 6, out="x", inclusive=False)
    assert collect(got_first, ["k", "o", "x"]) == collect(want_first, ["k", "o", "x"])


def test_running_max_and_sum(spark):
    df = spark.createDataFrame(random_rows(3), DDL).filter(F.col("k").isNotNull())
    spec = W.partitionBy("k").orderBy("t", "o")
    want = (df.withColumn("mx", F.max("v").over(spec.rowsBetween(W.unboundedPreceding, -1)))
              .withColumn("sm", F.sum(F.coalesce("v", F.lit(0))).over(
                  spec.rowsBetween(W.unboundedPreceding, 0))))
    got = scan.running_max(df, ["k"], ["t", "o"], "v", 4, out="mx", inclusive=False)
    got = scan.running_sum(got.withColumn("v0", F.coalesce("v", F.lit(0))), ["k"], ["t", "o"],
                           "v0", 9, out="sm")
    assert collect(got, ["k", "o", "mx", "sm"]) == collect(want, ["k", "o", "mx", "sm"])


def test_copies_are_dropped_in_the_scan(spark):
    rows = random_rows(4)
    copies = rows + [r for r in rows if r[2] % 7 == 0]
    df = spark.createDataFrame(copies, DDL).filter(F.col("k").isNotNull())
    base = spark.createDataFrame(rows, DDL).filter(F.col("k").isNotNull())
    want = base.withColumn("n", F.lead("t").over(W.partitionBy("k").orderBy("t", "o")))
    got = scan.next_row(df, ["k"], ["t", "o"], ["t"], 3, out="_n", drop_copies=True).select(
        "k", "o", F.col("_n")["t"].alias("n"))
    assert collect(got, ["k", "o", "n"]) == collect(want, ["k", "o", "n"])


def test_global_rank(spark):
    df = spark.createDataFrame([(i * 37 % 101,) for i in range(101)], "r bigint")
    got = scan.global_rank(df, ["r"], 10, out="rank").collect()
    assert sorted((x.r, x.rank) for x in got) == [(i, i + 1) for i in range(101)]
