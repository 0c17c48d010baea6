"""A key that many rows share is split over tasks."""

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.lookup import join_single

SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL}
    for k, v in SMALL.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_key_is_split(spark, small_partitions):
    rows = spark.range(0, 200_000, 1, 8).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key"))
    found = join_single(rows, rows.groupBy("key").agg(F.min("id").alias("first")), "key")
    assert found.columns == ["key", "id", "first"]
    assert len(found.where("first = 0").collect()) == 66_667
    found.collect()
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
