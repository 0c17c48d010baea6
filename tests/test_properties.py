"""Properties: answers do not depend on partitioning, and occupancy counts agree
with their id lists."""

import pytest

from shopfloor.jobs.catalog import REPORTS
from tests.compare import spark_rows

STABLE = ["execution_intervals", "recent_data", "part_activity", "number_shifts",
          "register_users", "merged_state_runs", "readings_outside_active"]


@pytest.mark.parametrize("name", STABLE)
def test_answer_does_not_depend_on_partitions(spark, odd, name):
    _, eight = spark_rows(REPORTS[name](spark, odd))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        _, three = spark_rows(REPORTS[name](spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(repr, eight)) == sorted(map(repr, three))


def test_occupancy_bucket_equals_list_lengths(spark, odd):
    rows = REPORTS["shift_occupancy"](spark, odd).collect()
    assert rows
    for r in rows:
        assert r.bucket == len(r.shifts) == len(r.employees)
    dates = [r.date for r in rows]
    assert dates == sorted(dates)
    counts = {r.date: r.bucket for r in REPORTS["shift_occupancy_counts"](spark, odd).collect()}
    assert counts == {r.date: r.bucket for r in rows}


def test_recent_activity_keeps_at_most_nine_ranks(spark, odd):
    rows = REPORTS["recent_activity"](spark, odd).collect()
    per_machine = {}
    for r in rows:
        per_machine.setdefault(r.machine_id, set()).add(r.timestamp)
    assert per_machine and max(len(v) for v in per_machine.values()) <= 9
