"""Plan shape: no Python in the hot path, no pair-wise joins, limits before shuffles."""

import io
from contextlib import redirect_stdout

import pytest

from shopfloor.jobs.catalog import REPORTS

SKIP = {"user_identity_clusters"}  # runs several jobs; each is checked in its own test


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(REPORTS) - SKIP - {n for n in REPORTS if n.startswith("ingest_")}))
def test_no_python_or_nested_loops(spark, sf0001, name):
    plan = plan_of(REPORTS[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_recent_activity_limits_before_the_shuffle(spark, sf0001):
    df = REPORTS["recent_activity"](spark, sf0001)
    df.collect()
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan


def formatted(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = formatted(REPORTS["shift_occupancy"](spark, sf0001))
    assert "LessThan(date_start,2026-11-09" in text
    text = formatted(REPORTS["latest_readings"](spark, sf0001))
    assert "LessThanOrEqual(timestamp," in text and "Not(EqualTo(value,UNAVAILABLE))" in text
    text = formatted(REPORTS["duplicate_telemetry"](spark, sf0001))
    assert "ReadSchema: struct<machine_id:string,offset:bigint>" in text


def test_interval_scan_aggregates_by_hashing(spark, sf0001):
    plan = plan_of(REPORTS["execution_intervals"](spark, sf0001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_recent_data_drops_old_readings_before_any_shuffle(spark, sf0001):
    plan = REPORTS["recent_data"](spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "_oldest" in plan
    # the inner lines come first in execution: the cut is below each removal of copies
    lines = plan.splitlines()
    cut = max(i for i, line in enumerate(lines) if "Filter" in line and "_oldest" in line)
    copies = min(i for i, line in enumerate(lines) if "HashAggregate" in line and "value" in line)
    assert copies < cut
