import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import machine_history
from shopfloor.plans.stop_forecast import stop_forecast
from shopfloor.plans.telemetry import execution_intervals, merged_state_runs
from shopfloor.sources.tables import SCHEMAS, read_table

START, CUT, END = (dt.datetime(2026, m, d, tzinfo=dt.timezone.utc) for m, d in ((10, 12), (11, 2), (11, 9)))
HOUR = 3_600_000


def millis(instant):
    return int(instant.timestamp() * 1000)


def plain_hours(state):
    """Machine, hour and outcome by walking through each machine's rows."""
    out, rows = {}, {(r.machine_id, r.timestamp, r.offset, r.value) for r in state.collect() if r.property == "execution" and r.timestamp is not None}
    for machine in {r[0] for r in rows}:
        own = sorted(r[1:] for r in rows if r[0] == machine)
        runs = [r for i, r in enumerate(own) if i == 0 or r[2] != own[i - 1][2]]
        for (begun, _, value), after in zip(runs, [*[r[0] for r in runs[1:]], None]):
            hour = max(millis(START), -(-begun // HOUR) * HOUR)
            while value == "ACTIVE" and hour < millis(END) and (after is None or hour < after):
                out[machine, hour] = after is not None and after <= hour + HOUR
                hour += HOUR
    return out


@pytest.mark.parametrize("tables", ["sf0001", "sf001", "odd"])
def test_forecasts_are_as_good_as_each_machines_share(spark, tables, request):
    tables = request.getfixturevalue(tables)
    found = {(r.machine_id, millis(r.hour.astimezone(dt.timezone.utc))): r for r in machine_history.stop_forecast(spark, tables).collect()}
    hours = plain_hours(read_table(spark, tables, "machine_state"))
    assert {k: r.stopped for k, r in found.items()} == {k: x for k, x in hours.items() if k[1] >= millis(CUT)}
    past = {k: x for k, x in hours.items() if k[1] < millis(CUT)}
    everywhere = sum(past.values()) / len(past)
    share = {}
    for machine in {k[0] for k in found}:
        own = [x for k, x in past.items() if k[0] == machine]
        share[machine] = sum(own) / len(own) if own else everywhere
    error = sum((r.probability - r.stopped) ** 2 for r in found.values()) / len(found)
    assert error <= sum((share[k[0]] - r.stopped) ** 2 for k, r in found.items()) / len(found) + 0.01


def test_later_rows_change_no_earlier_forecast(spark, sf0001):
    state, values = (read_table(spark, sf0001, name) for name in ("machine_state", "machine_values"))
    known = CUT + dt.timedelta(hours=30)

    def forecasts(state, values):
        runs = merged_state_runs(execution_intervals(state))
        rows = stop_forecast(runs, values, START, CUT, END).collect()
        return {(r.machine_id, r.hour): r.probability for r in rows if r.hour.astimezone(dt.timezone.utc) <= known}

    later = F.col("timestamp") > millis(known)
    changed = state.where(~later).unionByName(state.where(later & (F.col("offset") % 2 == 0)).withColumn("value", F.lit("STOPPED")))
    before = forecasts(state, values)
    assert len(before) > 20
    assert forecasts(changed, values.withColumn("value", F.when(later, "1").otherwise(F.col("value")))) == pytest.approx(before, abs=1e-9)


def test_without_history(spark):
    state = spark.createDataFrame([("m", "execution", "ACTIVE", millis(CUT) + 1, 1)], SCHEMAS["machine_state"])
    values = spark.createDataFrame([], SCHEMAS["machine_values"])
    runs = merged_state_runs(execution_intervals(state))
    rows = stop_forecast(runs, values, START, CUT, END).collect()
    assert len(rows) == 167 and not any(r.stopped for r in rows)
    assert all(0 <= r.probability <= 1 for r in rows)
    assert stop_forecast(runs.where("false"), values, START, CUT, END).count() == 0
