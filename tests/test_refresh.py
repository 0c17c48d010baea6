"""The nightly load: reruns and runs that stopped end with the same tables."""

import os
import shutil

from shopfloor.jobs import accounts, refresh, telemetry, timeclock
from shopfloor.plans.accounts import accepted_accounts
from shopfloor.sources.tables import read_table
from shopfloor.sources.versions import versions


def _rows(df):
    return sorted(map(str, df.collect()))


def test_reruns_and_stopped_runs_change_nothing(spark, odd, tmp_path, monkeypatch):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    first = _rows(refresh.refresh_plant_tables(spark, odd, whole))
    assert len(first) == 6
    users = _rows(refresh.read_accounts(spark, whole))
    assert _rows(refresh.refresh_plant_tables(spark, odd, whole)) == first
    assert _rows(refresh.read_accounts(spark, whole)) == users

    # a run that stopped while it wrote its first accounts and intervals
    for name in ("users", "machine_execution_state"):
        os.makedirs(f"{stopped}/{name}/version=00000000/_temporary/0")
    # and one that stopped before it answered any request
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "register_users", lambda *args: 1 / 0)
        try:
            refresh.refresh_plant_tables(spark, odd, stopped)
        except ZeroDivisionError:
            pass
    assert _rows(refresh.refresh_plant_tables(spark, odd, stopped)) == first
    assert _rows(refresh.read_accounts(spark, stopped)) == users


def test_stored_tables_hold_what_the_reports_define(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    refresh.refresh_plant_tables(spark, odd, store)
    intervals = refresh.read_derived(spark, store, "machine_execution_state")
    named = telemetry.execution_intervals(spark, odd).where("machine_id is not null")
    assert _rows(intervals) == _rows(named)
    shifts = refresh.read_derived(spark, store, "timeclock_shifts_count")
    assert shifts.count() == timeclock.number_shifts(spark, odd).select("id").distinct().count()
    judged = accounts.register_users(spark, odd)
    added = refresh.read_accounts(spark, store).subtract(accounts.read_table(spark, odd, "users"))
    assert _rows(added) == _rows(accepted_accounts(judged))
