"""Every report job by name, for the command line and for batch runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopfloor.jobs import accounts, archive, clocks, estimates, ingest, machine_history, refresh, telemetry, timeclock

Job = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Job] = {
    "table_counts": telemetry.table_counts,
    "execution_intervals": telemetry.execution_intervals,
    "recent_activity": telemetry.recent_activity,
    "recent_data": telemetry.recent_data,
    "active_readings_all": telemetry.active_readings_all,
    "readings_outside_active": telemetry.readings_outside_active,
    "interval_reading_stats": telemetry.interval_reading_stats,
    "first_sightings": telemetry.first_sightings,
    "part_cycles": telemetry.part_cycles,
    "part_activity": telemetry.part_activity,
    "cycle_activity_counts": telemetry.cycle_activity_counts,
    "parts_per_day": telemetry.parts_per_day,
    "counter_resets": telemetry.counter_resets,
    "latest_machine_state": telemetry.latest_machine_state,
    "latest_readings": telemetry.latest_readings,
    "late_telemetry": telemetry.late_telemetry,
    "duplicate_telemetry": telemetry.duplicate_telemetry,
    "sentinel_counts": telemetry.sentinel_counts,
    "readings_per_hour": telemetry.readings_per_hour,
    "state_durations_daily": telemetry.state_durations_daily,
    "active_machines_per_bucket": telemetry.active_machines_per_bucket,
    "merged_state_runs": telemetry.merged_state_runs,
    "machine_utilization_daily": telemetry.machine_utilization_daily,
    "reading_gaps": telemetry.reading_gaps,
    "number_shifts": timeclock.number_shifts,
    "punch_ticks": timeclock.punch_ticks,
    "shift_occupancy": timeclock.shift_occupancy,
    "shift_occupancy_counts": timeclock.shift_occupancy_counts,
    "bucket_overlap_counts": timeclock.bucket_overlap_counts,
    "shift_segments": timeclock.shift_segments,
    "shift_summary": timeclock.shift_summary,
    "open_punches": timeclock.open_punches,
    "invalid_punches": timeclock.invalid_punches,
    "overlapping_punches": timeclock.overlapping_punches,
    "employee_daily_hours": timeclock.employee_daily_hours,
    "shift_lengths": timeclock.shift_lengths,
    "check_keys": accounts.check_keys,
    "key_check_outcomes_daily": accounts.key_check_outcomes_daily,
    "resolve_users": accounts.resolve_users,
    "login_outcomes_daily": accounts.login_outcomes_daily,
    "register_users": accounts.register_users,
    "signup_outcomes_daily": accounts.signup_outcomes_daily,
    "unreachable_emails": accounts.unreachable_emails,
    "users_key_conflicts": accounts.users_key_conflicts,
    "user_identity_clusters": accounts.user_identity_clusters,
    "alarm_recovery": machine_history.alarm_recovery,
    "tool_cutting_time": machine_history.tool_cutting_time,
    "machine_timeline": machine_history.machine_timeline,
    "payroll_timesheets": timeclock.payroll_timesheets,
    "production_runs": machine_history.production_runs,
    "password_guessing": accounts.password_guessing,
    "repair_telemetry_clocks": clocks.repair_telemetry_clocks,
    "report_archive": archive.report_archive,
    "stop_forecast": machine_history.stop_forecast,
    "refresh_plant_tables": refresh.refresh_plant_tables,
    "repair_account_emails": accounts.repair_account_emails,
    "approx_cycle_time_quantiles": estimates.approx_cycle_time_quantiles,
    "approx_reading_quantiles": estimates.approx_reading_quantiles,
    "approx_heavy_machines": estimates.approx_heavy_machines,
    "approx_distinct_employees_daily": estimates.approx_distinct_employees_daily,
    "cycle_time_anomalies": estimates.cycle_time_anomalies,
    "occupancy_forecast": estimates.occupancy_forecast,
    "ingest_machine_state": ingest.ingest_machine_state,
    "ingest_machine_values": ingest.ingest_machine_values,
    "ingest_timeclock_shifts": ingest.ingest_timeclock_shifts,
}
