"""The command line lists the reports and writes a report as JSON Lines."""

import json
import os
import tempfile

import pytest

from shopfloor.__main__ import main


def test_run_writes_json_lines_with_nulls(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "open_punches")
    assert main(["run", "open_punches", "--tables", sf0001, "--out", out]) == 0
    lines = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
             for line in open(os.path.join(out, name))]
    assert lines and set(lines[0]) == {"id", "employee_id", "date_start", "open_seconds", "counted"}


def test_run_takes_another_month_and_bucket_size(spark):
    where = tempfile.mkdtemp(prefix="cli-")
    spark.sql("SELECT 1L AS id, 10L AS employee_id, TIMESTAMP'2027-01-05 13:00:00' AS date_start, "
              "TIMESTAMP'2027-01-05 14:00:00' AS date_stop").write.parquet(f"{where}/timeclock_shifts.parquet")
    run = ["run", "shift_occupancy_counts", "--tables", where]
    assert main([*run, "--out", f"{where}/out", "--from", "2027-01-04", "--to", "2027-01-11", "--bucket-minutes", "15"]) == 0
    assert spark.read.json(f"{where}/out").count() == 5
    with pytest.raises(SystemExit):
        main([*run, "--out", f"{where}/none", "--from", "2027-01-12", "--to", "2027-01-11"])


def test_a_report_without_dates_ends_now(spark):
    where = tempfile.mkdtemp(prefix="cli-")
    spark.sql("SELECT id, 10L AS employee_id, date_start, CAST(NULL AS TIMESTAMP) AS date_stop FROM VALUES "
              "(1L, current_timestamp() - INTERVAL 2 HOURS), (2L, current_timestamp() + INTERVAL 2 HOURS) "
              "AS t(id, date_start)").write.parquet(f"{where}/timeclock_shifts.parquet")
    assert main(["run", "open_punches", "--tables", where, "--out", f"{where}/out"]) == 0
    rows = spark.read.json(f"{where}/out").collect()
    assert [x.id for x in rows] == [1] and 7_199 <= rows[0].open_seconds < 7_800
