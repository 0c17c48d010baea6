-- Punches the occupancy and shift queries drop or mishandle, one row per reason.
WITH p AS (
  SELECT *, (epoch_us(coalesce(date_stop, TIMESTAMPTZ '2026-11-09 00:00:00+00')) - epoch_us(date_start)) AS len
  FROM timeclock_shifts
)
SELECT id, 'null_employee' AS reason, employee_id, date_start, date_stop, len / 3.6e9 AS hours FROM p WHERE employee_id IS NULL
UNION ALL
SELECT id, 'negative_duration', employee_id, date_start, date_stop, len / 3.6e9 FROM p WHERE date_stop < date_start
UNION ALL
SELECT id, 'overlong', employee_id, date_start, date_stop, len / 3.6e9 FROM p WHERE len >= 46800000000
