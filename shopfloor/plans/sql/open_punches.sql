-- Punches still open at 2026-11-09 00:00 UTC, how long, and whether occupancy still counts them.
SELECT id, employee_id, date_start, (1794182400000000 - epoch_us(date_start)) / 1e6 AS open_seconds,
       (1794182400000000 - epoch_us(date_start)) / 1e6 < 46800 AS counted
FROM timeclock_shifts WHERE date_stop IS NULL AND date_start <= TIMESTAMPTZ '2026-11-09 00:00:00+00'
