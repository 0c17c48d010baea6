-- Punches and distinct employees on the clock in each UTC half hour from 2026-10-26 to 2026-11-09.
WITH p AS (
  SELECT id, employee_id, epoch_us(date_start) AS s,
         epoch_us(coalesce(date_stop, TIMESTAMPTZ '2026-11-09 00:00:00+00')) AS e
  FROM timeclock_shifts
), k AS (SELECT * FROM p WHERE e - s > 0 AND e - s < 46800000000),
grid AS (SELECT unnest(generate_series(1792972800000000, 1794182400000000 - 1, 1800000000)) AS b)
SELECT make_timestamptz(b) AS bucket_start, count(*) AS punches, count(DISTINCT employee_id) AS employees
FROM grid JOIN k ON k.s < b + 1800000000 AND k.e > b GROUP BY b
