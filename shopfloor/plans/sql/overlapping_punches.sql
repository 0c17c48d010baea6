-- Pairs of overlapping punches of one employee (open punches end 2026-11-09), brute force.
WITH p AS (
  SELECT id, employee_id, epoch_us(date_start) AS s,
         epoch_us(coalesce(date_stop, TIMESTAMPTZ '2026-11-09 00:00:00+00')) AS e
  FROM timeclock_shifts WHERE employee_id IS NOT NULL
), q AS (SELECT * FROM p WHERE e > s)
SELECT a.employee_id, a.id AS id_a, b.id AS id_b, (least(a.e, b.e) - greatest(a.s, b.s)) / 1e6 AS overlap_seconds
FROM q a JOIN q b ON a.employee_id = b.employee_id AND a.id < b.id AND a.s < b.e AND b.s < a.e
