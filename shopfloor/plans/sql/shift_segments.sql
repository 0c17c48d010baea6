-- Punches of the trailing day before 2026-11-09 with the segments of every punch of their shift.
WITH named AS (
  SELECT *, epoch_us(date_start) AS s, epoch_us(coalesce(date_stop, date_start)) AS reach
  FROM timeclock_shifts WHERE employee_id IS NOT NULL
), prior AS (
  SELECT *, max(reach) OVER (PARTITION BY employee_id ORDER BY s, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_reach FROM named
), breaks AS (
  SELECT *, CASE WHEN prior_reach IS NOT NULL AND s - prior_reach > 14400000000 THEN 1 ELSE 0 END AS brk FROM prior
), numbered AS (
  SELECT id, employee_id, date_start, date_stop,
         1 + sum(brk) OVER (PARTITION BY employee_id ORDER BY s, id ROWS UNBOUNDED PRECEDING) AS shift_num,
         CAST(date_start AT TIME ZONE 'UTC' AS DATE) AS date
  FROM breaks
  UNION ALL
  SELECT id, employee_id, date_start, date_stop, NULL AS shift_num, CAST(date_start AT TIME ZONE 'UTC' AS DATE) AS date
  FROM timeclock_shifts WHERE employee_id IS NULL
), named_shifts AS (SELECT * FROM numbered WHERE employee_id IS NOT NULL AND shift_num IS NOT NULL),
segs AS (
  SELECT employee_id, shift_num,
         list([epoch_us(date_start) / 1e6, epoch_us(date_stop) / 1e6] ORDER BY date_start, id) AS segments
  FROM named_shifts GROUP BY ALL
)
SELECT id, employee_id, CAST(shift_num AS INTEGER) AS shift_num, date, date_start, date_stop, segments
FROM named_shifts JOIN segs USING (employee_id, shift_num)
WHERE ((date_stop IS NULL OR date_stop > TIMESTAMPTZ '2026-11-08 00:00:00+00') AND date_start < TIMESTAMPTZ '2026-11-09 00:00:00+00')
   OR (date_start < TIMESTAMPTZ '2026-11-08 00:00:00+00' AND date_stop > TIMESTAMPTZ '2026-11-09 00:00:00+00')
