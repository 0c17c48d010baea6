-- Length of every numbered shift: local day, punches, open punches, clocked and spanned hours.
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
)
SELECT employee_id, shift_num, CAST(timezone('America/New_York', min(date_start)) AS DATE) AS day,
       count(*) AS punches, count(*) FILTER (WHERE date_stop IS NULL) AS open_punches,
       min(date_start) AS first_start,
       CASE WHEN count(*) FILTER (WHERE date_stop IS NULL) = 0 THEN max(date_stop) END AS last_stop,
       coalesce(sum(CASE WHEN date_stop IS NOT NULL AND epoch_us(date_stop) > epoch_us(date_start)
                         THEN epoch_us(date_stop) - epoch_us(date_start) END), 0) / 3.6e9 AS clocked_hours,
       (epoch_us(CASE WHEN count(*) FILTER (WHERE date_stop IS NULL) = 0 THEN max(date_stop) END)
        - epoch_us(min(date_start))) / 3.6e9 AS span_hours
FROM numbered WHERE employee_id IS NOT NULL GROUP BY employee_id, shift_num
