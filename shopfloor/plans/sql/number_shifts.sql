-- Each employee's punches numbered into shifts split by breaks of more than four hours.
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
SELECT * FROM numbered
