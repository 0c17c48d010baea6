-- Weekly hours per employee: punches merged into islands, islands cut at New York Mondays.
WITH p AS (
  SELECT *, coalesce(date_stop > date_start AND date_stop - date_start < INTERVAL 13 HOURS, false) AS good
  FROM timeclock_shifts WHERE employee_id IS NOT NULL AND date_start IS NOT NULL
), f AS (
  SELECT employee_id, date_start AS s, date_stop AS e, id,
         coalesce(max(date_stop) OVER (PARTITION BY employee_id ORDER BY date_start, id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= date_start, false) AS joins
  FROM p WHERE good
), n AS (
  SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY employee_id ORDER BY s, id ROWS UNBOUNDED PRECEDING) AS island
  FROM f
), i AS (SELECT employee_id, min(s)::TIMESTAMPTZ AS s, max(e)::TIMESTAMPTZ AS e FROM n GROUP BY employee_id, island),
w AS (
  SELECT d::DATE AS week, timezone('America/New_York', d) AS a, timezone('America/New_York', d + INTERVAL 7 DAYS) AS b
  FROM range(TIMESTAMP '2026-08-31', TIMESTAMP '2027-01-04', INTERVAL 7 DAYS) x(d)
), h AS (
  SELECT employee_id, week, sum(epoch_us(least(e, b)) - epoch_us(greatest(s, a))) / 3.6e9 AS hours, 0 AS unresolved
  FROM i JOIN w ON s < b AND e > a GROUP BY ALL
  UNION ALL
  SELECT employee_id, week, 0, count(*) FROM p JOIN w ON date_start::TIMESTAMPTZ >= a AND date_start::TIMESTAMPTZ < b
  WHERE NOT good GROUP BY ALL
)
SELECT employee_id, week, sum(hours) AS hours, greatest(sum(hours) - 40, 0) AS overtime_hours,
       sum(unresolved)::BIGINT AS unresolved_punches
FROM h GROUP BY ALL
