-- Hours per employee and New York calendar day from closed punches under 13 hours.
WITH c AS (
  SELECT * FROM timeclock_shifts
  WHERE employee_id IS NOT NULL AND date_stop IS NOT NULL
    AND epoch_us(date_stop) - epoch_us(date_start) > 0 AND epoch_us(date_stop) - epoch_us(date_start) < 46800000000
), d AS (
  SELECT *, CAST(unnest(generate_series(CAST(timezone('America/New_York', date_start) AS DATE),
                                        CAST(timezone('America/New_York', date_stop) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c
), o AS (
  SELECT *, least(epoch_us(date_stop), epoch_us(timezone('America/New_York', CAST(day + 1 AS TIMESTAMP))))
          - greatest(epoch_us(date_start), epoch_us(timezone('America/New_York', CAST(day AS TIMESTAMP)))) AS us
  FROM d
)
SELECT employee_id, day, sum(us) / 3.6e9 AS hours, count(*) AS punches FROM o WHERE us > 0 GROUP BY ALL
