-- Hourly roll-up of sensor readings per machine and property.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num
  FROM (SELECT DISTINCT * FROM machine_values) WHERE "timestamp" IS NOT NULL
)
SELECT machine_id, property, epoch_ms(("timestamp" // 3600000) * 3600000) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE value = 'UNAVAILABLE') AS unavailable, count(num) AS numeric_readings,
       min(num) AS min_value, max(num) AS max_value, avg(num) AS avg_value
FROM r GROUP BY ALL
