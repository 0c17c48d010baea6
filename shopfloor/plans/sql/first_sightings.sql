-- The earliest report of each part-count value per machine, ties kept.
WITH counts AS (
  SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state
  WHERE property = 'part_count' AND value IS NOT NULL AND value <> 'UNAVAILABLE'
), sightings AS (
  SELECT machine_id, value, "timestamp", "offset" FROM (
    SELECT *, min("timestamp") OVER (PARTITION BY machine_id, value) AS first_ms FROM counts)
  WHERE "timestamp" = first_ms OR first_ms IS NULL
), cycles AS (
  SELECT machine_id, value, "offset", "timestamp", ("timestamp" // 1000) * 1000 AS t_ms,
         lag(("timestamp" // 1000) * 1000) OVER (PARTITION BY machine_id
             ORDER BY "timestamp" // 1000 NULLS LAST, "timestamp" NULLS LAST, "offset") AS prev_ms
  FROM sightings
)
SELECT machine_id, value, "timestamp", "offset" FROM sightings
