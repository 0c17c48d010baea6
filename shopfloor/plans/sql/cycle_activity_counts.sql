-- For each complete part cycle, the number of ACTIVE intervals begun strictly inside it.
WITH intervals AS (
  SELECT machine_id, value, epoch_ms("timestamp") AS "timestamp",
         CASE WHEN "timestamp" IS NOT NULL THEN epoch_ms(lead("timestamp") OVER (
           PARTITION BY machine_id, "timestamp" IS NULL ORDER BY "timestamp", "offset")) END AS next_timestamp,
         "offset"
  FROM (SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state WHERE property = 'execution')
), counts AS (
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
SELECT c."offset", c.machine_id, c.value AS part_count, epoch_ms(c.t_ms) AS part_count_timestamp,
       epoch_ms(c.prev_ms) AS part_count_prev_timestamp, count(b."offset") AS active_starts
FROM cycles c LEFT JOIN intervals b ON c.machine_id = b.machine_id AND b.value = 'ACTIVE'
 AND b."timestamp" > epoch_ms(c.prev_ms) AND b."timestamp" < epoch_ms(c.t_ms)
WHERE c.t_ms IS NOT NULL AND c.prev_ms IS NOT NULL
GROUP BY ALL
