-- Readings (whole seconds) inside each machine's twenty most recent ACTIVE intervals; open ends close at 2026-11-09.
WITH intervals AS (
  SELECT machine_id, value, epoch_ms("timestamp") AS "timestamp",
         CASE WHEN "timestamp" IS NOT NULL THEN epoch_ms(lead("timestamp") OVER (
           PARTITION BY machine_id, "timestamp" IS NULL ORDER BY "timestamp", "offset")) END AS next_timestamp,
         "offset"
  FROM (SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state WHERE property = 'execution')
), top AS (
  SELECT machine_id, "timestamp", coalesce(next_timestamp, epoch_ms(1794182400000)) AS end_ts,
         dense_rank() OVER (PARTITION BY machine_id ORDER BY "timestamp" DESC NULLS FIRST) AS r
  FROM intervals WHERE value = 'ACTIVE'
  QUALIFY r <= 20
), readings AS (
  SELECT DISTINCT machine_id, property, value, "timestamp", "offset" FROM machine_values
  WHERE value IS NOT NULL AND value <> 'UNAVAILABLE'
)
SELECT d.machine_id, d.property, d.value, epoch_ms((d."timestamp" // 1000) * 1000) AS "timestamp", d."offset",
       CAST(t.r AS INTEGER) AS r
FROM readings d JOIN top t ON d.machine_id = t.machine_id
 AND epoch_ms((d."timestamp" // 1000) * 1000) >= t."timestamp"
 AND epoch_ms((d."timestamp" // 1000) * 1000) < t.end_ts
