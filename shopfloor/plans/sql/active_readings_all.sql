-- Every usable reading (whole seconds) inside an ACTIVE interval of its machine; open ends close at 2026-11-09.
WITH intervals AS (
  SELECT machine_id, value, epoch_ms("timestamp") AS "timestamp",
         CASE WHEN "timestamp" IS NOT NULL THEN epoch_ms(lead("timestamp") OVER (
           PARTITION BY machine_id, "timestamp" IS NULL ORDER BY "timestamp", "offset")) END AS next_timestamp,
         "offset"
  FROM (SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state WHERE property = 'execution')
), readings AS (
  SELECT DISTINCT machine_id, property, value, "timestamp", "offset" FROM machine_values
  WHERE value IS NOT NULL AND value <> 'UNAVAILABLE' AND "timestamp" IS NOT NULL
), active AS (
  SELECT machine_id, "offset" AS interval_offset, "timestamp" AS interval_start,
         coalesce(next_timestamp, epoch_ms(1794182400000)) AS interval_end
  FROM intervals WHERE value = 'ACTIVE' AND "timestamp" IS NOT NULL
), tagged AS (
  SELECT r.machine_id, r.property, r.value, epoch_ms((r."timestamp" // 1000) * 1000) AS "timestamp",
         r."offset", a.interval_offset, a.interval_start
  FROM readings r LEFT JOIN active a ON r.machine_id = a.machine_id
   AND epoch_ms((r."timestamp" // 1000) * 1000) >= a.interval_start
   AND epoch_ms((r."timestamp" // 1000) * 1000) < a.interval_end
)
SELECT * FROM tagged WHERE interval_offset IS NOT NULL
