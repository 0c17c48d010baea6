-- Machines with ACTIVE time and total ACTIVE seconds per 30-minute UTC bucket, 2026-10-12 to 2026-11-09.
WITH intervals AS (
  SELECT machine_id, value, epoch_ms("timestamp") AS "timestamp",
         CASE WHEN "timestamp" IS NOT NULL THEN epoch_ms(lead("timestamp") OVER (
           PARTITION BY machine_id, "timestamp" IS NULL ORDER BY "timestamp", "offset")) END AS next_timestamp,
         "offset"
  FROM (SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state WHERE property = 'execution')
), c AS (
  SELECT machine_id, epoch_us("timestamp") AS s0, coalesce(epoch_us(next_timestamp), 1794182400000000) AS e0
  FROM intervals WHERE value = 'ACTIVE' AND "timestamp" IS NOT NULL
), k AS (
  SELECT machine_id, greatest(s0, 1791763200000000) AS s, least(e0, 1794182400000000) AS e FROM c WHERE e0 > s0
), d AS (
  SELECT *, unnest(generate_series(s // 1800000000, (e - 1) // 1800000000)) AS b FROM k WHERE e > s
)
SELECT make_timestamptz(b * 1800000000) AS bucket_start, count(DISTINCT machine_id) AS machines,
       sum((least(e, (b + 1) * 1800000000) - greatest(s, b * 1800000000)) / 1e6) AS active_seconds
FROM d GROUP BY b
