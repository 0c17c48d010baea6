-- ACTIVE share of each machine's covered time per UTC day, 2026-10-12 to 2026-11-09.
WITH intervals AS (
  SELECT machine_id, value, epoch_ms("timestamp") AS "timestamp",
         CASE WHEN "timestamp" IS NOT NULL THEN epoch_ms(lead("timestamp") OVER (
           PARTITION BY machine_id, "timestamp" IS NULL ORDER BY "timestamp", "offset")) END AS next_timestamp,
         "offset"
  FROM (SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state WHERE property = 'execution')
), c AS (
  SELECT machine_id, value, epoch_us("timestamp") AS s0, coalesce(epoch_us(next_timestamp), 1794182400000000) AS e0
  FROM intervals WHERE "timestamp" IS NOT NULL
), k AS (
  SELECT machine_id, value, greatest(s0, 1791763200000000) AS s, least(e0, 1794182400000000) AS e
  FROM c WHERE e0 > s0
), d AS (
  SELECT *, unnest(generate_series(s // 86400000000, (e - 1) // 86400000000)) AS dd FROM k WHERE e > s
), durations AS (
  SELECT machine_id, value, CAST(DATE '1970-01-01' + CAST(dd AS INTEGER) AS DATE) AS day,
         sum((least(e, (dd + 1) * 86400000000) - greatest(s, dd * 86400000000)) / 1e6) AS seconds
  FROM d GROUP BY ALL HAVING sum((least(e, (dd + 1) * 86400000000) - greatest(s, dd * 86400000000))) > 0
)
SELECT machine_id, day, sum(CASE WHEN value = 'ACTIVE' THEN seconds ELSE 0 END) AS active_seconds,
       sum(seconds) AS covered_seconds,
       sum(CASE WHEN value = 'ACTIVE' THEN seconds ELSE 0 END) / sum(seconds) AS utilization
FROM durations GROUP BY ALL
