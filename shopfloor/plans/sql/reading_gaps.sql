-- Gaps of more than 15 minutes between consecutive usable readings of one machine and property.
WITH r AS (
  SELECT DISTINCT machine_id, property, "timestamp", "offset" FROM machine_values
  WHERE value IS NOT NULL AND value <> 'UNAVAILABLE' AND "timestamp" IS NOT NULL
), p AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY machine_id, property ORDER BY "timestamp", "offset") AS prev FROM r
)
SELECT machine_id, property, epoch_ms(prev) AS gap_start, epoch_ms("timestamp") AS gap_end,
       ("timestamp" - prev) / 1000.0 AS gap_seconds, "offset"
FROM p WHERE "timestamp" - prev > 900000
