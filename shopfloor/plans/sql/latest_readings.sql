-- Each machine's last usable reading of every sensor property at or before 2026-11-01 06:00 UTC.
SELECT machine_id, property, value, epoch_ms("timestamp") AS "timestamp", "offset"
FROM (SELECT DISTINCT * FROM machine_values)
WHERE "timestamp" IS NOT NULL AND "timestamp" <= 1793512800000 AND value IS NOT NULL AND value <> 'UNAVAILABLE'
QUALIFY row_number() OVER (PARTITION BY machine_id, property ORDER BY "timestamp" DESC, "offset" DESC) = 1
