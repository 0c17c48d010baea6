-- Each machine's last value of every state property at or before 2026-11-01 06:00 UTC.
SELECT machine_id, property, value, epoch_ms("timestamp") AS "timestamp", "offset"
FROM (SELECT DISTINCT * FROM machine_state)
WHERE "timestamp" IS NOT NULL AND "timestamp" <= 1793512800000
QUALIFY row_number() OVER (PARTITION BY machine_id, property ORDER BY "timestamp" DESC, "offset" DESC) = 1
