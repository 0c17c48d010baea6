-- Each machine's nine most recent distinct ACTIVE start times, ties kept, null first.
WITH intervals AS (
  SELECT machine_id, value, epoch_ms("timestamp") AS "timestamp",
         CASE WHEN "timestamp" IS NOT NULL THEN epoch_ms(lead("timestamp") OVER (
           PARTITION BY machine_id, "timestamp" IS NULL ORDER BY "timestamp", "offset")) END AS next_timestamp,
         "offset"
  FROM (SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state WHERE property = 'execution')
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY machine_id ORDER BY "timestamp" DESC NULLS FIRST) AS INTEGER) AS r
FROM intervals WHERE value = 'ACTIVE'
QUALIFY r <= 9
