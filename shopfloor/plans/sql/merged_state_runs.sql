-- Runs of consecutive equal execution states per machine.
WITH intervals AS (
  SELECT machine_id, value, epoch_ms("timestamp") AS "timestamp",
         CASE WHEN "timestamp" IS NOT NULL THEN epoch_ms(lead("timestamp") OVER (
           PARTITION BY machine_id, "timestamp" IS NULL ORDER BY "timestamp", "offset")) END AS next_timestamp,
         "offset"
  FROM (SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state WHERE property = 'execution')
), t AS (SELECT * FROM intervals WHERE "timestamp" IS NOT NULL),
f AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND (lag(value) OVER w IS NOT DISTINCT FROM value) THEN 0 ELSE 1 END AS st
  FROM t WINDOW w AS (PARTITION BY machine_id ORDER BY "timestamp", "offset")
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY machine_id ORDER BY "timestamp", "offset" ROWS UNBOUNDED PRECEDING) AS run FROM f
)
SELECT machine_id, first(value ORDER BY "timestamp", "offset") AS value,
       first("timestamp" ORDER BY "timestamp", "offset") AS run_start,
       last(next_timestamp ORDER BY "timestamp", "offset") AS run_end, count(*) AS intervals,
       first("offset" ORDER BY "timestamp", "offset") AS first_offset
FROM g GROUP BY machine_id, run
