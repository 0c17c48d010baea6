-- Rows that arrived after a later-timed row of the same machine, and by how much.
WITH s AS (SELECT DISTINCT machine_id, "timestamp", "offset" FROM machine_state WHERE "timestamp" IS NOT NULL),
v AS (SELECT DISTINCT machine_id, "timestamp", "offset" FROM machine_values WHERE "timestamp" IS NOT NULL),
seen AS (
  SELECT 'machine_state' AS table_name, *, max("timestamp") OVER (PARTITION BY machine_id ORDER BY "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM s
  UNION ALL
  SELECT 'machine_values' AS table_name, *, max("timestamp") OVER (PARTITION BY machine_id ORDER BY "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM v
)
SELECT table_name, machine_id, "offset", "timestamp", m - "timestamp" AS lateness_ms FROM seen WHERE m > "timestamp"
