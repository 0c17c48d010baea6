-- Per table, machine and property: rows, UNAVAILABLE sentinels, null values and usable rows.
WITH u AS (
  SELECT 'machine_state' AS table_name, * FROM (SELECT DISTINCT * FROM machine_state)
  UNION ALL
  SELECT 'machine_values' AS table_name, * FROM (SELECT DISTINCT * FROM machine_values)
)
SELECT table_name, machine_id, property, count(*) AS readings,
       count(*) FILTER (WHERE value = 'UNAVAILABLE') AS unavailable,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) - count(*) FILTER (WHERE value = 'UNAVAILABLE') - count(*) FILTER (WHERE value IS NULL) AS usable
FROM u GROUP BY ALL
