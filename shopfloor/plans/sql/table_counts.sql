-- Row counts of both raw telemetry tables, every delivered row included.
SELECT 'machine_state' AS table_name, count(*) AS count FROM machine_state
UNION ALL
SELECT 'machine_values' AS table_name, count(*) AS count FROM machine_values
