-- Offsets delivered more than once per table, with the number of copies.
SELECT 'machine_state' AS table_name, "offset", any_value(machine_id) AS machine_id, count(*) AS copies
FROM machine_state GROUP BY "offset" HAVING count(*) >= 2
UNION ALL
SELECT 'machine_values' AS table_name, "offset", any_value(machine_id) AS machine_id, count(*) AS copies
FROM machine_values GROUP BY "offset" HAVING count(*) >= 2
