WITH delivered AS (
  SELECT DISTINCT 'machine_state' AS table_name, machine_id, timestamp, "offset" FROM machine_state
  UNION ALL
  SELECT DISTINCT 'machine_values', machine_id, timestamp, "offset" FROM machine_values
), judged AS (
  SELECT *, timestamp IS NOT NULL AND timestamp BETWEEN epoch_ms(TIMESTAMP '2001-01-01')
                                                    AND epoch_ms(TIMESTAMP '2026-11-09') AS sound
  FROM delivered
), reached AS (
  SELECT *, max(CASE WHEN sound THEN timestamp END) OVER (
    PARTITION BY table_name, machine_id ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS repaired
  FROM judged
)
SELECT table_name, "offset", machine_id, timestamp, repaired AS repaired_timestamp FROM reached WHERE NOT sound
