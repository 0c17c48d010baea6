WITH bounds AS (
  SELECT epoch_ms(TIMESTAMP '2026-10-12') AS lo, epoch_ms(TIMESTAMP '2026-11-09') AS hi
), readings AS (
  SELECT DISTINCT machine_id, value, timestamp AS t, "offset" AS o FROM machine_values, bounds
  WHERE property = 'program' AND value IS NOT NULL AND value <> 'UNAVAILABLE' AND timestamp >= lo AND timestamp < hi
), starts AS (
  SELECT * FROM readings
  QUALIFY lag(value) OVER (PARTITION BY machine_id ORDER BY t, o) IS DISTINCT FROM value
), runs AS (
  SELECT *, coalesce(lead(t) OVER (PARTITION BY machine_id ORDER BY t, o), hi) AS e FROM starts, bounds
), states AS (
  SELECT DISTINCT machine_id, property, value, timestamp AS t, "offset" AS o FROM machine_state, bounds
  WHERE timestamp >= lo AND timestamp < hi
), active AS (
  SELECT machine_id, value, t, coalesce(lead(t) OVER (PARTITION BY machine_id ORDER BY t, o), hi) AS e
  FROM states, bounds WHERE property = 'execution'
), counters AS (
  SELECT machine_id, t, value::BIGINT AS n, lag(value::BIGINT) OVER (PARTITION BY machine_id ORDER BY t, o) AS p
  FROM states WHERE property = 'part_count' AND regexp_full_match(value, '[0-9]{1,9}')
), running AS (
  SELECT r.o, sum(least(a.e, r.e) - greatest(a.t, r.t)) AS ms
  FROM runs r JOIN active a ON a.machine_id = r.machine_id AND a.value = 'ACTIVE' AND a.t < r.e AND a.e > r.t
  GROUP BY r.o
), made AS (
  SELECT r.o, sum(CASE WHEN p IS NULL THEN 0 WHEN n < p THEN n ELSE n - p END) AS parts
  FROM runs r JOIN counters c ON c.machine_id = r.machine_id AND c.t >= r.t AND c.t < r.e
  GROUP BY r.o
)
SELECT r.o AS "offset", machine_id, value AS program, make_timestamp(t * 1000) AS run_start,
       make_timestamp(e * 1000) AS run_end, coalesce(ms, 0) / 1000.0 AS running_seconds,
       coalesce(parts, 0)::BIGINT AS parts
FROM runs r LEFT JOIN running USING (o) LEFT JOIN made USING (o)
