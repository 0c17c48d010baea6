-- ACTIVE time of every tool on every machine, by comparing tool spans with ACTIVE intervals.
WITH tr AS (
  SELECT DISTINCT machine_id, value AS tool, "timestamp" AS raw, "offset" AS o FROM machine_values
  WHERE property = 'tool_number' AND value <> 'UNAVAILABLE' AND "timestamp" IS NOT NULL
), t AS (
  SELECT *, raw - raw % 1000 AS s, lead(raw - raw % 1000) OVER w AS e,
         lag(tool) OVER w IS DISTINCT FROM tool AS mount
  FROM tr WINDOW w AS (PARTITION BY machine_id ORDER BY raw, o)
), i AS (
  SELECT machine_id, value, t AS s, lead(t) OVER (PARTITION BY machine_id ORDER BY t, o) AS e
  FROM (SELECT DISTINCT machine_id, value, "timestamp" AS t, "offset" AS o FROM machine_state
        WHERE property = 'execution' AND "timestamp" IS NOT NULL)
), b AS (SELECT epoch_ms(TIMESTAMP '2026-10-12') AS lo, epoch_ms(TIMESTAMP '2026-11-09') AS hi),
used AS (
  SELECT t.machine_id, t.tool,
         sum(greatest(least(coalesce(t.e, hi), coalesce(i.e, hi), hi) - greatest(t.s, i.s, lo), 0)) AS ms
  FROM t JOIN i ON t.machine_id = i.machine_id AND i.value = 'ACTIVE', b GROUP BY ALL
)
SELECT m.machine_id, m.tool, coalesce(ms, 0) / 1000.0::DOUBLE AS active_seconds, mounts
FROM (SELECT machine_id, tool, count(*) FILTER (mount) AS mounts FROM t GROUP BY ALL) m
LEFT JOIN used USING (machine_id, tool)
