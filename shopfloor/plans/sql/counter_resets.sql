-- Counter readings in plain digits that are lower than the machine's reading just before them.
WITH n AS (
  SELECT machine_id, "offset", "timestamp", TRY_CAST(value AS BIGINT) AS v FROM (
    SELECT DISTINCT machine_id, value, "timestamp", "offset" FROM machine_state WHERE property = 'part_count')
  WHERE "timestamp" IS NOT NULL AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
), p AS (SELECT *, lag(v) OVER (PARTITION BY machine_id ORDER BY "timestamp", "offset") AS prev_value FROM n)
SELECT machine_id, "offset", epoch_ms("timestamp") AS "timestamp", v AS value, prev_value FROM p WHERE v < prev_value
