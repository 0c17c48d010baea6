-- Each alarm with the state it was raised in, the next resumption and the running time lost.
WITH x AS (
  SELECT DISTINCT machine_id, value, "timestamp" AS t, "offset" AS o FROM machine_state
  WHERE property = 'execution' AND "timestamp" IS NOT NULL
), i AS (
  SELECT *, lead(t) OVER w AS e,
         CASE WHEN row_number() OVER w > 1 AND lag(value) OVER w IS NOT DISTINCT FROM value THEN 0 ELSE 1 END AS st
  FROM x WINDOW w AS (PARTITION BY machine_id ORDER BY t, o)
), n AS (SELECT *, sum(st) OVER (PARTITION BY machine_id ORDER BY t, o ROWS UNBOUNDED PRECEDING) AS run FROM i),
r AS (
  SELECT machine_id, any_value(value) AS value, min(t) AS s,
         CASE WHEN count(*) = count(e) THEN max(e) END AS e
  FROM n GROUP BY machine_id, run
), a AS (
  SELECT DISTINCT machine_id, value AS alarm, "timestamp" AS t, "offset" FROM machine_state
  WHERE property = 'alarm' AND value <> 'UNAVAILABLE' AND "timestamp" IS NOT NULL
), b AS (
  SELECT a.*, (SELECT max(r.value) FROM r WHERE r.machine_id = a.machine_id AND r.s <= a.t AND (r.e IS NULL OR a.t < r.e)) AS state,
         (SELECT min(r.s) FROM r WHERE r.machine_id = a.machine_id AND r.value = 'ACTIVE' AND r.s > a.t) AS resumed
  FROM a
)
SELECT "offset", machine_id, alarm, epoch_ms(t) AS raised_at, state, epoch_ms(resumed) AS resumed_at,
       (resumed - t - (SELECT coalesce(sum(greatest(least(coalesce(r.e, resumed), resumed) - greatest(r.s, b.t), 0)), 0) FROM r
                       WHERE r.machine_id = b.machine_id AND r.value = 'ACTIVE')) / 1000.0::DOUBLE AS lost_seconds
FROM b
