-- Half-hour ticks of each counted punch (under 13 hours, 2026-10-26 to 2026-11-09) with New York labels.
WITH kept AS (
  SELECT id, employee_id, date_start, coalesce(date_stop, TIMESTAMPTZ '2026-11-09 00:00:00+00') AS e
  FROM timeclock_shifts
  WHERE epoch_us(coalesce(date_stop, TIMESTAMPTZ '2026-11-09 00:00:00+00')) - epoch_us(date_start) < 46800000000
    AND (date_stop IS NULL OR date_stop > TIMESTAMPTZ '2026-10-26 00:00:00+00')
    AND date_start < TIMESTAMPTZ '2026-11-09 00:00:00+00'
), rounded AS (
  SELECT id, employee_id, CAST(floor((epoch_us(date_start) + 500000) / 1000000) AS BIGINT) AS s,
         CAST(floor((epoch_us(e) + 500000) / 1000000) AS BIGINT) AS en FROM kept
), ticks AS (
  SELECT id, employee_id, tick, (tick // 1800) * 1800 AS snapped,
         timezone('America/New_York', to_timestamp((tick // 1800) * 1800)) AS label
  FROM (SELECT id, employee_id, unnest(generate_series(s, en, 1800)) AS tick FROM rounded WHERE en >= s)
)
SELECT * FROM ticks
