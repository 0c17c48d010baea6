-- Every 15 minutes, each machine's states and latest usable readings.
WITH rows AS (
  SELECT machine_id, 's.' || property AS k, value, "timestamp" AS t, "offset" AS o FROM machine_state WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT machine_id, CASE WHEN value <> 'UNAVAILABLE' THEN 'r.' || property END, value, "timestamp", "offset"
  FROM machine_values WHERE "timestamp" IS NOT NULL
), grid AS (SELECT epoch_ms(TIMESTAMP '2026-10-12') + n * 900000 AS g FROM range(1, 28 * 96 + 1) x(n))
SELECT machine_id, epoch_ms(g) AS at,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 's.execution'), 'v') AS execution,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 's.part_count'), 'v') AS part_count,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 's.controller_mode'), 'v') AS controller_mode,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 's.emergency_stop'), 'v') AS emergency_stop,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.spindle_speed'), 'v') AS spindle_speed,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.spindle_load'), 'v') AS spindle_load,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.path_feedrate'), 'v') AS path_feedrate,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.temperature'), 'v') AS temperature,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.x_pos'), 'v') AS x_pos,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.y_pos'), 'v') AS y_pos,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.z_pos'), 'v') AS z_pos,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.program'), 'v') AS program,
       struct_extract(arg_max({'v': value}, ROW(t, o)) FILTER (k = 'r.tool_number'), 'v') AS tool_number
FROM grid JOIN rows ON t <= g GROUP BY machine_id, g
