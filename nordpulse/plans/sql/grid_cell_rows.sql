-- One row per file and cell with Celsius, combined cloud cover, humidity and wind.
WITH layers AS (
  SELECT model_run, valid_time, cell_id, min(lat) AS lat, min(lon) AS lon,
    (arg_min(struct_pack(v := value), message_no) FILTER (WHERE layer = '2 metre temperature')).v AS tk,
    (arg_min(struct_pack(v := value), message_no) FILTER (WHERE layer = 'Low cloud cover')).v AS cl,
    (arg_min(struct_pack(v := value), message_no) FILTER (WHERE layer = 'Medium cloud cover')).v AS cm,
    (arg_min(struct_pack(v := value), message_no) FILTER (WHERE layer = 'High cloud cover')).v AS ch,
    (arg_min(struct_pack(v := value), message_no) FILTER (WHERE layer = '2 metre specific humidity')).v AS sh,
    (arg_min(struct_pack(v := value), message_no) FILTER (WHERE layer = '10 metre wind direction')).v AS wd,
    (arg_min(struct_pack(v := value), message_no) FILTER (WHERE layer = '10 metre wind speed')).v AS ws
  FROM grid_values
  WHERE layer IN ('2 metre temperature', 'Low cloud cover', 'Medium cloud cover', 'High cloud cover',
                  '2 metre specific humidity', '10 metre wind direction', '10 metre wind speed')
  GROUP BY model_run, valid_time, cell_id
), rows AS (
  SELECT timezone('UTC', model_run) AS model_run, timezone('UTC', valid_time) AS valid_time, cell_id, lat, lon,
         CAST((epoch(valid_time) - epoch(model_run)) / 3600 AS INTEGER) AS lead_hours,
         tk - 273.15 AS temp_dry, 100 * (1 - (1 - cl / 100) * (1 - cm / 100) * (1 - ch / 100)) AS cloud_cover,
         sh AS specific_humidity, wd AS wind_dir, ws AS wind_speed, tk, cl, cm, ch
  FROM layers
)
SELECT model_run, valid_time, cell_id, lat, lon, lead_hours, temp_dry, cloud_cover,
       specific_humidity, wind_dir, wind_speed
FROM rows
