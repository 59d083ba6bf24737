-- Zone forecast error per zone and lead time against observed zone means at the valid time.
WITH cells AS (
  SELECT cell_id, min(lat) AS lat, min(lon) AS lon FROM grid_values GROUP BY cell_id
), st AS (
  SELECT station_id, zone, coordinates[2] AS lat, coordinates[1] AS lon FROM stations WHERE len(coordinates) = 2
), near AS (
  SELECT st.station_id, c.cell_id, c.lat AS cell_lat, c.lon AS cell_lon,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(c.lat) - radians(st.lat)) / 2), 2) + cos(radians(st.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(st.lon)) / 2), 2)))) AS distance_km
  FROM st, cells c
  QUALIFY row_number() OVER (PARTITION BY st.station_id ORDER BY distance_km, c.cell_id) = 1
), layers AS (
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
), sf AS (
  SELECT near.station_id, r.model_run, r.valid_time, r.lead_hours, near.cell_id, near.cell_lat, near.cell_lon,
         r.temp_dry, r.cloud_cover, r.specific_humidity, r.wind_dir, r.wind_speed,
         near.station_id || '_' || strftime(r.model_run, '%Y-%m-%dT%H:%M:%SZ') || '_'
           || strftime(r.valid_time, '%Y-%m-%dT%H:%M:%SZ') AS record_key
  FROM near JOIN rows r ON r.cell_id = near.cell_id
  WHERE r.temp_dry IS NOT NULL AND r.cloud_cover IS NOT NULL AND r.specific_humidity IS NOT NULL
    AND r.wind_dir IS NOT NULL AND r.wind_speed IS NOT NULL
), zf AS (
  SELECT st.zone, model_run, valid_time, lead_hours, avg(temp_dry) AS temp_dry, avg(wind_speed) AS wind_speed
  FROM sf JOIN st USING (station_id) WHERE st.zone IS NOT NULL
  GROUP BY st.zone, model_run, valid_time, lead_hours
), f AS (
  SELECT obs_id, station_id, parameter_id, value, try_strptime(observed, '%Y-%m-%dT%H:%M:%SZ') AS o,
         try_strptime(created, '%Y-%m-%dT%H:%M:%SZ') AS c
  FROM obs_features
  WHERE parameter_id IN ('temp_dry', 'cloud_cover', 'humidity', 'wind_dir', 'wind_speed') AND value IS NOT NULL
), u AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, o) AS w FROM f WHERE o IS NOT NULL
), g AS (
  SELECT station_id, w,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'temp_dry') AS temp_dry,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'cloud_cover') AS cloud_cover,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'humidity') AS humidity,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'wind_dir') AS wind_dir,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'wind_speed') AS wind_speed
  FROM u GROUP BY station_id, w
), zo AS (
  SELECT s.zone, g.w, avg(temp_dry) AS temp_dry, avg(wind_speed) AS wind_speed
  FROM g JOIN stations s ON s.station_id = g.station_id WHERE s.zone IS NOT NULL
  GROUP BY s.zone, g.w
)
SELECT zf.zone, zf.lead_hours, count(*) AS n_pairs,
       avg(abs(zf.temp_dry - zo.temp_dry)) AS temp_mae, avg(zf.temp_dry - zo.temp_dry) AS temp_bias,
       avg(abs(zf.wind_speed - zo.wind_speed)) AS wind_mae
FROM zf JOIN zo ON zf.zone = zo.zone AND zf.valid_time = zo.w
GROUP BY zf.zone, zf.lead_hours
