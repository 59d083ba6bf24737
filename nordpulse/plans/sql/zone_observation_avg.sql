-- Per zone and 10-minute window, the mean over the zone's stations of each parameter's last value.
WITH f AS (
  SELECT obs_id, poll_id, station_id, parameter_id, value,
         try_strptime(observed, '%Y-%m-%dT%H:%M:%SZ') AS o,
         try_strptime(created, '%Y-%m-%dT%H:%M:%SZ') AS c
  FROM obs_features
  WHERE parameter_id IN ('temp_dry', 'cloud_cover', 'humidity', 'wind_dir', 'wind_speed')
    AND value IS NOT NULL
), u AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, o) AS w FROM f WHERE o IS NOT NULL
), g AS (
  SELECT station_id, w, arg_min({'o': o, 'c': c}, obs_id) AS t,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'temp_dry') AS temp_dry,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'cloud_cover') AS cloud_cover,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'humidity') AS humidity,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'wind_dir') AS wind_dir,
         arg_max(value, obs_id) FILTER (WHERE parameter_id = 'wind_speed') AS wind_speed
  FROM u GROUP BY station_id, w
), z AS (
  SELECT s.zone, g.w AS window_start, count(*) AS n_stations,
         avg(temp_dry) AS temp_dry, avg(cloud_cover) AS cloud_cover, avg(humidity) AS humidity,
         avg(wind_dir) AS wind_dir, avg(wind_speed) AS wind_speed,
         avg(sin(radians(wind_dir))) AS ms, avg(cos(radians(wind_dir))) AS mc
  FROM g JOIN stations s ON s.station_id = g.station_id
  WHERE s.zone IS NOT NULL
  GROUP BY s.zone, g.w
)
SELECT zone, window_start, n_stations, temp_dry, cloud_cover, humidity, wind_dir,
       CASE WHEN sqrt(ms * ms + mc * mc) >= 1e-9 THEN
         CASE WHEN (CASE WHEN degrees(atan2(ms, mc)) < 0 THEN degrees(atan2(ms, mc)) + 360
                         ELSE degrees(atan2(ms, mc)) END) >= 360 THEN 0.0
              WHEN degrees(atan2(ms, mc)) < 0 THEN degrees(atan2(ms, mc)) + 360
              ELSE degrees(atan2(ms, mc)) END END AS wind_dir_circular,
       wind_speed, zone || '_' || strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS record_key
FROM z
