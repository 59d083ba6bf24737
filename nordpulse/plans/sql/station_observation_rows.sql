-- One wide row per known station and complete 10-minute window; last arrival wins per parameter.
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
)
SELECT g.station_id, w AS window_start, t.o AS observed, t.c AS created,
       temp_dry, cloud_cover, humidity, wind_dir, wind_speed, s.zone,
       CASE WHEN len(s.coordinates) = 2 THEN s.coordinates[2] END AS lat,
       CASE WHEN len(s.coordinates) = 2 THEN s.coordinates[1] END AS lon,
       g.station_id || '_' || strftime(t.o, '%Y-%m-%dT%H:%M:%SZ') AS record_key
FROM g JOIN stations s ON s.station_id = g.station_id
WHERE temp_dry IS NOT NULL AND cloud_cover IS NOT NULL AND humidity IS NOT NULL
  AND wind_dir IS NOT NULL AND wind_speed IS NOT NULL
