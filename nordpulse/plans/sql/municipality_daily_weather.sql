-- Per municipality and day, the mean weather of the nearest station with a complete window that day.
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
), d AS (
  SELECT s.station_id, CAST(w AS DATE) AS day, count(*) AS n_windows, avg(temp_dry) AS temp_dry,
         avg(cloud_cover) AS cloud_cover, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed,
         radians(any_value(s.coordinates[2])) AS lat, radians(any_value(s.coordinates[1])) AS lon
  FROM g JOIN stations s ON s.station_id = g.station_id
  WHERE temp_dry IS NOT NULL AND cloud_cover IS NOT NULL AND humidity IS NOT NULL
    AND wind_dir IS NOT NULL AND wind_speed IS NOT NULL AND len(s.coordinates) = 2
  GROUP BY s.station_id, CAST(w AS DATE)
), k AS (
  SELECT m.muni_code, d.*, 2 * 6371 * asin(sqrt(pow(sin((d.lat - radians(m.lat)) / 2), 2)
           + cos(radians(m.lat)) * cos(d.lat) * pow(sin((d.lon - radians(m.lon)) / 2), 2))) AS distance_km
  FROM municipalities m, d WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL
)
SELECT muni_code, day, station_id, distance_km, n_windows, temp_dry, cloud_cover, humidity, wind_speed
FROM k QUALIFY row_number() OVER (PARTITION BY muni_code, day ORDER BY distance_km, station_id) = 1
