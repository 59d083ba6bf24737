-- Complete station rows as nested records with the nearest municipality's name.
WITH f AS (
  SELECT obs_id, station_id, parameter_id, value, try_strptime(observed, '%Y-%m-%dT%H:%M:%SZ') AS o,
         try_strptime(created, '%Y-%m-%dT%H:%M:%SZ') AS c
  FROM obs_features
  WHERE parameter_id IN ('temp_dry', 'cloud_cover', 'humidity', 'wind_dir', 'wind_speed') AND value IS NOT NULL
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
), st AS (
  SELECT station_id, zone, CASE WHEN len(coordinates) = 2 THEN coordinates[2] END AS lat,
         CASE WHEN len(coordinates) = 2 THEN coordinates[1] END AS lon
  FROM stations
), lab AS (
  SELECT st.station_id, m.name,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(m.lat) - radians(st.lat)) / 2), 2)
           + cos(radians(st.lat)) * cos(radians(m.lat)) * pow(sin((radians(m.lon) - radians(st.lon)) / 2), 2)))) AS d
  FROM st, municipalities m WHERE st.lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY st.station_id ORDER BY d, m.muni_code) = 1
)
SELECT g.station_id || '_' || strftime(t.o, '%Y-%m-%dT%H:%M:%SZ') AS key, g.station_id AS stationId,
       lab.name AS municipality, st.zone AS energyGrid, [st.lat, st.lon] AS coordinates,
       {'created': strftime(t.c, '%Y-%m-%dT%H:%M:%SZ'), 'observed': strftime(t.o, '%Y-%m-%dT%H:%M:%SZ')} AS properties,
       {'temp_dry': temp_dry, 'cloud_cover': cloud_cover, 'humidity': humidity, 'wind_dir': wind_dir,
        'wind_speed': wind_speed} AS "values"
FROM g JOIN st ON st.station_id = g.station_id LEFT JOIN lab ON lab.station_id = g.station_id
WHERE temp_dry IS NOT NULL AND cloud_cover IS NOT NULL AND humidity IS NOT NULL
  AND wind_dir IS NOT NULL AND wind_speed IS NOT NULL
