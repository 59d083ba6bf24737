-- Per zone and UTC day: mean zone weather over the day's windows joined with the mean archived price.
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
), d AS (
  SELECT zone, CAST(window_start AS DATE) AS day, count(*) AS n_windows,
         avg(temp_dry) AS temp_dry, avg(cloud_cover) AS cloud_cover, avg(humidity) AS humidity,
         avg(wind_dir) AS wind_dir, avg(wind_speed) AS wind_speed
  FROM z GROUP BY zone, CAST(window_start AS DATE)
), pv AS (
  SELECT seq, price_area, spot_price_eur,
         try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu,
         try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') AS hd
  FROM price_feed
  WHERE price_area IN ('DK1', 'DK2') AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
), pa AS (
  SELECT * FROM pv WHERE hu IS NOT NULL AND hd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hu, price_area ORDER BY seq) = 1
), p AS (
  SELECT price_area AS zone, CAST(hu AS DATE) AS day, count(*) AS n_hours,
         avg(CAST(spot_price_eur AS DOUBLE)) AS price_eur
  FROM pa GROUP BY price_area, CAST(hu AS DATE)
)
SELECT d.zone, d.day, n_windows, temp_dry, cloud_cover, humidity, wind_dir, wind_speed, n_hours, price_eur
FROM d JOIN p ON d.zone = p.zone AND d.day = p.day
