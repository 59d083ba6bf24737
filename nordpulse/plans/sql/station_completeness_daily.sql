-- Per known station and UTC day: windows reporting anything and windows with all five parameters.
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
  SELECT station_id, w, count(DISTINCT parameter_id) AS n_params
  FROM u WHERE station_id IN (SELECT station_id FROM stations)
  GROUP BY station_id, w
)
SELECT station_id, CAST(w AS DATE) AS day, count(*) AS windows_reported,
       count(*) FILTER (WHERE n_params = 5) AS windows_complete,
       count(*) FILTER (WHERE n_params = 5) / count(*) AS share_complete
FROM g GROUP BY station_id, CAST(w AS DATE)
