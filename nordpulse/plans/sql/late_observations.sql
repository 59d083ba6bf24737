-- Features delivered more than three hours after observation, per station and UTC day.
WITH d AS (
  SELECT station_id, try_strptime(observed, '%Y-%m-%dT%H:%M:%SZ') AS o,
         CAST(epoch(try_strptime(created, '%Y-%m-%dT%H:%M:%SZ'))
              - epoch(try_strptime(observed, '%Y-%m-%dT%H:%M:%SZ')) AS BIGINT) AS delay_s
  FROM obs_features
)
SELECT station_id, CAST(o AS DATE) AS day, count(*) AS n_features,
       count(*) FILTER (WHERE delay_s > 10800) AS n_late, max(delay_s) AS max_delay_s
FROM d WHERE delay_s IS NOT NULL
GROUP BY station_id, CAST(o AS DATE)
HAVING count(*) FILTER (WHERE delay_s > 10800) >= 1
