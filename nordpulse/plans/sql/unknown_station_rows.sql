-- Features of station ids missing from the registry, per id.
SELECT station_id, count(*) AS n_features,
       min(try_strptime(observed, '%Y-%m-%dT%H:%M:%SZ')) AS first_observed,
       max(try_strptime(observed, '%Y-%m-%dT%H:%M:%SZ')) AS last_observed
FROM obs_features
WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY station_id
