-- Per readable model run: distinct files and listings, rows, declared count, first listing.
SELECT try_strptime(model_run, '%Y-%m-%dT%H:%M:%SZ') AS model_run, count(DISTINCT file_id) AS n_files,
       count(DISTINCT listing_id) AS n_listings, count(*) AS n_rows, max(declared_count) AS max_declared,
       timezone('UTC', min(listed_at)) AS first_listed_at, count(DISTINCT file_id) = 61 AS complete
FROM forecast_files
WHERE try_strptime(model_run, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
GROUP BY 1
