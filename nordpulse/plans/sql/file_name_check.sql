-- Per file name, the run and valid time it encodes and whether every listing agrees.
WITH v AS (
  SELECT file_id,
         try_strptime(split_part(file_id, '_', 4), '%Y-%m-%dT%H%M%SZ') AS rn,
         try_strptime(regexp_replace(split_part(file_id, '_', 5), '\.grib$', ''), '%Y-%m-%dT%H%M%SZ') AS vn,
         try_strptime(model_run, '%Y-%m-%dT%H:%M:%SZ') AS r,
         try_strptime(valid_time, '%Y-%m-%dT%H:%M:%SZ') AS t
  FROM forecast_files
)
SELECT file_id, min(rn) AS run_from_name, min(vn) AS valid_from_name,
       bool_and(coalesce(r = rn AND t = vn, false)) AS name_matches
FROM v GROUP BY file_id
