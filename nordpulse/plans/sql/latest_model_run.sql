-- The newest run encoded in the file names and its number of distinct files.
WITH r AS (
  SELECT try_strptime(split_part(file_id, '_', 4), '%Y-%m-%dT%H%M%SZ') AS run, file_id FROM forecast_files
), m AS (SELECT max(run) AS latest FROM r)
SELECT m.latest AS latest_model_run,
       CASE WHEN m.latest IS NOT NULL THEN (SELECT count(DISTINCT file_id) FROM r WHERE r.run = m.latest) END AS n_files
FROM m
