-- Distinct files of the publishable runs inside the 48-hour horizon, URL from the latest listing.
WITH clock AS (
  SELECT TIMESTAMP '2024-12-31 22:30:00' AS t
), b AS (
  SELECT to_timestamp(floor(epoch(t) / 10800) * 10800)::TIMESTAMPTZ AS cur_tz,
         to_timestamp(ceil((epoch(t) - 172800) / 10800) * 10800)::TIMESTAMPTZ AS early_tz
  FROM clock
), bounds AS (
  SELECT timezone('UTC', cur_tz) AS current_run, timezone('UTC', early_tz) AS earliest FROM b
), listed AS (
  SELECT file_id, try_strptime(model_run, '%Y-%m-%dT%H:%M:%SZ') AS run FROM forecast_files
), counts AS (
  SELECT run AS model_run, count(DISTINCT file_id) AS n_files FROM listed WHERE run IS NOT NULL GROUP BY run
), rows AS (
  SELECT f.*, try_strptime(model_run, '%Y-%m-%dT%H:%M:%SZ') AS r,
         try_strptime(valid_time, '%Y-%m-%dT%H:%M:%SZ') AS v
  FROM forecast_files f
), inh AS (
  SELECT rows.* FROM rows, bounds
  WHERE r IS NOT NULL AND v IS NOT NULL AND r >= earliest AND r <= current_run
), n AS (
  SELECT r, count(DISTINCT file_id) AS n_files FROM inh GROUP BY r
), ok AS (
  SELECT r FROM n, bounds
  WHERE (r < current_run AND n_files >= 1) OR (r = current_run AND n_files = 61)
), pf AS (
  SELECT file_id, url, r AS model_run, v AS valid_time FROM inh
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC, listing_id DESC) = 1
)
SELECT file_id, url, model_run, valid_time,
       CAST((epoch(valid_time) - epoch(model_run)) / 3600 AS INTEGER) AS lead_hours
FROM pf WHERE model_run IN (SELECT r FROM ok)
