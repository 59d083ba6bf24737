-- Horizon runs that cannot be published yet, flagging those after the newest listed run.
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
), latest AS (SELECT max(run) AS l FROM listed), g AS (
  SELECT unnest(generate_series(earliest, current_run, INTERVAL 3 HOUR)) AS model_run FROM bounds
), r AS (
  SELECT g.model_run, coalesce(c.n_files, 0) AS n_files FROM g LEFT JOIN counts c USING (model_run)
)
SELECT r.model_run, r.n_files, (l IS NULL OR r.model_run > l) AS after_latest
FROM r, latest, bounds
WHERE (r.model_run < current_run AND r.n_files = 0) OR (r.model_run = current_run AND r.n_files <> 61)
