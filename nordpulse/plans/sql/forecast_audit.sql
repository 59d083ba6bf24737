-- Status of every 3-hourly run from the first listed run to the current run.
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
), first AS (
  SELECT to_timestamp(floor(epoch(min(model_run)) / 10800) * 10800)::TIMESTAMPTZ AS f_tz FROM counts
), g AS (
  SELECT unnest(generate_series(timezone('UTC', f_tz), current_run, INTERVAL 3 HOUR)) AS model_run
  FROM first, bounds WHERE timezone('UTC', f_tz) <= current_run
)
SELECT g.model_run, coalesce(c.n_files, 0) AS n_files,
       CASE WHEN coalesce(c.n_files, 0) = 61 THEN 'complete' WHEN coalesce(c.n_files, 0) >= 1 THEN 'incomplete'
            ELSE 'missing' END AS status,
       (g.model_run < current_run AND coalesce(c.n_files, 0) >= 1)
         OR (g.model_run = current_run AND coalesce(c.n_files, 0) = 61) AS publishable,
       g.model_run < earliest AS expired
FROM g LEFT JOIN counts c USING (model_run), bounds
