-- Runs from max(newest listed run + 3 h, horizon start) to the current run, with their file counts.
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
), latest AS (SELECT max(run) AS l FROM listed), first AS (
  SELECT CASE WHEN l IS NULL THEN earliest ELSE greatest(l + INTERVAL 3 HOUR, earliest) END AS f, current_run
  FROM latest, bounds
), g AS (
  SELECT unnest(generate_series(f, current_run, INTERVAL 3 HOUR)) AS model_run FROM first WHERE f <= current_run
)
SELECT g.model_run, coalesce(c.n_files, 0) AS n_files FROM g LEFT JOIN counts c USING (model_run)
