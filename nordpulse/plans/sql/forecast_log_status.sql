-- Run time, outcome and missing lead count of each matching forecast log line.
WITH l AS (
  SELECT partition_id, msg_offset, msg_value AS line,
         regexp_extract(msg_value, '^run (\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z): (.+?)(?: \| |$)', 1) AS t,
         regexp_extract(msg_value, '^run (\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z): (.+?)(?: \| |$)', 2) AS outcome
  FROM raw_messages WHERE topic = 'forecast_log' AND msg_value IS NOT NULL
    AND regexp_matches(msg_value, '^run (\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z): (.+?)(?: \| |$)')
)
SELECT partition_id, msg_offset, try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') AS model_run, outcome,
       CAST((length(line) - length(replace(line, 'missing lead', ''))) / 12 AS INTEGER) AS n_missing
FROM l WHERE try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
