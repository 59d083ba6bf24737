-- Scoring messages: decimal-comma features as numbers and a completeness flag.
WITH m AS (
  SELECT partition_id, msg_offset, msg_value AS j FROM raw_messages
  WHERE topic = 'weather_input' AND msg_value IS NOT NULL AND json_valid(msg_value)
), o AS (SELECT * FROM m WHERE json_type(j) = 'OBJECT'), n AS (
  SELECT partition_id, msg_offset,
         CASE WHEN regexp_full_match(replace(trim(regexp_replace((j ->> '$.Temperature'), '^\s+|\s+$', '', 'g')), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(trim(regexp_replace((j ->> '$.Temperature'), '^\s+|\s+$', '', 'g')), ',', '.') AS DOUBLE) END AS temperature,
         CASE WHEN regexp_full_match(replace(trim(regexp_replace((j ->> '$.Wind'), '^\s+|\s+$', '', 'g')), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(trim(regexp_replace((j ->> '$.Wind'), '^\s+|\s+$', '', 'g')), ',', '.') AS DOUBLE) END AS wind,
         CASE WHEN regexp_full_match(replace(trim(regexp_replace((j ->> '$.Sunshine'), '^\s+|\s+$', '', 'g')), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(trim(regexp_replace((j ->> '$.Sunshine'), '^\s+|\s+$', '', 'g')), ',', '.') AS DOUBLE) END AS sunshine,
         CASE WHEN regexp_full_match(replace(trim(regexp_replace((j ->> '$.Rain'), '^\s+|\s+$', '', 'g')), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(trim(regexp_replace((j ->> '$.Rain'), '^\s+|\s+$', '', 'g')), ',', '.') AS DOUBLE) END AS rain
  FROM o
)
SELECT *, temperature IS NOT NULL AND wind IS NOT NULL AND sunshine IS NOT NULL AND rain IS NOT NULL AS valid FROM n
