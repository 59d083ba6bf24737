-- Training features converted from decimal-comma text, flagged when usable.
WITH n AS (
  SELECT sample_id, CASE WHEN regexp_full_match(replace(trim(regexp_replace(Temperature, '^\s+|\s+$', '', 'g')), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(trim(regexp_replace(Temperature, '^\s+|\s+$', '', 'g')), ',', '.') AS DOUBLE) END AS temperature, CASE WHEN regexp_full_match(replace(trim(regexp_replace(Wind, '^\s+|\s+$', '', 'g')), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(trim(regexp_replace(Wind, '^\s+|\s+$', '', 'g')), ',', '.') AS DOUBLE) END AS wind,
         CASE WHEN regexp_full_match(replace(trim(regexp_replace(Sunshine, '^\s+|\s+$', '', 'g')), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(trim(regexp_replace(Sunshine, '^\s+|\s+$', '', 'g')), ',', '.') AS DOUBLE) END AS sunshine, CASE WHEN regexp_full_match(replace(trim(regexp_replace(Rain, '^\s+|\s+$', '', 'g')), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(replace(trim(regexp_replace(Rain, '^\s+|\s+$', '', 'g')), ',', '.') AS DOUBLE) END AS rain, price
  FROM price_training
)
SELECT *, temperature IS NOT NULL AND wind IS NOT NULL AND sunshine IS NOT NULL AND rain IS NOT NULL
          AND price IS NOT NULL AS usable FROM n
