-- Valid station_obs JSON records as flat typed rows.
WITH m AS (
  SELECT partition_id, msg_offset, msg_value AS j FROM raw_messages
  WHERE topic = 'station_obs' AND msg_value IS NOT NULL AND json_valid(msg_value)
), o AS (SELECT * FROM m WHERE json_type(j) = 'OBJECT')
SELECT partition_id, msg_offset, j ->> '$.stationId' AS station_id, j ->> '$.energyGrid' AS zone,
       TRY_CAST(j ->> '$.coordinates[0]' AS DOUBLE) AS lat, TRY_CAST(j ->> '$.coordinates[1]' AS DOUBLE) AS lon,
       try_strptime(j ->> '$.properties.observed', '%Y-%m-%dT%H:%M:%SZ') AS observed,
       try_strptime(j ->> '$.properties.created', '%Y-%m-%dT%H:%M:%SZ') AS created,
       CAST(j ->> '$.values.temp_dry' AS DOUBLE) AS temp_dry,
       CAST(j ->> '$.values.cloud_cover' AS DOUBLE) AS cloud_cover,
       CAST(j ->> '$.values.humidity' AS DOUBLE) AS humidity,
       CAST(j ->> '$.values.wind_dir' AS DOUBLE) AS wind_dir,
       CAST(j ->> '$.values.wind_speed' AS DOUBLE) AS wind_speed
FROM o
WHERE coalesce(json_type(j, '$.stationId'), 'NULL') <> 'NULL'
  AND try_strptime(j ->> '$.properties.observed', '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
  AND json_type(j, '$.values.temp_dry') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.values.cloud_cover') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.values.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.values.wind_dir') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.values.wind_speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
