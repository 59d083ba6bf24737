-- Valid spot_price JSON records as typed rows.
WITH m AS (
  SELECT partition_id, msg_offset, msg_key, msg_value AS j FROM raw_messages
  WHERE topic = 'spot_price' AND msg_value IS NOT NULL AND json_valid(msg_value)
), o AS (SELECT * FROM m WHERE json_type(j) = 'OBJECT')
SELECT partition_id, msg_offset, msg_key,
       try_strptime(j ->> '$.HourUTC', '%Y-%m-%dT%H:%M:%S') AS hour_utc,
       try_strptime(j ->> '$.HourDK', '%Y-%m-%dT%H:%M:%S') AS hour_dk,
       j ->> '$.PriceArea' AS price_area,
       CAST(j ->> '$.SpotPriceDKK' AS DOUBLE) AS spot_price_dkk,
       CAST(j ->> '$.SpotPriceEUR' AS DOUBLE) AS spot_price_eur
FROM o
WHERE coalesce(json_type(j, '$.HourUTC'), 'NULL') <> 'NULL' AND coalesce(json_type(j, '$.HourDK'), 'NULL') <> 'NULL'
  AND coalesce(json_type(j, '$.PriceArea'), 'NULL') <> 'NULL'
  AND json_type(j, '$.SpotPriceDKK') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.SpotPriceEUR') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND try_strptime(j ->> '$.HourUTC', '%Y-%m-%dT%H:%M:%S') IS NOT NULL
