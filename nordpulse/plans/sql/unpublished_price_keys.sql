-- Archive keys whose record key is not a landed spot_price message key.
WITH v AS (
  SELECT seq, hour_utc, price_area,
         try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu,
         try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') AS hd
  FROM price_feed
  WHERE price_area IN ('DK1', 'DK2') AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
), a AS (
  SELECT hour_utc || '_' || price_area AS record_key, hu AS hour_utc, price_area
  FROM v WHERE hu IS NOT NULL AND hd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hu, price_area ORDER BY seq) = 1
)
SELECT * FROM a
WHERE record_key NOT IN (SELECT msg_key FROM raw_messages WHERE topic = 'spot_price' AND msg_key IS NOT NULL)
