-- Home-zone archive rows with 2024-10-26T00:00 <= hour_utc < 2024-10-28T00:00 (UTC).
WITH v AS (
  SELECT seq, price_area, spot_price_dkk, spot_price_eur,
         try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu,
         try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') AS hd
  FROM price_feed
  WHERE price_area IN ('DK1', 'DK2') AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
), a AS (
  SELECT * FROM v WHERE hu IS NOT NULL AND hd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hu, price_area ORDER BY seq) = 1
)
SELECT hu AS hour_utc, hd AS hour_dk, price_area, CAST(spot_price_dkk AS DOUBLE) AS spot_price_dkk,
       CAST(spot_price_eur AS DOUBLE) AS spot_price_eur, seq
FROM a WHERE hu >= TIMESTAMP '2024-10-26 00:00:00' AND hu < TIMESTAMP '2024-10-28 00:00:00'
