-- Hourly DK2 minus DK1 price where both zones have an archived price.
WITH v AS (
  SELECT seq, price_area, spot_price_eur,
         try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu,
         try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') AS hd
  FROM price_feed
  WHERE price_area IN ('DK1', 'DK2') AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
), a AS (
  SELECT * FROM v WHERE hu IS NOT NULL AND hd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hu, price_area ORDER BY seq) = 1
), p AS (
  SELECT hu AS hour_utc,
         max(CASE WHEN price_area = 'DK1' THEN CAST(spot_price_eur AS DOUBLE) END) AS dk1_eur,
         max(CASE WHEN price_area = 'DK2' THEN CAST(spot_price_eur AS DOUBLE) END) AS dk2_eur
  FROM a GROUP BY hu
)
SELECT hour_utc, dk1_eur, dk2_eur, dk2_eur - dk1_eur AS spread_eur
FROM p WHERE dk1_eur IS NOT NULL AND dk2_eur IS NOT NULL
