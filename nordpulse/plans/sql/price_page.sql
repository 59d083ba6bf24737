-- Rows 101..10100 of the archive ordered by hour_utc descending, then price_area.
WITH v AS (
  SELECT seq, price_area, spot_price_dkk, spot_price_eur,
         try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu,
         try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') AS hd
  FROM price_feed
  WHERE price_area IN ('DK1', 'DK2') AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
), a AS (
  SELECT * FROM v WHERE hu IS NOT NULL AND hd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hu, price_area ORDER BY seq) = 1
), n AS (
  SELECT row_number() OVER (ORDER BY hu DESC, price_area ASC) AS row_no, hu AS hour_utc, price_area,
         CAST(spot_price_dkk AS DOUBLE) AS spot_price_dkk, CAST(spot_price_eur AS DOUBLE) AS spot_price_eur
  FROM a
)
SELECT * FROM n WHERE row_no BETWEEN 101 AND 10100
