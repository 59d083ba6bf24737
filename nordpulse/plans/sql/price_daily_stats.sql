-- Daily price statistics per area over the local delivery day, on deduplicated rows of every area.
WITH v AS (
  SELECT seq, price_area, spot_price_eur,
         try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu,
         try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') AS hd
  FROM price_feed
  WHERE price_area IS NOT NULL AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
), a AS (
  SELECT * FROM v WHERE hu IS NOT NULL AND hd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hu, price_area ORDER BY seq) = 1
)
SELECT price_area, CAST(hd AS DATE) AS local_day, count(*) AS n_hours,
       min(CAST(spot_price_eur AS DOUBLE)) AS min_eur, max(CAST(spot_price_eur AS DOUBLE)) AS max_eur,
       avg(CAST(spot_price_eur AS DOUBLE)) AS mean_eur
FROM a GROUP BY price_area, CAST(hd AS DATE)
