-- Deduplicated home-zone price archive: the smallest-seq valid fetch per UTC hour and zone.
WITH v AS (
  SELECT seq, hour_utc, price_area, spot_price_dkk, spot_price_eur,
         try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu,
         try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') AS hd
  FROM price_feed WHERE price_area IN ('DK1', 'DK2')
)
SELECT hu AS hour_utc, hd AS hour_dk, price_area,
       CAST(spot_price_dkk AS DOUBLE) AS spot_price_dkk, CAST(spot_price_eur AS DOUBLE) AS spot_price_eur,
       seq, hour_utc || '_' || price_area AS record_key
FROM v
WHERE hu IS NOT NULL AND hd IS NOT NULL AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hu, price_area ORDER BY seq) = 1
