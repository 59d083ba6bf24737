-- Home-zone feed rows failing validation, with the failing fields in order.
WITH v AS (
  SELECT seq, hour_utc, price_area,
         concat_ws(',',
           CASE WHEN try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'hour_utc' END,
           CASE WHEN try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'hour_dk' END,
           CASE WHEN spot_price_dkk IS NULL THEN 'spot_price_dkk' END,
           CASE WHEN spot_price_eur IS NULL THEN 'spot_price_eur' END) AS reason
  FROM price_feed WHERE price_area IN ('DK1', 'DK2')
)
SELECT seq, hour_utc, price_area, reason FROM v WHERE reason <> ''
