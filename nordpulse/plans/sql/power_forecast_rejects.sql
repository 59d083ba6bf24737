-- Power forecast rows missing a required field or with an unreadable slot time.
WITH v AS (
  SELECT seq, minutes5_utc, price_area, forecast_type,
         concat_ws(',',
           CASE WHEN try_strptime(minutes5_utc, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'minutes5_utc' END,
           CASE WHEN minutes5_dk IS NULL THEN 'minutes5_dk' END,
           CASE WHEN price_area IS NULL THEN 'price_area' END,
           CASE WHEN forecast_type IS NULL THEN 'forecast_type' END) AS reason
  FROM power_forecasts
)
SELECT * FROM v WHERE reason <> ''
