-- Day-ahead to current forecast revisions per zone, type and UTC day.
WITH v AS (
  SELECT *, try_strptime(minutes5_utc, '%Y-%m-%dT%H:%M:%S') AS mu
  FROM power_forecasts
  WHERE minutes5_dk IS NOT NULL AND price_area IS NOT NULL AND forecast_type IS NOT NULL
), a AS (
  SELECT * FROM v WHERE mu IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mu, price_area, forecast_type ORDER BY seq) = 1
)
SELECT price_area, forecast_type, CAST(mu AS DATE) AS day, count(*) AS n_slots,
       count(forecast_current - forecast_day_ahead) AS n_pairs,
       avg(forecast_current - forecast_day_ahead) AS mean_revision,
       avg(abs(forecast_current - forecast_day_ahead)) AS mean_abs_revision
FROM a GROUP BY price_area, forecast_type, CAST(mu AS DATE)
