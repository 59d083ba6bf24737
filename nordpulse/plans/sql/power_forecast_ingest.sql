-- First valid fetch per 5-minute slot, zone and forecast type.
WITH v AS (
  SELECT *, try_strptime(minutes5_utc, '%Y-%m-%dT%H:%M:%S') AS mu
  FROM power_forecasts
  WHERE minutes5_dk IS NOT NULL AND price_area IS NOT NULL AND forecast_type IS NOT NULL
)
SELECT mu AS minutes5_utc, try_strptime(minutes5_dk, '%Y-%m-%dT%H:%M:%S') AS minutes5_dk,
       price_area, forecast_type, forecast_day_ahead, forecast_5hour, forecast_1hour, forecast_current,
       try_strptime(timestamp_utc, '%Y-%m-%dT%H:%M:%S') AS timestamp_utc,
       try_strptime(timestamp_dk, '%Y-%m-%dT%H:%M:%S') AS timestamp_dk, seq,
       minutes5_utc || '_' || price_area || '_' || forecast_type AS record_key
FROM v WHERE mu IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mu, price_area, forecast_type ORDER BY seq) = 1
