-- Hourly means of the day-ahead solar and wind forecasts beside the zone's spot price.
WITH f AS (
  SELECT *, try_strptime(minutes5_utc, '%Y-%m-%dT%H:%M:%S') AS mu FROM power_forecasts
  WHERE minutes5_dk IS NOT NULL AND price_area IS NOT NULL
    AND forecast_type IN ('Solar', 'Offshore Wind', 'Onshore Wind')
), a AS (
  SELECT * FROM f WHERE mu IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mu, price_area, forecast_type ORDER BY seq) = 1
), h AS (
  SELECT price_area, date_trunc('hour', mu) AS hour_utc, count(DISTINCT mu) AS n_slots,
         avg(forecast_day_ahead) FILTER (WHERE forecast_type = 'Solar') AS solar_mw,
         avg(forecast_day_ahead) FILTER (WHERE forecast_type = 'Offshore Wind') AS offshore_mw,
         avg(forecast_day_ahead) FILTER (WHERE forecast_type = 'Onshore Wind') AS onshore_mw
  FROM a GROUP BY ALL
), p AS (
  SELECT price_area, try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu, spot_price_eur
  FROM price_feed
  WHERE spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
    AND try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    AND try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hu, price_area ORDER BY seq) = 1
)
SELECT h.price_area, h.hour_utc, n_slots, solar_mw, offshore_mw, onshore_mw,
       CAST(spot_price_eur AS DOUBLE) AS price_eur
FROM h LEFT JOIN p ON h.price_area = p.price_area AND h.hour_utc = p.hu
