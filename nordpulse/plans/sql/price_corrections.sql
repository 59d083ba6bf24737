-- Hour-zone keys whose valid fetches disagree on the price pair.
WITH v AS (
  SELECT * FROM price_feed
  WHERE hour_utc IS NOT NULL AND hour_dk IS NOT NULL AND price_area IS NOT NULL
    AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
), versions AS (
  SELECT hour_utc, price_area, count(*) AS n_versions
  FROM (SELECT DISTINCT hour_utc, price_area, spot_price_dkk, spot_price_eur FROM v)
  GROUP BY hour_utc, price_area
), k AS (
  SELECT hour_utc, price_area, count(*) AS n_fetches,
         arg_min(CAST(spot_price_eur AS DOUBLE), seq) AS first_eur,
         arg_max(CAST(spot_price_eur AS DOUBLE), seq) AS last_eur,
         max(CAST(spot_price_eur AS DOUBLE)) - min(CAST(spot_price_eur AS DOUBLE)) AS max_abs_change
  FROM v GROUP BY hour_utc, price_area
)
SELECT k.hour_utc, k.price_area, n_fetches, n_versions, first_eur, last_eur, max_abs_change
FROM k JOIN versions USING (hour_utc, price_area) WHERE n_versions >= 2
