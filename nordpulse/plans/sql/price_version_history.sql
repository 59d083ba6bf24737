-- Every version of each hourly price, in fetch order, with the span in which it was known.
WITH v AS (
  SELECT try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu, price_area, seq, fetched_at,
         CAST(spot_price_dkk AS DOUBLE) AS dkk, CAST(spot_price_eur AS DOUBLE) AS eur
  FROM price_feed
  WHERE price_area IS NOT NULL AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
    AND try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    AND try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
), n AS (
  SELECT *, row_number() OVER k AS pos, count(*) OVER (PARTITION BY hu, price_area) AS total,
         lag(dkk) OVER k AS before_dkk, lag(eur) OVER k AS before_eur
  FROM v WINDOW k AS (PARTITION BY hu, price_area ORDER BY seq)
), b AS (SELECT * FROM n WHERE pos = 1 OR dkk <> before_dkk OR eur <> before_eur)
SELECT hu AS hour_utc, price_area, CAST(row_number() OVER k AS INTEGER) AS version_no,
       dkk AS spot_price_dkk, eur AS spot_price_eur, seq AS first_seq, fetched_at AS known_from,
       lead(fetched_at) OVER k AS known_to, coalesce(lead(pos) OVER k, total + 1) - pos AS n_fetches
FROM b WINDOW k AS (PARTITION BY hu, price_area ORDER BY seq)
