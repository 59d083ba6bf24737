-- Missing hours of the two home zones' price archive, as requests of at most seven days.
WITH a AS (
  SELECT DISTINCT price_area, date_trunc('hour', try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S')) AS h
  FROM price_feed
  WHERE price_area IN ('DK1', 'DK2') AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL
    AND try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    AND try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
), every_hour AS (
  SELECT z.price_area, unnest(generate_series(r.lo, r.hi, INTERVAL 1 HOUR)) AS h
  FROM (SELECT min(h) AS lo, max(h) AS hi FROM a) r, (VALUES ('DK1'), ('DK2')) z(price_area)
), missing AS (
  SELECT price_area, h, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY price_area ORDER BY h) AS run
  FROM every_hour ANTI JOIN a USING (price_area, h)
), numbered AS (
  SELECT *, min(h) OVER g AS gap_start, max(h) OVER g + INTERVAL 1 HOUR AS gap_end
  FROM missing WINDOW g AS (PARTITION BY price_area, run)
)
SELECT price_area, min(h) AS request_start, max(h) + INTERVAL 1 HOUR AS request_end, count(*) AS n_hours,
       gap_start, gap_end
FROM numbered
GROUP BY price_area, gap_start, gap_end, (date_diff('hour', h, gap_end) - 1) // 168
