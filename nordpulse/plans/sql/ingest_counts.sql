-- Per UTC fetch day: rows that were new keys, repeats, rejects or of other zones.
WITH v AS (
  SELECT seq, price_area, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
         try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') AS hu,
         price_area IN ('DK1', 'DK2') AS home,
         (try_strptime(hour_utc, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
          AND try_strptime(hour_dk, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
          AND spot_price_dkk IS NOT NULL AND spot_price_eur IS NOT NULL) AS ok
  FROM price_feed
), w AS (
  SELECT seq, min(seq) OVER (PARTITION BY hu, price_area) AS first_seq
  FROM v WHERE home AND ok
), c AS (
  SELECT v.fetch_day,
         CASE WHEN NOT coalesce(v.home, false) THEN 'other'
              WHEN NOT v.ok THEN 'rejected'
              WHEN w.first_seq = v.seq THEN 'new' ELSE 'repeat' END AS cls
  FROM v LEFT JOIN w USING (seq)
)
SELECT fetch_day, count(*) AS n_total, count(*) FILTER (WHERE cls = 'new') AS n_new,
       count(*) FILTER (WHERE cls = 'repeat') AS n_repeat,
       count(*) FILTER (WHERE cls = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE cls = 'other') AS n_other_zone
FROM c GROUP BY fetch_day
