-- Per station, the nearest municipality's code, name and zone (ties to the smallest muni_code).
WITH st AS (
  SELECT station_id, zone, coordinates[2] AS lat, coordinates[1] AS lon FROM stations WHERE len(coordinates) = 2
)
SELECT st.station_id, m.muni_code, m.name, m.zone, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(m.lat) - radians(st.lat)) / 2), 2) + cos(radians(st.lat)) * cos(radians(m.lat)) * pow(sin((radians(m.lon) - radians(st.lon)) / 2), 2)))) AS distance_km,
       CASE WHEN st.zone IS NOT NULL THEN st.zone = m.zone END AS zone_agrees
FROM st, municipalities m
QUALIFY row_number() OVER (PARTITION BY st.station_id ORDER BY distance_km, m.muni_code) = 1
