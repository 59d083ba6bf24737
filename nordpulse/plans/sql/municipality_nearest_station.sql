-- Per municipality, the nearest station (ties to the smallest station_id).
WITH st AS (
  SELECT station_id, coordinates[2] AS lat, coordinates[1] AS lon FROM stations WHERE len(coordinates) = 2
)
SELECT m.muni_code, m.name, st.station_id, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(st.lat) - radians(m.lat)) / 2), 2) + cos(radians(m.lat)) * cos(radians(st.lat)) * pow(sin((radians(st.lon) - radians(m.lon)) / 2), 2)))) AS distance_km
FROM municipalities m, st
QUALIFY row_number() OVER (PARTITION BY m.muni_code ORDER BY distance_km, st.station_id) = 1
