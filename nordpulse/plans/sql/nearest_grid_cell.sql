-- Per station, the grid cell with the smallest haversine distance (ties to the smallest cell_id).
WITH cells AS (
  SELECT cell_id, min(lat) AS lat, min(lon) AS lon FROM grid_values GROUP BY cell_id
), st AS (
  SELECT station_id, zone, coordinates[2] AS lat, coordinates[1] AS lon FROM stations WHERE len(coordinates) = 2
), near AS (
  SELECT st.station_id, c.cell_id, c.lat AS cell_lat, c.lon AS cell_lon,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(c.lat) - radians(st.lat)) / 2), 2) + cos(radians(st.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(st.lon)) / 2), 2)))) AS distance_km
  FROM st, cells c
  QUALIFY row_number() OVER (PARTITION BY st.station_id ORDER BY distance_km, c.cell_id) = 1
)
SELECT * FROM near
