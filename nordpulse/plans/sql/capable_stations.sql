-- Stations with all five parameters inside latitude 54-58 and longitude 7-16.
SELECT station_id, coordinates[2] AS lat, coordinates[1] AS lon, zone
FROM stations
WHERE len(coordinates) = 2
  AND list_has_all(parameters, ['temp_dry', 'cloud_cover', 'humidity', 'wind_dir', 'wind_speed'])
  AND coordinates[2] BETWEEN 54 AND 58 AND coordinates[1] BETWEEN 7 AND 16
