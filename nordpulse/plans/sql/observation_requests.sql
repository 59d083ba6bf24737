-- One latest-value request per station and weather parameter.
SELECT station_id, p AS parameter_id,
       'collections/observation/items?period=latest&parameterId=' || p || '&stationId=' || station_id AS request
FROM stations, (VALUES ('temp_dry'), ('cloud_cover'), ('humidity'), ('wind_dir'), ('wind_speed')) t(p)
