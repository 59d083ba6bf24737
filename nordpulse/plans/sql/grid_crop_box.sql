-- Distinct cells inside the forecast box with their number of (run, valid time) slots.
SELECT cell_id, min(lat) AS lat, min(lon) AS lon, count(DISTINCT (model_run, valid_time)) AS n_slots
FROM grid_values
WHERE lat BETWEEN 54 AND 58 AND lon BETWEEN 7 AND 16
GROUP BY cell_id
