-- Per file, layer and cell, the value of the smallest message number for the seven needed layers.
SELECT timezone('UTC', model_run) AS model_run, timezone('UTC', valid_time) AS valid_time, layer, cell_id,
       message_no, value
FROM grid_values
WHERE layer IN ('2 metre temperature', 'Low cloud cover', 'Medium cloud cover', 'High cloud cover',
                '2 metre specific humidity', '10 metre wind direction', '10 metre wind speed')
QUALIFY row_number() OVER (PARTITION BY model_run, valid_time, layer, cell_id ORDER BY message_no) = 1
