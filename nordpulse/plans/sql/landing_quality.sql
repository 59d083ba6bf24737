-- Per topic and partition: counts, null keys and values, offset range, out-of-order arrivals.
WITH p AS (
  SELECT *, lag(msg_time) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS prev_time
  FROM raw_messages
)
SELECT topic, partition_id, count(*) AS n_messages, count(*) FILTER (WHERE msg_key IS NULL) AS n_null_key,
       count(*) FILTER (WHERE msg_value IS NULL) AS n_null_value, min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset, count(*) FILTER (WHERE msg_time < prev_time) AS n_out_of_order
FROM p GROUP BY topic, partition_id
