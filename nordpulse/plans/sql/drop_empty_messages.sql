-- Messages that have both a key and a value.
SELECT topic, partition_id, msg_offset, msg_key, msg_value FROM raw_messages
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
