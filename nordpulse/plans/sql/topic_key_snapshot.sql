-- Distinct non-null keys of the forecast_urls topic.
SELECT msg_key, count(*) AS n_messages, timezone('UTC', max(msg_time)) AS last_msg_time
FROM raw_messages WHERE topic = 'forecast_urls' AND msg_key IS NOT NULL GROUP BY msg_key
