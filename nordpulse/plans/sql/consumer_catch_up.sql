WITH valid AS (
    SELECT DISTINCT topic, consumer_group, partition_id, greatest(coalesce(committed, 0), 0) AS committed
    FROM consumer_commits
), messages AS (
    SELECT DISTINCT topic, partition_id, msg_offset, msg_key IS NULL OR msg_value IS NULL AS skipped FROM raw_messages
), ends AS (
    SELECT topic, partition_id, max(msg_offset) + 1 AS end_offset FROM messages GROUP BY ALL
), wanted AS (
    SELECT e.*, g.consumer_group, coalesce(v.committed, 0) AS committed
    FROM ends e JOIN (SELECT DISTINCT topic, consumer_group FROM consumer_commits) g USING (topic)
    LEFT JOIN valid v USING (topic, consumer_group, partition_id)
)
SELECT w.topic, w.consumer_group, w.partition_id, w.committed,
       count(m.msg_offset) AS n_read, count(m.msg_offset) FILTER (m.skipped) AS n_skipped,
       count(m.msg_offset) FILTER (NOT m.skipped) AS n_archived, greatest(w.committed, w.end_offset) AS new_committed
FROM wanted w
LEFT JOIN messages m ON m.topic = w.topic AND m.partition_id = w.partition_id AND m.msg_offset >= w.committed
GROUP BY ALL
