-- Per topic and group: committed lag, lagging partitions and uncommitted lag.
WITH ends AS (
  SELECT topic, partition_id, max(msg_offset) + 1 AS end_offset FROM raw_messages GROUP BY topic, partition_id
), cm AS (
  SELECT DISTINCT topic, consumer_group, partition_id, committed FROM consumer_commits
), groups AS (SELECT DISTINCT topic, consumer_group FROM consumer_commits), l AS (
  SELECT e.topic, g.consumer_group, e.partition_id, e.end_offset,
         CASE WHEN c.committed >= 0 THEN c.committed ELSE 0 END AS committed
  FROM ends e JOIN groups g ON g.topic = e.topic
  LEFT JOIN cm c ON c.topic = e.topic AND c.consumer_group = g.consumer_group AND c.partition_id = e.partition_id
), lag AS (
  SELECT *, greatest(0, end_offset - committed) AS lag, committed > 0 AS has_commit FROM l
)
SELECT topic, consumer_group, count(*) AS n_partitions,
       coalesce(sum(lag) FILTER (WHERE committed > 0 AND lag > 0), 0) AS total_lag,
       count(*) FILTER (WHERE committed > 0 AND lag > 0) AS lagging_partitions,
       coalesce(sum(lag) FILTER (WHERE committed = 0), 0) AS uncommitted_lag
FROM lag GROUP BY topic, consumer_group
