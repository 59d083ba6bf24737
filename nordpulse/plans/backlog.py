"""Consumer backlog: lag per partition from the landed log and the groups' commits.

A commit that is missing, null or negative counts as offset 0.  Lag never goes
below zero, so a commit past the end gives 0.  The summary keeps the rule that
only committed partitions count towards the total and reports the lag of
uncommitted partitions in its own column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.sources.tables import read_table


def end_offsets(messages: DataFrame) -> DataFrame:
    """Per topic and partition, the next offset to be written (largest landed + 1)."""
    return (messages.groupBy("topic", "partition_id")
            .agg((F.max("msg_offset") + 1).alias("end_offset")))


def lag_per_partition(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Lag per topic, consumer group and partition of the group's topic."""
    ends = end_offsets(messages)
    commits = commits.dropDuplicates(["topic", "consumer_group", "partition_id"])
    groups = commits.select("topic", "consumer_group").distinct()
    committed = F.when(F.col("c") >= 0, F.col("c")).otherwise(F.lit(0)).cast("bigint")
    rows = (ends.join(groups, "topic")
            .join(commits.withColumnRenamed("committed", "c"),
                  ["topic", "consumer_group", "partition_id"], "left")
            .withColumn("committed", committed))
    return rows.select("topic", "consumer_group", "partition_id", "end_offset", "committed",
                       F.greatest(F.lit(0), F.col("end_offset") - F.col("committed")).alias("lag"),
                       (F.col("committed") > 0).alias("has_commit"))


def partition_lag(spark: SparkSession, base: str) -> DataFrame:
    """Consumer lag per topic, group and partition."""
    return lag_per_partition(read_table(spark, base, "raw_messages"),
                             read_table(spark, base, "consumer_commits"))


def summary(lags: DataFrame) -> DataFrame:
    """Per topic and group: committed lag, lagging partitions and uncommitted lag."""
    counted = (F.col("committed") > 0) & (F.col("lag") > 0)
    return (lags.groupBy("topic", "consumer_group")
            .agg(F.count(F.lit(1)).alias("n_partitions"),
                 F.sum(F.when(counted, F.col("lag")).otherwise(0)).alias("total_lag"),
                 F.count_if(counted).alias("lagging_partitions"),
                 F.sum(F.when(F.col("committed") == 0, F.col("lag")).otherwise(0))
                 .alias("uncommitted_lag")))


def backlog_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total lag and lagging partitions per topic and group, uncommitted lag apart."""
    return summary(partition_lag(spark, base))
