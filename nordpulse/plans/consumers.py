"""Bring consumer groups up to date with their topics.

Every group archives the messages it has not read yet.  Archived messages and
the group's new offsets are one commit, so after a stop at any point a rerun
leaves each message in the archive once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from nordpulse.operators.joins import broadcast_if_small
from nordpulse.plans.backlog import lag_per_partition
from nordpulse.schemas import CONSUMER_COMMITS, RAW_MESSAGES
from nordpulse.session import work_dir
from nordpulse.sinks.commits import Batch, read_committed
from nordpulse.sources.tables import read_table

KEYS = ["topic", "consumer_group", "partition_id"]
COUNTS = ["n_read", "n_skipped", "n_archived"]
OFFSETS = StructType([*(f for f in CONSUMER_COMMITS.fields if f.name in KEYS), *(
    StructField(name, LongType()) for name in ("committed", *COUNTS, "new_committed"))])
ARCHIVED = StructType([StructField("consumer_group", StringType()), *RAW_MESSAGES.fields])


def current_commits(spark: SparkSession, commits: DataFrame, root: str) -> DataFrame:
    """The offset of each group and partition: the largest in ``commits`` and the catch-ups below ``root``."""
    caught_up = read_committed(spark, root, "offsets", OFFSETS)
    return (commits.select(*KEYS, "committed")
            .unionByName(caught_up.select(*KEYS, F.col("new_committed").alias("committed")))
            .groupBy(*KEYS).agg(F.max("committed").alias("committed")))


def catch_up(spark: SparkSession, messages: DataFrame, commits: DataFrame, root: str) -> DataFrame:
    """Archive every group's unread messages below ``root`` and return its new offsets.

    A message without key or value is read but not archived; a message that is
    there more than once counts as one.  A missing, null or negative commit
    starts at offset 0, and one past the end stays.
    """
    batch = Batch(spark, root)
    lags = lag_per_partition(messages, current_commits(spark, commits, root)).persist()
    try:
        unread = (messages.join(broadcast_if_small(lags.select(*KEYS, "committed")), ["topic", "partition_id"])
                  .where(F.col("msg_offset") >= F.col("committed"))
                  .dropDuplicates([*KEYS, "msg_offset"]))
        complete = F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()
        batch.write("messages", unread.where(complete).select(*ARCHIVED.fieldNames()), ["topic", "consumer_group"])
        counts = unread.groupBy(*KEYS).agg(F.count("*").alias("n_read"), F.count_if(~complete).alias("n_skipped"))
        number = {name: F.coalesce(name, F.lit(0)) for name in ("n_read", "n_skipped")}
        batch.write("offsets", lags.join(counts, KEYS, "left").select(
            *KEYS, "committed", *[column.alias(name) for name, column in number.items()],
            (number["n_read"] - number["n_skipped"]).alias("n_archived"),
            F.greatest("committed", "end_offset").alias("new_committed")).coalesce(1))
        batch.commit()
    finally:
        lags.unpersist()
    return read_committed(spark, root, "offsets", OFFSETS).where(F.col("batch") == batch.name).drop("batch")


def archived_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that each consumer group has archived."""
    return read_committed(spark, root, "messages", ARCHIVED).drop("batch")


def consumer_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """Every consumer group brought up to date: what it read, archived and committed."""
    return catch_up(spark, read_table(spark, base, "raw_messages"), read_table(spark, base, "consumer_commits"),
                    work_dir(spark, "consumer_catch_up"))
