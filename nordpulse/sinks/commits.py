"""Several tables that change together, in one commit.

A batch writes its rows of every table below a folder of its own.  Then one
file is added to the log, which names the batch; storage shows it as a whole or
not at all.  Readers take only batches in the log, so a job that stops between
its writes has changed nothing, and running it again neither repeats nor loses
a row.  One job at a time may write below a root.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nordpulse.operators.joins import broadcast_if_small
from nordpulse.sinks.archive import append_rows, read_or_empty

LOG = "batch string, label string, committed_at timestamp"


class Batch:
    """Rows that become visible together when the batch is committed.

    ``label`` says what the batch was made of, such as the number of a
    micro-batch, so that a replay can be told from new work.
    """

    def __init__(self, spark: SparkSession, root: str, label: str = "") -> None:
        self.spark, self.root, self.label, self.name = spark, root, label, f"b{uuid.uuid4().hex}"

    def write(self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write rows of ``table``, which nobody sees yet; returns their number."""
        return append_rows(rows.withColumn("batch", F.lit(self.name)), f"{self.root}/{table}", ["batch", *partition_by])

    def written(self, table: str) -> DataFrame:
        """The rows that this batch has written to ``table``."""
        return self.spark.read.parquet(f"{self.root}/{table}").where(F.col("batch") == self.name).drop("batch")

    def commit(self) -> None:
        """Show everything the batch has written."""
        entry = self.spark.createDataFrame([(self.name, self.label)], "batch string, label string")
        entry.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            f"{self.root}/log")


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The log: ``batch``, ``label`` and ``committed_at``."""
    return read_or_empty(spark, f"{root}/log", LOG)


def is_committed(spark: SparkSession, root: str, label: str) -> bool:
    """Whether a batch with this label is in the log."""
    return not commits(spark, root).where(F.col("label") == label).isEmpty()


def read_committed(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """The rows of ``table`` from committed batches, with their ``batch``.

    ``schema`` holds the columns to return while nothing has been written.
    """
    rows = read_or_empty(spark, f"{root}/{table}", StructType([*schema.fields, StructField("batch", StringType())]))
    return rows.join(broadcast_if_small(commits(spark, root).select("batch")), "batch", "left_semi").select(
        *schema.fieldNames(), "batch")
