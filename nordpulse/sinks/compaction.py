"""Rewrite the small files of the landed message archive into few per topic and day.

The landing stream writes a file or more per batch, topic and day.  Compaction
copies the messages to a second archive in large files and never touches the
landed ones: they may expire once the second archive has their messages.  An
interrupted run leaves some messages uncopied, and the next run adds only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.operators.joins import broadcast_if_small
from nordpulse.sinks.archive import read_existing
from nordpulse.streaming.landing import KEYS

FOLDER = ["topic", "landing_date"]
# Files grow to about this size.
FILE_BYTES = 256 * 1024 * 1024


def folders(archive: DataFrame) -> DataFrame:
    """Messages, data files and bytes of every topic and day; reads no message columns."""
    return (archive.select(*FOLDER, F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.file_size").alias("size"))
            .groupBy(*FOLDER, "file", "size").count()
            .groupBy(*FOLDER).agg(F.sum("count").alias("messages"), F.count("*").alias("files"),
                                  F.sum("size").alias("bytes")))


def compact(spark: SparkSession, landed_path: str, compacted_path: str,
            file_bytes: int = FILE_BYTES) -> None:
    """Copy the messages that ``compacted_path`` lacks, in few files per topic and day.

    Only topics and days with new messages are read.  A folder gets no more
    files than the landed archive has for it.
    """
    landed = spark.read.parquet(landed_path)
    found = folders(landed)
    existing = read_existing(spark, compacted_path)
    if existing is not None:
        done = folders(existing).select(*FOLDER, F.col("messages").alias("copied"))
        found = (found.join(done, FOLDER, "left")
                 .where(F.col("messages") > F.coalesce("copied", F.lit(0))))
    wanted = F.least("files", F.ceil(F.col("bytes") / file_bytes))
    rows = landed.join(broadcast_if_small(found.select(*FOLDER, wanted.alias("_files"))), FOLDER)
    if existing is not None:
        rows = rows.join(existing.select(*KEYS), KEYS, "left_anti")
    (rows.withColumn("_file", F.pmod(F.xxhash64(*KEYS), "_files"))
     .repartition(*FOLDER, "_file").select(*landed.columns)
     .write.mode("append").partitionBy(*FOLDER).parquet(compacted_path))


def compaction_report(spark: SparkSession, landed_path: str, compacted_path: str) -> DataFrame:
    """What the compacted archive holds per topic and day, and the files before and after."""
    compacted = spark.read.parquet(compacted_path)
    held = compacted.groupBy(*FOLDER).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("msg_key").isNull()).alias("n_null_key"),
        F.count_if(F.col("msg_value").isNull()).alias("n_null_value"),
        F.coalesce(F.sum(F.octet_length("msg_value").cast("long")), F.lit(0)).alias("value_bytes"))
    before = folders(spark.read.parquet(landed_path)).select(*FOLDER, F.col("files").alias("files_before"))
    after = folders(compacted).select(*FOLDER, F.col("files").alias("files_after"))
    return held.join(before, FOLDER).join(after, FOLDER)
