"""Reading typed records from a topic and publishing keyed records to one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.plans.prices import price_archive
from nordpulse.schemas import SPOT_PRICE_RECORD
from nordpulse.session import work_dir
from nordpulse.sinks.topics import records, write_records_to_files
from nordpulse.sources.tables import read_table
from nordpulse.sources.topics import decode, from_positions, landed_topic

PRICE_FIELDS = ["hour_utc", "hour_dk", "price_area", "spot_price_dkk", "spot_price_eur"]


def typed_records(log: DataFrame, topic: str, starting: str = "earliest",
                  commits: DataFrame | None = None, group: str | None = None) -> DataFrame:
    """Spot price records of ``topic`` decoded with their schema, from a starting position."""
    recs = decode(from_positions(landed_topic(log, topic), starting, commits, group), SPOT_PRICE_RECORD)
    return recs.select("partition", "offset", F.col("key").cast("string").alias("key"),
                       "timestamp", "record.*",
                       F.col("record").isNotNull().alias("decoded"))


def topic_record_read(spark: SparkSession, base: str) -> DataFrame:
    """The spot price topic read from the earliest offset and decoded."""
    return typed_records(read_table(spark, base, "raw_messages"), "spot_price")


def price_records(archive: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Archive rows as topic records keyed by record key; optionally with a partition by that key."""
    partition = None
    if n_partitions:
        partition = F.pmod(F.hash("record_key"), F.lit(n_partitions))
    return records(archive.withColumn("hour_utc", F.date_format("hour_utc", "yyyy-MM-dd'T'HH:mm:ss"))
                   .withColumn("hour_dk", F.date_format("hour_dk", "yyyy-MM-dd'T'HH:mm:ss")),
                   "record_key",
                   [F.col("hour_utc").alias("HourUTC"), F.col("hour_dk").alias("HourDK"),
                    F.col("price_area").alias("PriceArea"),
                    F.col("spot_price_dkk").alias("SpotPriceDKK"),
                    F.col("spot_price_eur").alias("SpotPriceEUR")],
                   partition=partition)


def keyed_record_publish(spark: SparkSession, base: str, n_partitions: int = 6) -> DataFrame:
    """Publish the price archive as keyed JSON records, spread over the partitions by key.

    Lands the records as Parquet (no broker here); ``sinks.topics.publish``
    sends the same DataFrame through the Kafka sink with lz4, acks=all and
    retries.
    """
    out = f"{work_dir(spark, 'keyed_record_publish')}/spot_price"
    recs = price_records(price_archive(read_table(spark, base, "price_feed")), n_partitions)
    write_records_to_files(recs, out, "spot_price")
    return spark.read.parquet(out)
