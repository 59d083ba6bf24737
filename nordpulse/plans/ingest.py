"""Generic dataset ingestion: validate, keep the first fetch per key, archive, publish.

A ``DatasetSpec`` describes one feed: its declared schema, how rows are
validated, how the first fetch per key is shaped, the archive's key and
partition columns and the record published per new key.  The same spec
drives the batch backfill (``ingest``) and the live stream
(``nordpulse.streaming.ingest``); both append only keys the archive lacks,
so a rerun or a replayed micro-batch adds nothing.  Archived rows, published
records and rejects are one commit: a job that stops halfway has done nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from nordpulse import schemas
from nordpulse.plans import power, prices, topics
from nordpulse.session import work_dir
from nordpulse.sinks.commits import Batch, read_committed
from nordpulse.sinks.topics import records
from nordpulse.sources.tables import read_table


@dataclass(frozen=True)
class DatasetSpec:
    """Everything the ingest job needs to know about one feed."""

    name: str
    table: str
    schema: StructType
    split_valid: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    first_fetches: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    time_column: str
    topic: str
    to_records: Callable[[DataFrame], DataFrame]
    filters: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    reject_key: str = "seq"

    def select(self, feed: DataFrame) -> DataFrame:
        """The feed's rows that have one of the allowed values in every filtered column."""
        for column, allowed in self.filters.items():
            feed = feed.where(F.col(column).isin(*allowed))
        return feed

    def partition_column(self, df: DataFrame) -> DataFrame:
        """Archive partition: the UTC month of the key's time (``yyyy-MM``)."""
        return df.withColumn("part_month", F.date_format(self.time_column, "yyyy-MM"))

    def schemas(self, spark: SparkSession) -> tuple[StructType, StructType]:
        """The columns of the archive and of the rejects."""
        valid, rejects = self.split_valid(spark.createDataFrame([], self.schema))
        return self.partition_column(self.first_fetches(valid)).schema, rejects.schema


PRICES = DatasetSpec(
    name="spot_prices", table="price_feed", schema=schemas.PRICE_FEED,
    split_valid=lambda feed: prices.split_valid(feed),
    first_fetches=lambda valid: prices.archive_rows(valid).drop("fetched_at"),
    keys=("hour_utc", "price_area"), time_column="hour_utc", topic="spot_price",
    to_records=topics.price_records, filters={"price_area": schemas.HOME_ZONES},
)

POWER_FORECASTS = DatasetSpec(
    name="power_forecasts", table="power_forecasts", schema=schemas.POWER_FORECASTS,
    split_valid=power.split_valid, first_fetches=power.first_fetches,
    keys=("minutes5_utc", "price_area", "forecast_type"), time_column="minutes5_utc",
    topic="power_forecast", to_records=lambda rows: records(
        rows, "record_key", ["minutes5_utc", "minutes5_dk", "price_area", "forecast_type",
                             *power.FORECAST_FIELDS]),
)

SPECS = {spec.name: spec for spec in (PRICES, POWER_FORECASTS)}


PUBLISHED = StructType([StructField(name, StringType()) for name in ("topic", "key", "value")])
SENT = StructType([StructField("sent", StringType()), StructField("records", LongType())])


class Counts(NamedTuple):
    """Rows of one ingest: new keys, valid rows of known keys, and new rejects."""

    new: int
    repeated: int
    rejected: int


def archived(spark: SparkSession, spec: DatasetSpec, root: str) -> DataFrame:
    """The archive below ``root``; no rows before the first ingest."""
    return read_committed(spark, root, "archive", spec.schemas(spark)[0]).drop("batch", "part_month")


def rejected(spark: SparkSession, spec: DatasetSpec, root: str) -> DataFrame:
    """The rejected rows below ``root``, each once, with the reason."""
    return read_committed(spark, root, "rejects", spec.schemas(spark)[1]).drop("batch")


def published(spark: SparkSession, root: str) -> DataFrame:
    """The topic records of all archived keys: ``topic``, ``key``, ``value`` and ``batch``."""
    return read_committed(spark, root, "published", PUBLISHED)


def archive_batch(spec: DatasetSpec, feed: DataFrame, root: str) -> Counts:
    """Validate and dedup ``feed`` and add what is new to the tables below ``root``.

    The archive gains the keys it lacks, ``published`` a topic record for each
    of them, and ``rejects`` each rejected row once, all in one commit.  Rows
    are counted while they are written.
    """
    spark = feed.sparkSession
    archive_schema, reject_schema = spec.schemas(spark)
    valid, rejects = spec.split_valid(spec.select(feed))
    seen = Observation()
    first = spec.partition_column(spec.first_fetches(
        valid.observe(seen, F.count(F.lit(1)).alias("rows")))).persist()
    batch = Batch(spark, root)
    try:
        # A feed covers few months, and only their known keys are read.
        months = [row[0] for row in first.select("part_month").distinct().collect()]
        known = read_committed(spark, root, "archive", archive_schema).where(F.col("part_month").isin(months))
        new = batch.write("archive", first.join(known.select(*spec.keys), list(spec.keys), "left_anti"),
                          ["part_month"])
    finally:
        first.unpersist()
    if new:
        batch.write("published", spec.to_records(batch.written("archive")).select(
            F.lit(spec.topic).alias("topic"), "key", F.col("value").cast("string").alias("value")))
    old_rejects = read_committed(spark, root, "rejects", reject_schema).select(spec.reject_key)
    n_rejected = batch.write("rejects", rejects.join(old_rejects, spec.reject_key, "left_anti"))
    if new or n_rejected:
        batch.commit()
    # Without any valid row the plan may skip the step that counts them.
    return Counts(new, seen.get.get("rows", 0) - new if months else 0, n_rejected)


def forward(spark: SparkSession, root: str, send: Callable[[DataFrame], None]) -> int:
    """Send the published records that have not been sent yet, for instance to a broker.

    ``send`` receives ``topic``, ``key`` and ``value``.  A stop after sending
    and before the commit sends the records again, so none is ever lost.
    Returns the number of records.
    """
    sent = read_committed(spark, root, "sent", SENT).select(F.col("sent").alias("batch"))
    due = published(spark, root).join(sent, "batch", "left_anti")
    counts = due.groupBy(F.col("batch").alias("sent")).agg(F.count(F.lit(1)).alias("records")).persist()
    try:
        total = counts.agg(F.sum("records")).first()[0] or 0
        if total:
            # Only the batches counted here, should another be committed meanwhile.
            send(due.join(counts.select(F.col("sent").alias("batch")), "batch", "left_semi").drop("batch"))
            batch = Batch(spark, root)
            batch.write("sent", counts.coalesce(1))
            batch.commit()
        return total
    finally:
        counts.unpersist()


def ingest(spark: SparkSession, spec: DatasetSpec, base: str, root: str) -> DataFrame:
    """Backfill one dataset from its table below ``base`` into the tables below ``root``.

    Returns one summary row: the dataset, new keys, repeated rows, new rejects
    and the size of the archive.
    """
    counts = archive_batch(spec, read_table(spark, base, spec.table), root)
    return spark.createDataFrame([(spec.name, *counts, archived(spark, spec, root).count(), f"{root}/archive")],
                                 "dataset string, new_keys bigint, repeated bigint, rejected bigint, "
                                 "archive_rows bigint, archive_path string")


def dataset_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Run the generic ingest for the price feed and the power forecasts."""
    root = work_dir(spark, "dataset_ingest")
    return reduce(DataFrame.unionByName, [ingest(spark, spec, base, f"{root}/{spec.name}")
                                          for spec in SPECS.values()])


def _archive(spark: SparkSession, spec: DatasetSpec, base: str) -> DataFrame:
    root = work_dir(spark, spec.name)
    archive_batch(spec, read_table(spark, base, spec.table), root)
    return archived(spark, spec, root)


def price_backfill_archive(spark: SparkSession, base: str) -> DataFrame:
    """The price feed ingested into an archive of the two home zones, and the archive read back."""
    return _archive(spark, PRICES, base)


def power_forecast_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The power forecasts ingested into an archive, one row per slot, zone and type, and read back."""
    return _archive(spark, POWER_FORECASTS, base)
