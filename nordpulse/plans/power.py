"""5-minute power production forecasts: validation, first-fetch dedup, revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.functions.text import record_key
from nordpulse.functions.timefmt import PLAIN, parse_utc_plain, parse_wall_clock
from nordpulse.operators.dedup import first_per_key
from nordpulse.plans.prices import price_archive
from nordpulse.sources.tables import read_table

FORECAST_FIELDS = ["forecast_day_ahead", "forecast_5hour", "forecast_1hour", "forecast_current"]
# Production types and the column that each feeds.
PRODUCTION = {"Solar": "solar_mw", "Offshore Wind": "offshore_mw", "Onshore Wind": "onshore_mw"}
KEY = ["minutes5_utc", "price_area", "forecast_type"]


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows with parsed slot time, rejected rows with reason)``.

    Only the slot, zone and type are required; optional values stay null.
    """
    utc = parse_utc_plain("minutes5_utc")
    reason = F.concat_ws(
        ",",
        F.when(utc.isNull(), F.lit("minutes5_utc")),
        F.when(F.col("minutes5_dk").isNull(), F.lit("minutes5_dk")),
        F.when(F.col("price_area").isNull(), F.lit("price_area")),
        F.when(F.col("forecast_type").isNull(), F.lit("forecast_type")))
    checked = feed.withColumn("slot_utc", utc).withColumn("reason", F.when(reason != "", reason))
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "seq", "minutes5_utc", "price_area", "forecast_type", "reason")
    return valid, rejects


def first_fetches(valid: DataFrame) -> DataFrame:
    """The smallest-``seq`` valid row per slot, zone and type, typed for the archive."""
    typed = (valid.withColumn("slot_dk", parse_wall_clock("minutes5_dk"))
             .withColumn("made_utc", parse_utc_plain("timestamp_utc"))
             .withColumn("made_dk", parse_wall_clock("timestamp_dk")))
    first = first_per_key(typed, ["slot_utc", "price_area", "forecast_type"], "seq",
                          ["slot_dk", *FORECAST_FIELDS, "made_utc", "made_dk"])
    # Valid slot texts parse strictly, so the text as given is the formatted instant.
    return first.select(
        F.col("slot_utc").alias("minutes5_utc"),
        F.col("slot_dk").alias("minutes5_dk"),
        "price_area", "forecast_type", *FORECAST_FIELDS,
        F.col("made_utc").alias("timestamp_utc"),
        F.col("made_dk").alias("timestamp_dk"),
        "seq",
        record_key(F.date_format("slot_utc", PLAIN), "price_area", "forecast_type").alias("record_key"))


def power_archive(feed: DataFrame) -> DataFrame:
    valid, _ = split_valid(feed)
    return first_fetches(valid)


def first_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """First valid fetch per 5-minute slot, zone and forecast type."""
    return power_archive(read_table(spark, base, "power_forecasts"))


def power_forecast_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Power forecast rows failing validation, with the failing required fields."""
    _, rejects = split_valid(read_table(spark, base, "power_forecasts"))
    return rejects


def revisions(archive: DataFrame) -> DataFrame:
    """Per zone, type and UTC day: slots, pairs and mean (absolute) revision
    from the day-ahead to the current forecast."""
    diff = F.col("forecast_current") - F.col("forecast_day_ahead")
    return (archive.groupBy("price_area", "forecast_type", F.to_date("minutes5_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_slots"),
                 F.count(diff).alias("n_pairs"),
                 F.avg(diff).alias("mean_revision"),
                 F.avg(F.abs(diff)).alias("mean_abs_revision")))


def power_forecast_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How much production forecasts move between day-ahead and the latest value."""
    return revisions(first_forecasts(spark, base))


def production_hours(archive: DataFrame, prices: DataFrame) -> DataFrame:
    """Per zone and hour: the mean day-ahead production of each type, and the price where there is one."""
    hours = (archive.where(F.col("forecast_type").isin(list(PRODUCTION)))
             .groupBy("price_area", F.date_trunc("hour", "minutes5_utc").alias("hour_utc"))
             .agg(F.count_distinct("minutes5_utc").alias("n_slots"),
                  *[F.avg(F.when(F.col("forecast_type") == kind, F.col("forecast_day_ahead"))).alias(name)
                    for kind, name in PRODUCTION.items()]))
    known = prices.select("price_area", "hour_utc", F.col("spot_price_eur").alias("price_eur"))
    return hours.join(known, ["price_area", "hour_utc"], "left")


def production_price_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hourly solar and wind forecasts beside the spot price of their zone."""
    return production_hours(first_forecasts(spark, base),
                            price_archive(read_table(spark, base, "price_feed"), zones=None))
