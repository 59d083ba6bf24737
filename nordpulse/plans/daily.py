"""Zone weather joined with spot prices: the daily report and the hourly training table.

Weather comes from the zone means of 10-minute windows; each window weighs
equally and a parameter's mean skips windows where it is null.  Prices come
from the deduplicated home-zone archive.  Both sides are aggregated to the
common grain before the join, so the join sees one row per zone and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.operators.nearest import nearest_targets
from nordpulse.plans.observations import (complete_station_rows, station_groups, used_features,
                                          zone_means)
from nordpulse.plans.prices import price_archive
from nordpulse.schemas import WEATHER_PARAMETERS
from nordpulse.session import work_dir
from nordpulse.sources.tables import read_table


def weather_by(zone_avg: DataFrame, period: Column, name: str) -> DataFrame:
    return (zone_avg.groupBy("zone", period.alias(name))
            .agg(F.count(F.lit(1)).alias("n_windows"), *[F.avg(p).alias(p) for p in WEATHER_PARAMETERS]))


def daily_report(zone_avg: DataFrame, archive: DataFrame) -> DataFrame:
    """Per zone and UTC day: mean weather over the day's windows and mean price."""
    weather = weather_by(zone_avg, F.to_date("window_start"), "day")
    prices = (archive.groupBy(F.col("price_area").alias("zone"), F.to_date("hour_utc").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("spot_price_eur").alias("price_eur")))
    return weather.join(prices, ["zone", "day"]).select(
        "zone", "day", "n_windows", *WEATHER_PARAMETERS, "n_hours", "price_eur")


def _zone_avg(spark: SparkSession, base: str) -> DataFrame:
    groups = station_groups(used_features(read_table(spark, base, "obs_features")))
    return zone_means(groups, read_table(spark, base, "stations"))


def daily_zone_weather_price(spark: SparkSession, base: str) -> DataFrame:
    """The average weather and spot price in each zone on each UTC day."""
    return daily_report(_zone_avg(spark, base), price_archive(read_table(spark, base, "price_feed")))


def hourly_training_rows(zone_avg: DataFrame, archive: DataFrame) -> DataFrame:
    """Per zone and UTC hour with a price: mean weather over the hour's windows and the price."""
    weather = weather_by(zone_avg, F.date_trunc("hour", "window_start"), "hour_utc")
    prices = archive.select(F.col("price_area").alias("zone"), "hour_utc",
                            F.col("spot_price_eur").alias("price_eur"))
    return weather.join(prices, ["zone", "hour_utc"]).select(
        "zone", "hour_utc", "n_windows", *WEATHER_PARAMETERS, "price_eur")


def write_training_table(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write the hourly training rows as Parquet for the model and return the written table.

    Fails if there is something at ``path``.
    """
    hourly_training_rows(_zone_avg(spark, base),
                         price_archive(read_table(spark, base, "price_feed"))).write.parquet(path)
    return spark.read.parquet(path)


def training_table(spark: SparkSession, base: str) -> DataFrame:
    """Hourly zone weather joined with the same zone's hourly spot price, as the model reads it."""
    return write_training_table(spark, base, f"{work_dir(spark, 'training_table')}/rows")


MUNICIPALITY_AVERAGES = ["temp_dry", "cloud_cover", "humidity", "wind_speed"]


def station_days(rows: DataFrame) -> DataFrame:
    """Complete station rows averaged per station and UTC day, with the station's position."""
    return (rows.groupBy("station_id", F.to_date("window_start").alias("day"))
            .agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"), F.count("*").alias("n_windows"),
                 *[F.avg(c).alias(c) for c in MUNICIPALITY_AVERAGES]))


def municipality_weather(reported: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per municipality and day, the weather at the nearest station that reported that day.

    ``reported`` has the columns of :func:`station_days`.  Stations and
    municipalities without a position are left out.
    """
    # One list of days, a few hundred per year, goes to every municipality.
    days = reported.agg(F.array_sort(F.collect_set("day"))).first()[0]
    wanted = (municipalities.select("muni_code", "lat", "lon")
              .withColumn("day", F.explode(F.array(*map(F.lit, days)).cast("array<date>"))))
    near = nearest_targets(wanted, "muni_code", reported, "station_id", same="day")
    return near.join(reported, ["day", "station_id"]).select(
        "muni_code", "day", "station_id", "distance_km", "n_windows", *MUNICIPALITY_AVERAGES)


def municipality_daily_weather(spark: SparkSession, base: str) -> DataFrame:
    """Observed daily weather of every municipality, from the nearest reporting station.

    The station days are stored once, so the observations are read once.
    """
    path = f"{work_dir(spark, 'municipality_daily_weather')}/station_days"
    station_days(complete_station_rows(spark, base)).write.parquet(path)
    return municipality_weather(spark.read.parquet(path), read_table(spark, base, "municipalities"))
