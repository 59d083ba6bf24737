"""Publishable record shapes: nested ``values``/``properties`` structs keyed for a topic.

Every field of a published record is required, so records are built only
from rows whose fields are all present; times are ``yyyy-MM-ddTHH:mm:ssZ``
text and coordinates are always ``[lat, lon]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.functions.text import record_key
from nordpulse.functions.timefmt import format_utc_z
from nordpulse.operators.joins import broadcast_if_small
from nordpulse.plans.geo import station_labels
from nordpulse.plans.observations import station_groups, station_rows, used_features, zone_means
from nordpulse.schemas import WEATHER_PARAMETERS
from nordpulse.sources.tables import read_table


def values_struct() -> F.Column:
    return F.struct(*[F.col(p) for p in WEATHER_PARAMETERS]).alias("values")


def zone_records(zone_avg: DataFrame) -> DataFrame:
    """Zone means as ``key, energyGrid, observed, values``; records with a null mean are left out."""
    complete = zone_avg
    for p in WEATHER_PARAMETERS:
        complete = complete.where(F.col(p).isNotNull())
    observed = format_utc_z("window_start")
    return complete.select(record_key("zone", observed).alias("key"),
                           F.col("zone").alias("energyGrid"), observed.alias("observed"),
                           values_struct())


def zone_wire_records(spark: SparkSession, base: str) -> DataFrame:
    """The zone observation averages as nested records for publishing."""
    groups = station_groups(used_features(read_table(spark, base, "obs_features")))
    return zone_records(zone_means(groups, read_table(spark, base, "stations")))


def station_records(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Complete station rows as nested records with the nearest municipality's name."""
    names = broadcast_if_small(labels.select("station_id", F.col("name").alias("municipality")))
    observed = format_utc_z("observed")
    return (rows.join(names, "station_id", "left")
            .select(record_key("station_id", observed).alias("key"),
                    F.col("station_id").alias("stationId"), "municipality",
                    F.col("zone").alias("energyGrid"),
                    F.array("lat", "lon").alias("coordinates"),
                    F.struct(format_utc_z("created").alias("created"),
                             observed.alias("observed")).alias("properties"),
                    values_struct()))


def observation_wire_records(spark: SparkSession, base: str) -> DataFrame:
    """Complete station rows shaped as nested records for publishing."""
    stations = read_table(spark, base, "stations")
    groups = station_groups(used_features(read_table(spark, base, "obs_features")))
    labels = station_labels(stations, read_table(spark, base, "municipalities"))
    return station_records(station_rows(groups, stations), labels)
