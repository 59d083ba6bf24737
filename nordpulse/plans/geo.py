"""Places: capable stations, grid cells and nearest-neighbour lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.functions.geo import FORECAST_BOX, geojson_lat, geojson_lon, in_box
from nordpulse.operators.nearest import nearest_targets
from nordpulse.plans.observations import station_attributes
from nordpulse.schemas import WEATHER_PARAMETERS
from nordpulse.sources.tables import read_table


def capable(stations: DataFrame, parameters=WEATHER_PARAMETERS, box=FORECAST_BOX) -> DataFrame:
    """Stations offering every required parameter and lying inside the box."""
    required = F.array(*[F.lit(p) for p in parameters])
    lat, lon = geojson_lat("coordinates"), geojson_lon("coordinates")
    return (stations.where(F.size(F.array_except(required, F.col("parameters"))) == 0)
            .select("station_id", lat.alias("lat"), lon.alias("lon"), "zone")
            .where(in_box("lat", "lon", **box)))


def capable_stations(spark: SparkSession, base: str) -> DataFrame:
    """Registry stations with all five parameters inside the forecast box."""
    return capable(read_table(spark, base, "stations"))


def grid_cells(grid: DataFrame) -> DataFrame:
    """Distinct cells of the decoded grid; a cell's position is fixed."""
    return grid.groupBy("cell_id").agg(F.min("lat").alias("lat"), F.min("lon").alias("lon"))


def nearest_cells(stations: DataFrame, cells: DataFrame) -> DataFrame:
    """Per station, the nearest grid cell (ties to the smallest cell_id)."""
    near = nearest_targets(station_attributes(stations), "station_id", cells, "cell_id")
    return near.select("station_id", "cell_id", F.col("t_lat").alias("cell_lat"),
                       F.col("t_lon").alias("cell_lon"), "distance_km")


def nearest_grid_cell(spark: SparkSession, base: str) -> DataFrame:
    """For every registered station, the nearest forecast grid cell and its distance."""
    return nearest_cells(read_table(spark, base, "stations"),
                         grid_cells(read_table(spark, base, "grid_values")))


def municipality_stations(municipalities: DataFrame, stations: DataFrame) -> DataFrame:
    """Per municipality, the nearest station (ties to the smallest station_id)."""
    near = nearest_targets(municipalities, "muni_code", station_attributes(stations), "station_id")
    names = municipalities.select("muni_code", "name")
    return near.join(names, "muni_code").select("muni_code", "name", "station_id", "distance_km")


def municipality_nearest_station(spark: SparkSession, base: str) -> DataFrame:
    """For every municipality, the nearest registered station."""
    return municipality_stations(read_table(spark, base, "municipalities"),
                                 read_table(spark, base, "stations"))


def station_labels(stations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per station, the nearest municipality's code, name and zone, and whether zones agree."""
    attrs = station_attributes(stations)
    near = nearest_targets(attrs, "station_id", municipalities, "muni_code")
    munis = municipalities.select("muni_code", "name", F.col("zone").alias("muni_zone"))
    own = attrs.select("station_id", F.col("zone").alias("own_zone"))
    return (near.join(munis, "muni_code").join(own, "station_id")
            .select("station_id", "muni_code", "name", F.col("muni_zone").alias("zone"),
                    "distance_km",
                    F.when(F.col("own_zone").isNotNull(),
                           F.col("own_zone") == F.col("muni_zone")).alias("zone_agrees")))


def station_municipality_labels(spark: SparkSession, base: str) -> DataFrame:
    """Label every station with its nearest municipality's name and zone."""
    return station_labels(read_table(spark, base, "stations"),
                          read_table(spark, base, "municipalities"))


def crop_box(grid: DataFrame, box=FORECAST_BOX) -> DataFrame:
    """Distinct cells inside the box with the number of (run, valid time) slots holding them.

    The box filter on ``lat``/``lon`` is pushed into the Parquet scan.
    """
    slots = (grid.where(in_box("lat", "lon", **box))
             .select("cell_id", "lat", "lon", "model_run", "valid_time").distinct())
    return (slots.groupBy("cell_id")
            .agg(F.min("lat").alias("lat"), F.min("lon").alias("lon"),
                 F.count(F.lit(1)).alias("n_slots")))


def grid_crop_box(spark: SparkSession, base: str) -> DataFrame:
    """Distinct forecast grid cells inside latitude 54-58 and longitude 7-16."""
    return crop_box(read_table(spark, base, "grid_values"))
