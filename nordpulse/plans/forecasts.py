"""Gridded forecasts: first message per layer, cell rows and station/zone samples.

The decoded grid is a long table of (run, valid time, message, layer, cell,
value).  A file may repeat a layer name in a later message; the first message
counts, even when its value is null.  Stations and municipalities read the
grid at their nearest cell, so the grid is first cut down to those cells with
a broadcast semi-join and only then pivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.functions.text import record_key
from nordpulse.functions.timefmt import format_utc_z, hours_between, parse_utc_z
from nordpulse.functions.weather import kelvin_to_celsius, total_cloud_cover
from nordpulse.operators.joins import broadcast_if_small
from nordpulse.plans.geo import grid_cells, nearest_cells, station_labels
from nordpulse.plans.observations import (station_groups, station_rows, used_features,
                                          zone_means)
from nordpulse.operators.nearest import nearest_targets
from nordpulse.sources.tables import read_table

# The seven layers the jobs read, by exact name, and the column each feeds.
LAYERS = {
    "2 metre temperature": "temperature_k",
    "Low cloud cover": "cloud_low",
    "Medium cloud cover": "cloud_medium",
    "High cloud cover": "cloud_high",
    "2 metre specific humidity": "specific_humidity",
    "10 metre wind direction": "wind_dir",
    "10 metre wind speed": "wind_speed",
}

FORECAST_VALUES = ["temp_dry", "cloud_cover", "specific_humidity", "wind_dir", "wind_speed"]


def needed_layers(grid: DataFrame) -> DataFrame:
    return grid.where(F.col("layer").isin(list(LAYERS)))


def first_layers(grid: DataFrame) -> DataFrame:
    """Per (run, valid time, layer, cell), the row of the smallest message number."""
    return (needed_layers(grid)
            .groupBy("model_run", "valid_time", "layer", "cell_id")
            .agg(F.min_by(F.struct("message_no", "value"), "message_no").alias("_f"))
            .select("model_run", "valid_time", "layer", "cell_id",
                    F.col("_f.message_no").alias("message_no"), F.col("_f.value").alias("value")))


def first_layer_messages(spark: SparkSession, base: str) -> DataFrame:
    """Per file and cell, each needed layer's value from its first message."""
    return first_layers(read_table(spark, base, "grid_values"))


def layer_columns(grid: DataFrame) -> DataFrame:
    """One row per (run, valid time, cell) with the seven layers' first-message values.

    A single aggregate: for each layer ``min_by(value, message_no)`` restricted
    to that layer's rows, so the first message wins even with a null value.
    """
    picks = [F.min_by("value", F.when(F.col("layer") == name, F.col("message_no"))).alias(col)
             for name, col in LAYERS.items()]
    return (needed_layers(grid)
            .groupBy("model_run", "valid_time", "cell_id")
            .agg(F.min("lat").alias("lat"), F.min("lon").alias("lon"), *picks))


def derive_weather(layers: DataFrame) -> DataFrame:
    """Celsius, combined cloud cover and lead hours from the layer columns."""
    return (layers
            .withColumn("lead_hours", hours_between("valid_time", "model_run"))
            .withColumn("temp_dry", kelvin_to_celsius("temperature_k"))
            .withColumn("cloud_cover", total_cloud_cover("cloud_low", "cloud_medium", "cloud_high")))


def cell_rows(grid: DataFrame) -> DataFrame:
    """The whole grid as one row per file and cell."""
    return derive_weather(layer_columns(grid)).select(
        "model_run", "valid_time", "cell_id", "lat", "lon", "lead_hours", *FORECAST_VALUES)


def grid_cell_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per forecast file and grid cell with converted weather values."""
    return cell_rows(read_table(spark, base, "grid_values"))


def sample_at(grid: DataFrame, place_cells: DataFrame) -> DataFrame:
    """Cell rows of the cells in ``place_cells`` (a place key, ``cell_id``, ...), one per place.

    The grid is cut to the places' cells before the pivot; the cell list is a
    dimension-sized broadcast, so the cut happens inside the scan tasks.
    """
    cells = broadcast_if_small(place_cells.select("cell_id").distinct())
    cut = grid.join(cells, "cell_id", "left_semi")
    rows = derive_weather(layer_columns(cut))
    return rows.join(broadcast_if_small(place_cells), "cell_id")


def station_samples(grid: DataFrame, stations: DataFrame,
                    station_cells: DataFrame | None = None) -> DataFrame:
    """Station forecasts with all seven layer values present.

    ``station_cells`` (``station_id, cell_id, cell_lat, cell_lon``) may be a
    stored lookup; by default it is computed from the grid's distinct cells.
    """
    if station_cells is None:
        station_cells = nearest_cells(stations, grid_cells(grid))
    lookup = station_cells.select("station_id", "cell_id", "cell_lat", "cell_lon")
    rows = sample_at(grid, lookup)
    complete = rows.where(F.col("temp_dry").isNotNull() & F.col("cloud_cover").isNotNull()
                          & F.col("specific_humidity").isNotNull() & F.col("wind_dir").isNotNull()
                          & F.col("wind_speed").isNotNull())
    return complete.select(
        "station_id", "model_run", "valid_time", "lead_hours", "cell_id", "cell_lat", "cell_lon",
        *FORECAST_VALUES,
        record_key("station_id", format_utc_z("model_run"), format_utc_z("valid_time"))
        .alias("record_key"))


def station_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Every forecast file sampled at each station's nearest grid cell."""
    return station_samples(read_table(spark, base, "grid_values"), read_table(spark, base, "stations"))


def zone_samples(samples: DataFrame, stations: DataFrame) -> DataFrame:
    """Per zone, run and valid time, the mean of the zone's station forecasts."""
    zones = broadcast_if_small(stations.where(F.col("zone").isNotNull()).select("station_id", "zone"))
    return (samples.join(zones, "station_id")
            .groupBy("zone", "model_run", "valid_time")
            .agg(F.count(F.lit(1)).alias("n_stations"),
                 *[F.avg(c).alias(c) for c in FORECAST_VALUES])
            .withColumn("lead_hours", hours_between("valid_time", "model_run"))
            .withColumn("record_key", record_key("zone", format_utc_z("model_run"),
                                                 format_utc_z("valid_time"))))


def zone_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Per price zone, run and valid time, the mean of its station forecasts."""
    stations = read_table(spark, base, "stations")
    samples = station_samples(read_table(spark, base, "grid_values"), stations)
    return zone_samples(samples, stations).select(
        "zone", "model_run", "valid_time", "lead_hours", "n_stations", *FORECAST_VALUES, "record_key")


def municipality_samples(grid: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Forecast weather per municipality at its nearest cell."""
    near = nearest_targets(municipalities, "muni_code", grid_cells(grid), "cell_id")
    rows = sample_at(grid, near.select("muni_code", "cell_id"))
    complete = rows.where(F.col("temperature_k").isNotNull() & F.col("cloud_low").isNotNull()
                          & F.col("cloud_medium").isNotNull() & F.col("cloud_high").isNotNull()
                          & F.col("wind_speed").isNotNull())
    return complete.select("muni_code", "model_run", "valid_time", "cell_id",
                           "temp_dry", "cloud_cover", "wind_speed")


def municipality_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Forecast weather for every municipality at its nearest grid cell."""
    return municipality_samples(read_table(spark, base, "grid_values"),
                                read_table(spark, base, "municipalities"))


def file_created(files: DataFrame) -> DataFrame:
    """Per (run, valid time), the ``created`` text of the latest listing."""
    return (files.withColumn("model_run", parse_utc_z("model_run"))
            .withColumn("valid_time", parse_utc_z("valid_time"))
            .where(F.col("model_run").isNotNull() & F.col("valid_time").isNotNull())
            .groupBy("model_run", "valid_time")
            .agg(F.max_by("created", F.struct("listed_at", "listing_id")).alias("created")))


def forecast_records(samples: DataFrame, stations: DataFrame, municipalities: DataFrame,
                     files: DataFrame) -> DataFrame:
    """Station forecasts shaped as nested publishable records."""
    labels = station_labels(stations, municipalities).select(
        "station_id", F.col("name").alias("municipality"))
    zones = stations.select("station_id", F.col("zone").alias("energyGrid"))
    run_txt, valid_txt = format_utc_z("model_run"), format_utc_z("valid_time")
    return (samples
            .join(broadcast_if_small(labels), "station_id", "left")
            .join(broadcast_if_small(zones), "station_id", "left")
            .join(file_created(files), ["model_run", "valid_time"], "left")
            .select(record_key("station_id", run_txt, valid_txt).alias("key"),
                    F.col("station_id").alias("stationId"), "municipality", "energyGrid",
                    F.array("cell_lat", "cell_lon").alias("coordinates"),
                    F.struct(F.col("created"), valid_txt.alias("datetime"),
                             run_txt.alias("modelRun")).alias("properties"),
                    F.struct(F.col("temp_dry"), F.col("cloud_cover"),
                             F.col("specific_humidity").alias("humidity"),
                             F.col("wind_dir"), F.col("wind_speed")).alias("values")))


def forecast_wire_records(spark: SparkSession, base: str) -> DataFrame:
    """Station forecasts as nested records with municipality, cell and file times."""
    stations = read_table(spark, base, "stations")
    samples = station_samples(read_table(spark, base, "grid_values"), stations)
    return forecast_records(samples, stations, read_table(spark, base, "municipalities"),
                            read_table(spark, base, "forecast_files"))


def _error_stats(pairs: DataFrame, keys: list[str]) -> DataFrame:
    t_err = F.col("f_temp") - F.col("o_temp")
    w_err = F.col("f_wind") - F.col("o_wind")
    return (pairs.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.avg(F.abs(t_err)).alias("temp_mae"), F.avg(t_err).alias("temp_bias"),
                 F.avg(F.abs(w_err)).alias("wind_mae")))


def verification(zone_fc: DataFrame, zone_obs: DataFrame) -> DataFrame:
    """Forecast skill per zone and lead time against observed zone means at the valid time."""
    obs = zone_obs.select("zone", F.col("window_start").alias("valid_time"),
                          F.col("temp_dry").alias("o_temp"), F.col("wind_speed").alias("o_wind"))
    fc = zone_fc.select("zone", "valid_time", "lead_hours",
                        F.col("temp_dry").alias("f_temp"), F.col("wind_speed").alias("f_wind"))
    return _error_stats(fc.join(obs, ["zone", "valid_time"]), ["zone", "lead_hours"])


def forecast_verification(spark: SparkSession, base: str) -> DataFrame:
    """Zone forecast error by lead time against observed zone averages."""
    stations = read_table(spark, base, "stations")
    samples = station_samples(read_table(spark, base, "grid_values"), stations)
    groups = station_groups(used_features(read_table(spark, base, "obs_features")))
    return verification(zone_samples(samples, stations), zone_means(groups, stations))


def station_error(samples: DataFrame, rows: DataFrame) -> DataFrame:
    """Per station and lead time, forecast error against complete observation rows."""
    obs = rows.select("station_id", F.col("window_start").alias("valid_time"),
                      F.col("temp_dry").alias("o_temp"), F.col("wind_speed").alias("o_wind"))
    fc = samples.select("station_id", "valid_time", "lead_hours",
                        F.col("temp_dry").alias("f_temp"), F.col("wind_speed").alias("f_wind"))
    return _error_stats(fc.join(obs, ["station_id", "valid_time"]), ["station_id", "lead_hours"])


def station_forecast_error(spark: SparkSession, base: str) -> DataFrame:
    """Station forecast temperature and wind error by lead time."""
    stations = read_table(spark, base, "stations")
    samples = station_samples(read_table(spark, base, "grid_values"), stations)
    groups = station_groups(used_features(read_table(spark, base, "obs_features")))
    return station_error(samples, station_rows(groups, stations))
