"""Station observations: long features to wide station rows and zone means.

Each feature is one (station, parameter, value) reading.  Re-polled copies and
corrections arrive with a larger ``obs_id``, so per station and 10-minute
window every parameter takes the value of its last arrival, while the row's
``observed``/``created`` times come from the group's first used feature.
One aggregate feeds the station rows (complete windows of known stations),
the zone means (incomplete stations included) and the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.functions.geo import geojson_lat, geojson_lon
from nordpulse.functions.text import record_key
from nordpulse.functions.timefmt import (format_utc_z, parse_utc_z, seconds_between,
                                         window_10min)
from nordpulse.functions.weather import circular_mean_deg
from nordpulse.operators.joins import broadcast_if_small
from nordpulse.schemas import WEATHER_PARAMETERS
from nordpulse.session import work_dir
from nordpulse.sinks.archive import cluster_for_write
from nordpulse.sinks.topics import records, write_records_to_files
from nordpulse.sources.tables import read_table

LATE_AFTER_S = 3 * 3600   # the live stream accepts features up to three hours late


def used_features(obs: DataFrame, parameters=WEATHER_PARAMETERS) -> DataFrame:
    """Features of the weather parameters with a value and a readable ``observed``.

    Adds ``observed_ts``, ``created_ts`` (null when unreadable) and ``window_start``.
    """
    return (obs.where(F.col("parameter_id").isin(list(parameters)) & F.col("value").isNotNull())
            .withColumn("observed_ts", parse_utc_z("observed"))
            .withColumn("created_ts", parse_utc_z("created"))
            .where(F.col("observed_ts").isNotNull())
            .withColumn("window_start", window_10min("observed_ts")))


def _n_present(parameters) -> Column:
    return sum((F.col(p).isNotNull().cast("int") for p in parameters), F.lit(0))


def station_groups(features: DataFrame, group_col: str = "window_start",
                   parameters=WEATHER_PARAMETERS) -> DataFrame:
    """Per (station_id, group): last value of each parameter and the first feature's times.

    ``max_by``/``min_by`` aggregate inside each task before the shuffle, so the
    busiest station's re-polls are combined map-side.
    """
    last_values = [F.max_by("value", F.when(F.col("parameter_id") == p, F.col("obs_id"))).alias(p)
                   for p in parameters]
    # Scalar (fixed-width) min_by/max_by buffers keep the aggregate hash-based.
    observed = F.min_by("observed_ts", "obs_id").alias("observed")
    created = F.min_by("created_ts", "obs_id").alias("created")
    return (features.groupBy("station_id", group_col).agg(observed, created, *last_values)
            .select("station_id", group_col, "observed", "created", *parameters)
            .withColumn("n_params", _n_present(parameters)))


def station_attributes(stations: DataFrame) -> DataFrame:
    """Registry columns used downstream: zone and position as (lat, lon)."""
    return stations.select("station_id", "zone",
                           geojson_lat("coordinates").alias("lat"),
                           geojson_lon("coordinates").alias("lon"))


def split_station_rows(groups: DataFrame, stations: DataFrame,
                       parameters=WEATHER_PARAMETERS) -> tuple[DataFrame, DataFrame]:
    """``(complete rows of known stations, rejected groups with a reason)``."""
    attrs = broadcast_if_small(station_attributes(stations).withColumn("_known", F.lit(True)))
    joined = groups.join(attrs, "station_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_station"))
              .when(F.col("n_params") < len(parameters), F.lit("incomplete")))
    tagged = joined.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).drop("reason", "_known", "n_params")
    rejects = tagged.where(F.col("reason").isNotNull()).drop("_known")
    return rows, rejects


ROW_COLUMNS = ["station_id", "window_start", "observed", "created", *WEATHER_PARAMETERS,
               "zone", "lat", "lon"]


def station_rows(groups: DataFrame, stations: DataFrame) -> DataFrame:
    """Complete station rows with zone, position and ``record_key``."""
    rows, _ = split_station_rows(groups, stations)
    return rows.select(*ROW_COLUMNS,
                       record_key("station_id", format_utc_z("observed")).alias("record_key"))


def zone_means(groups: DataFrame, stations: DataFrame) -> DataFrame:
    """Per zone and window, the mean of each parameter over the zone's stations.

    Stations count whether or not they are complete; a parameter's mean is
    over the stations that have it.  ``wind_dir`` is the arithmetic mean and
    ``wind_dir_circular`` the direction of the mean unit vector.
    """
    zones = broadcast_if_small(stations.where(F.col("zone").isNotNull()).select("station_id", "zone"))
    rad = F.radians("wind_dir")
    means = (groups.join(zones, "station_id")
             .groupBy("zone", "window_start")
             .agg(F.count(F.lit(1)).alias("n_stations"),
                  *[F.avg(p).alias(p) for p in WEATHER_PARAMETERS],
                  F.avg(F.sin(rad)).alias("_s"), F.avg(F.cos(rad)).alias("_c")))
    return means.select(
        "zone", "window_start", "n_stations", "temp_dry", "cloud_cover", "humidity", "wind_dir",
        circular_mean_deg("_s", "_c").alias("wind_dir_circular"), "wind_speed",
        record_key("zone", format_utc_z("window_start")).alias("record_key"))


def _groups(spark: SparkSession, base: str, group_col: str = "window_start") -> DataFrame:
    return station_groups(used_features(read_table(spark, base, "obs_features")), group_col)


def complete_station_rows(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per known station and complete 10-minute window, for other reports."""
    return station_rows(_groups(spark, base), read_table(spark, base, "stations"))


def station_observation_rows(spark: SparkSession, base: str) -> DataFrame:
    """The station rows as written and published, one per known station and complete window."""
    out_dir = work_dir(spark, "station_observation_rows")
    write_observation_tables(spark, base, out_dir)
    return spark.read.parquet(f"{out_dir}/station_rows")


def station_observation_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Station-window groups that are not published: unknown station or incomplete."""
    _, rejects = split_station_rows(_groups(spark, base), read_table(spark, base, "stations"))
    return rejects


def zone_observation_avg(spark: SparkSession, base: str) -> DataFrame:
    """The zone means as written and published, one row per zone and 10-minute window."""
    out_dir = work_dir(spark, "zone_observation_avg")
    write_observation_tables(spark, base, out_dir)
    return spark.read.parquet(f"{out_dir}/zone_means")


def station_poll_rows(spark: SparkSession, base: str) -> DataFrame:
    """Complete station rows grouped by the poll that fetched them."""
    groups = _groups(spark, base, "poll_id")
    rows, _ = split_station_rows(groups, read_table(spark, base, "stations"))
    return rows.select("station_id", "poll_id", "observed", "created", *WEATHER_PARAMETERS)


def completeness(groups: DataFrame, stations: DataFrame) -> DataFrame:
    """Per known station and UTC day: windows reported, windows complete and their share."""
    known = broadcast_if_small(stations.select("station_id"))
    return (groups.join(known, "station_id", "left_semi")
            .groupBy("station_id", F.to_date("window_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows_reported"),
                 F.count_if(F.col("n_params") == len(WEATHER_PARAMETERS)).alias("windows_complete"))
            .withColumn("share_complete", F.col("windows_complete") / F.col("windows_reported")))


def station_completeness_daily(spark: SparkSession, base: str) -> DataFrame:
    """How many 10-minute windows per station and day reported anything, and how many were complete."""
    return completeness(_groups(spark, base), read_table(spark, base, "stations"))


def with_delay(obs: DataFrame) -> DataFrame:
    """All features with readable times and ``delay_s = created - observed``."""
    return (obs.withColumn("observed_ts", parse_utc_z("observed"))
            .withColumn("created_ts", parse_utc_z("created"))
            .where(F.col("observed_ts").isNotNull() & F.col("created_ts").isNotNull())
            .withColumn("delay_s", seconds_between("created_ts", "observed_ts")))


def late_counts(obs: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per station and UTC day of observation: features, late features, largest delay."""
    return (with_delay(obs)
            .groupBy("station_id", F.to_date("observed_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_features"),
                 F.count_if(F.col("delay_s") > late_after_s).alias("n_late"),
                 F.max("delay_s").alias("max_delay_s"))
            .where(F.col("n_late") >= 1))


def late_observations(spark: SparkSession, base: str) -> DataFrame:
    """Features that arrived more than three hours after observation, per station and day."""
    return late_counts(read_table(spark, base, "obs_features"))


def latency_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery delay per station."""
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    return (with_delay(obs).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("station_id", "n", F.col("_q")[0].alias("p50_delay_s"),
                    F.col("_q")[1].alias("p95_delay_s"), F.col("_q")[2].alias("p99_delay_s")))


def observation_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Delivery delay percentiles per station (sketch-based, mergeable)."""
    return latency_quantiles(read_table(spark, base, "obs_features"))


def reporting_stations(obs: DataFrame, stations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct registered stations reporting per zone and UTC day (HyperLogLog++)."""
    zones = broadcast_if_small(stations.where(F.col("zone").isNotNull()).select("station_id", "zone"))
    return (obs.withColumn("observed_ts", parse_utc_z("observed"))
            .where(F.col("observed_ts").isNotNull())
            .join(zones, "station_id")
            .groupBy("zone", F.to_date("observed_ts").alias("day"))
            .agg(F.approx_count_distinct("station_id", rsd).alias("n_stations")))


def distinct_reporting_stations(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of registered stations reporting per zone and day."""
    return reporting_stations(read_table(spark, base, "obs_features"),
                              read_table(spark, base, "stations"))


def unknown_stations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Features of station ids missing from the registry, summarised per id."""
    known = broadcast_if_small(stations.select("station_id"))
    observed = parse_utc_z("observed")
    return (obs.join(known, "station_id", "left_anti")
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_features"),
                 F.min(observed).alias("first_observed"), F.max(observed).alias("last_observed")))


def unknown_station_rows(spark: SparkSession, base: str) -> DataFrame:
    """Observation features from stations missing in the registry."""
    return unknown_stations(read_table(spark, base, "obs_features"),
                            read_table(spark, base, "stations"))


REQUEST_PREFIX = "collections/observation/items?period=latest&parameterId="


def request_plan(stations: DataFrame, parameters=WEATHER_PARAMETERS) -> DataFrame:
    """One latest-value request per station and weather parameter (no credentials)."""
    return (stations.select("station_id",
                            F.explode(F.array(*[F.lit(p) for p in parameters])).alias("parameter_id"))
            .withColumn("request", F.concat(F.lit(REQUEST_PREFIX), F.col("parameter_id"),
                                            F.lit("&stationId="), F.col("station_id"))))


def observation_requests(spark: SparkSession, base: str) -> DataFrame:
    """The observation poll's request plan: five requests per registered station."""
    return request_plan(read_table(spark, base, "stations"))


def write_observation_tables(spark: SparkSession, base: str, out_dir: str) -> None:
    """One read of the features feeds the station rows, the zone means and the rejects.

    The per-(station, window) aggregate is written once and the three outputs
    are derived from that table, so the feature scan and its shuffle run once.
    Station rows and zone means are also published under their ``record_key``.
    ``out_dir`` must be new, as tables are never overwritten.
    """
    stations = read_table(spark, base, "stations")
    groups_path = f"{out_dir}/station_windows"
    windows = _groups(spark, base).withColumn("day", F.to_date("window_start"))
    cluster_for_write(windows, ["day"]).write.partitionBy("day").parquet(groups_path)
    groups = spark.read.parquet(groups_path).drop("day")
    rows, rejects = split_station_rows(groups, stations)
    rejects.write.parquet(f"{out_dir}/rejects")
    for name, table in (("station_rows", station_rows(groups, stations)),
                        ("zone_means", zone_means(groups, stations))):
        table.write.parquet(f"{out_dir}/{name}")
        written = spark.read.parquet(f"{out_dir}/{name}")
        write_records_to_files(records(written, "record_key", written.drop("record_key").columns),
                               f"{out_dir}/published", name)
