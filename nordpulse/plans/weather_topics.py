"""Publish observed and forecast weather as typed binary messages, a topic for each kind of record."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordpulse.functions.binary_records import from_binary, to_binary
from nordpulse.functions.timefmt import format_utc_z, parse_utc_z
from nordpulse.plans.forecasts import forecast_records, station_samples, zone_samples
from nordpulse.plans.geo import station_labels
from nordpulse.plans.observations import station_groups, station_rows, used_features, zone_means
from nordpulse.plans.wire import station_records, zone_records
from nordpulse.schemas import VALUES_STRUCT, WEATHER_PARAMETERS
from nordpulse.session import work_dir
from nordpulse.sinks.archive import append_new_keys
from nordpulse.sinks.topics import frame, schema_id, unframe
from nordpulse.sources.tables import read_table


def _record(*texts: str, **others: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in texts]
                        + [T.StructField(name, kind) for name, kind in others.items()])


# Schema id and writer's schema of each topic.
SCHEMAS = {
    "station_obs": (1, _record("stationId", "municipality", "energyGrid", coordinates=T.ArrayType(T.DoubleType()),
                               properties=_record("created", "observed"), values=VALUES_STRUCT)),
    "zone_obs": (2, _record("energyGrid", "observed", values=VALUES_STRUCT)),
    "station_forecast": (3, _record("stationId", "municipality", "energyGrid",
                                    coordinates=T.ArrayType(T.DoubleType()),
                                    properties=_record("created", "datetime", "modelRun"), values=VALUES_STRUCT)),
    "zone_forecast": (4, _record("energyGrid", "datetime", "modelRun", values=VALUES_STRUCT)),
}

# Where each topic's records have the columns that not all of them share.
FIELDS = {
    "station_obs": {"station_id": "stationId", "municipality": "municipality",
                    "created": "properties.created", "event_time": "properties.observed"},
    "zone_obs": {"event_time": "observed"},
    "station_forecast": {"station_id": "stationId", "municipality": "municipality",
                         "created": "properties.created", "event_time": "properties.datetime",
                         "model_run": "properties.modelRun"},
    "zone_forecast": {"event_time": "datetime", "model_run": "modelRun"},
}


def zone_forecast_records(zones: DataFrame) -> DataFrame:
    """Zone forecasts as publishable records."""
    values = [F.col("specific_humidity" if p == "humidity" else p).alias(p) for p in WEATHER_PARAMETERS]
    return zones.select(F.col("record_key").alias("key"), F.col("zone").alias("energyGrid"),
                        format_utc_z("valid_time").alias("datetime"),
                        format_utc_z("model_run").alias("modelRun"), F.struct(*values).alias("values"))


def publish_records(records: DataFrame, topic: str, path: str) -> int:
    """Land the records whose ``key`` the topic lacks, as framed binary messages; returns their number."""
    number, schema = SCHEMAS[topic]
    value = frame(to_binary(F.struct(*schema.names), schema), number)
    messages = records.select(F.lit(topic).alias("topic"), F.col("key").alias("msg_key"), value.alias("msg_value"))
    return append_new_keys(messages, path, ["topic", "msg_key"], ["topic"])


def read_records(spark: SparkSession, topic: str, path: str) -> DataFrame:
    """The messages of a topic, decoded into one row of plain columns each.

    Columns that a kind of record lacks are null, and so are all columns of a
    message that was not written with the topic's schema.
    """
    number, schema = SCHEMAS[topic]
    value = F.when(schema_id(F.col("msg_value")) == number, unframe(F.col("msg_value")))
    record = (spark.read.parquet(path).where(F.col("topic") == topic)
              .select("topic", "msg_key", from_binary(value, schema).alias("record")))

    def field(name: str) -> F.Column:
        at = FIELDS[topic].get(name)
        return F.col(f"record.{at}") if at else F.lit(None).cast("string")

    times = [parse_utc_z(field(name)).alias(name) for name in ("created", "event_time", "model_run")]
    return record.select("topic", "msg_key", field("station_id").alias("station_id"),
                         field("municipality").alias("municipality"), F.col("record.energyGrid").alias("zone"),
                         *times, *[F.col(f"record.values.{p}").alias(p) for p in WEATHER_PARAMETERS])


def publish_weather(spark: SparkSession, base: str, path: str) -> dict[str, int]:
    """Publish all weather records not yet in the topics below ``path``; returns their number by topic."""
    stations, places = read_table(spark, base, "stations"), read_table(spark, base, "municipalities")
    groups = station_groups(used_features(read_table(spark, base, "obs_features"))).persist()
    samples = station_samples(read_table(spark, base, "grid_values"), stations).persist()
    records = {
        "station_obs": station_records(station_rows(groups, stations), station_labels(stations, places)),
        "zone_obs": zone_records(zone_means(groups, stations)),
        "station_forecast": forecast_records(samples, stations, places, read_table(spark, base, "forecast_files")),
        "zone_forecast": zone_forecast_records(zone_samples(samples, stations)),
    }
    try:
        return {topic: publish_records(rows, topic, path) for topic, rows in records.items()}
    finally:
        groups.unpersist()
        samples.unpersist()


def weather_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish all weather records to empty topics and read them back."""
    path = f"{work_dir(spark, 'weather_topic_publish')}/topics"
    publish_weather(spark, base, path)
    return reduce(DataFrame.unionByName, [read_records(spark, topic, path) for topic in SCHEMAS])
