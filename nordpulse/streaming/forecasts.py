"""Streaming forecast extraction over the manifest of files to download.

Each micro-batch holds manifest rows (one per grid file).  The batch's files
are cut from the decoded grid with a broadcast semi-join, sampled at every
station's nearest cell (a lookup computed once per grid and broadcast), and
the station rows whose keys are not yet published are appended; the zone
means of the batch's slots come from the same rows.  One audit row per file records
``published``, ``skipped`` (every key already there) or ``failed`` (no grid
rows).  Spark commits the batch's offsets only after this function returns,
so a file is done only once its writes have succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nordpulse.operators.joins import broadcast_if_small
from nordpulse.plans.forecasts import station_samples, zone_samples
from nordpulse.plans.geo import grid_cells, nearest_cells
from nordpulse.plans.runs import manifest
from nordpulse.session import work_dir
from nordpulse.sinks.archive import append_new_keys, read_existing
from nordpulse.sources.tables import read_table
from nordpulse.streaming.runner import drain, start

MANIFEST_SCHEMA = "file_id string, url string, model_run timestamp, valid_time timestamp, lead_hours int"


def start_forecast_stream(files: DataFrame, grid: DataFrame, stations: DataFrame,
                          out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start extraction over the streaming manifest ``files``."""
    lookup = nearest_cells(stations, grid_cells(grid)).cache()
    station_path, zone_path = f"{out_dir}/station_rows", f"{out_dir}/zone_rows"
    audit_path = f"{out_dir}/audit"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["file_id"]).persist()
        try:
            if batch.isEmpty():
                return
            slots = broadcast_if_small(batch.select("model_run", "valid_time").distinct())
            # The range of runs is a filter that reaches the scans of grid and output.
            first_run, last_run = batch.agg(F.min("model_run"), F.max("model_run")).first()
            of_runs = F.col("model_run").between(F.lit(first_run), F.lit(last_run))
            cut = grid.where(of_runs).join(slots, ["model_run", "valid_time"], "left_semi")
            rows = station_samples(cut, stations, lookup).persist()
            published = read_existing(batch.sparkSession, station_path)
            # Rows that this batch wrote before a restart still count as its own.
            new = rows if published is None else rows.join(
                published.where(of_runs & (F.col("batch_id") != batch_id)).select("record_key"),
                "record_key", "left_anti")
            new = new.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
            append_new_keys(new, station_path, ["record_key"])
            # Zone means come from all of the batch's rows (every station of its
            # slots), so a batch replayed after the station append still writes them.
            append_new_keys(zone_samples(rows, stations), zone_path, ["record_key"])
            per_file = (rows.groupBy("model_run", "valid_time").agg(F.count(F.lit(1)).alias("n_rows"))
                        .join(new.groupBy("model_run", "valid_time")
                              .agg(F.count(F.lit(1)).alias("n_new")), ["model_run", "valid_time"], "left"))
            status = (F.when(F.col("n_rows").isNull(), "failed")
                      .when(F.coalesce(F.col("n_new"), F.lit(0)) > 0, "published")
                      .otherwise("skipped"))
            audit = (batch.join(per_file, ["model_run", "valid_time"], "left")
                     .select("file_id", "model_run", "valid_time", status.alias("status"),
                             F.coalesce("n_new", F.lit(0)).alias("n_published"),
                             F.lit(batch_id).cast("bigint").alias("batch_id"),
                             F.current_timestamp().alias("audited_at")))
            append_new_keys(audit, audit_path, ["file_id", "batch_id"])
            new.unpersist()
            rows.unpersist()
        finally:
            batch.unpersist()

    writer = files.writeStream.foreachBatch(each_batch)
    return start(writer, f"{out_dir}/checkpoint", available_now)


STATION_COLUMNS = ["station_id", "model_run", "valid_time", "lead_hours", "cell_id", "temp_dry",
                   "cloud_cover", "specific_humidity", "wind_dir", "wind_speed", "record_key"]
ZONE_COLUMNS = ["zone", "model_run", "valid_time", "lead_hours", "n_stations", "temp_dry",
                "cloud_cover", "specific_humidity", "wind_dir", "wind_speed", "record_key"]
AUDIT_COLUMNS = ["file_id", "model_run", "valid_time", "status", "n_published", "batch_id",
                 "audited_at"]


def _run(spark: SparkSession, base: str, name: str) -> str:
    """Stream the manifest of the 48-hour horizon through the extraction; returns its folder."""
    out_dir = work_dir(spark, name)
    manifest_dir = f"{out_dir}/manifest"
    manifest(spark, read_table(spark, base, "forecast_files")).write.parquet(manifest_dir)
    files = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", "1").parquet(manifest_dir)
    drain(start_forecast_stream(files, read_table(spark, base, "grid_values"),
                                read_table(spark, base, "stations"), out_dir))
    return out_dir


def _output(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    rows = read_existing(spark, path)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*columns)


def forecast_stream(spark: SparkSession, base: str) -> DataFrame:
    """Station forecasts extracted by streaming the manifest of the 48-hour horizon."""
    out_dir = _run(spark, base, "forecast_stream")
    return _output(spark, f"{out_dir}/station_rows", STATION_COLUMNS,
                   "station_id string, model_run timestamp, valid_time timestamp, lead_hours int, "
                   "cell_id bigint, temp_dry double, cloud_cover double, specific_humidity double, "
                   "wind_dir double, wind_speed double, record_key string")


def zone_forecast_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-zone forecast means written by the extraction stream, one row per zone and file slot."""
    out_dir = _run(spark, base, "zone_forecast_stream")
    return _output(spark, f"{out_dir}/zone_rows", ZONE_COLUMNS,
                   "zone string, model_run timestamp, valid_time timestamp, lead_hours int, "
                   "n_stations bigint, temp_dry double, cloud_cover double, specific_humidity double, "
                   "wind_dir double, wind_speed double, record_key string")


def forecast_stream_audit(spark: SparkSession, base: str) -> DataFrame:
    """One audit row per manifest file and batch: published, skipped or failed, with the row count."""
    out_dir = _run(spark, base, "forecast_stream_audit")
    return _output(spark, f"{out_dir}/audit", AUDIT_COLUMNS,
                   "file_id string, model_run timestamp, valid_time timestamp, status string, "
                   "n_published bigint, batch_id bigint, audited_at timestamp")
