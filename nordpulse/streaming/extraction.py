"""Grid files that arrive in a folder become published station and zone forecasts.

A micro-batch decodes its files in tasks, samples them at the stations' nearest
cells and commits station rows, zone rows, topic records and one audit row per
file together.  A file that can't be decoded is tried again with later batches
and at the next start.  The nearest cells are stored for each grid: a grid that
is known is never searched again, and a changed one gets cells of its own.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nordpulse.functions.timefmt import run_from_file_name, valid_time_from_file_name
from nordpulse.operators.joins import broadcast_if_small
from nordpulse.plans.forecasts import FORECAST_VALUES, LAYERS, station_samples, zone_samples
from nordpulse.plans.geo import nearest_cells
from nordpulse.sinks.archive import append_rows, read_or_empty
from nordpulse.sinks.commits import Batch, is_committed, read_committed
from nordpulse.sinks.topics import records
from nordpulse.sources.files import Decoder, decode_grids, parquet_grid_decoder
from nordpulse.streaming.runner import start

MAX_TRIES = 5
SLOT = ["model_run", "valid_time"]


def _schema(*names: str) -> T.StructType:
    kinds = dict.fromkeys(SLOT, T.TimestampType()) | dict.fromkeys(FORECAST_VALUES, T.DoubleType()) | dict.fromkeys(
        ("lead_hours", "tries"), T.IntegerType()) | dict.fromkeys(("n_stations", "n_published"), T.LongType())
    return T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in names])


OUTPUTS = {"stations": _schema("station_id", *SLOT, "lead_hours", *FORECAST_VALUES, "record_key", "run"),
           "zones": _schema("zone", *SLOT, "lead_hours", "n_stations", *FORECAST_VALUES, "record_key", "run"),
           "records": _schema("topic", "key", "value"),
           "audit": _schema("path", *SLOT, "status", "reason", "n_published", "tries")}
CELLS = "grid bigint, station_id string, cell_id bigint, cell_lat double, cell_lon double"


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """What the extraction has committed: ``stations``, ``zones``, ``records`` or ``audit``."""
    return read_committed(spark, root, name, OUTPUTS[name]).drop("batch", "run")


class Extraction:
    """Decode, sample and publish grid files below ``root``.

    ``wanted`` has the ``model_run`` and ``valid_time`` of listed files; others
    are skipped.  File names end in ``_<run>_<valid time>.grib``.
    """

    def __init__(self, wanted: DataFrame, stations: DataFrame, root: str, decoder: Decoder = parquet_grid_decoder) -> None:
        self.spark, self.stations, self.root, self.decoder = wanted.sparkSession, stations, root, decoder
        self.wanted = wanted.select(*SLOT).distinct().withColumn("listed", F.lit(True)).persist()
        places = F.bit_xor(F.xxhash64("station_id", "coordinates"))
        self.registry = stations.agg(F.coalesce(places, F.lit(0))).first()[0]

    def _station_cells(self, cells: DataFrame, grids: DataFrame) -> tuple[DataFrame, list[int]]:
        """The stored nearest cells, after adding those of new grids, and the grids of this batch."""
        path = f"{self.root}/cells"
        present = {row.grid: row.path for row in grids.groupBy("grid").agg(F.min("path").alias("path")).collect()}
        known = {row.grid for row in read_or_empty(self.spark, path, CELLS).select("grid").distinct().collect()}
        for grid in present.keys() - known:
            found = nearest_cells(self.stations, cells.where(F.col("path") == present[grid]).drop("path"))
            append_rows(found.withColumn("grid", F.lit(grid)).select("grid", "station_id", "cell_id", "cell_lat", "cell_lon"), path)
        # A stop before the commit may have left a grid's cells there twice.
        return read_or_empty(self.spark, path, CELLS).dropDuplicates(["grid", "station_id"]), sorted(present)

    def _new(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows that were not published before, with the folder of their run."""
        rows = rows.withColumn("run", F.date_format("model_run", "yyyyMMddHH")).select(*OUTPUTS[name].fieldNames())
        runs = [row.run for row in rows.select("run").distinct().collect()]
        published = read_committed(self.spark, self.root, name, OUTPUTS[name]).where(F.col("run").isin(runs))
        return rows.join(published.select("record_key"), "record_key", "left_anti").select(*rows.columns)

    def failed_files(self) -> DataFrame:
        """The content of files that could not be decoded and have tries left."""
        last = read_output(self.spark, self.root, "audit").groupBy("path").agg(
            F.max_by("status", "tries").alias("status"), F.max("tries").alias("tries"))
        paths = [row.path for row in last.where((F.col("status") == "failed") & (F.col("tries") < MAX_TRIES)).collect()]
        if not paths:
            return self.spark.createDataFrame([], "path string, content binary")
        return self.spark.read.format("binaryFile").load(paths).select("path", "content")

    def publish(self, files: DataFrame, label: str) -> None:
        """Extract ``files`` (``path`` and ``content``) in one commit; a label that is in the log is done."""
        if is_committed(self.spark, self.root, label):
            return
        name = F.regexp_extract("path", r"([^/=]+\.grib)", 1)
        files = files.withColumn("model_run", run_from_file_name(name)).withColumn(
            "valid_time", valid_time_from_file_name(name)).join(broadcast_if_small(self.wanted), SLOT, "left")
        decoded = decode_grids(files.where("listed").select("path", "content"), self.decoder, list(LAYERS)).persist()
        listing = files.select("path", *SLOT, "listed").persist()
        cells = decoded.where("fault is null").select("path", "cell_id", "lat", "lon").distinct()
        grids = cells.groupBy("path").agg(
            F.bit_xor(F.xxhash64("cell_id", "lat", "lon")).bitwiseXOR(F.lit(self.registry)).alias("grid")).persist()
        lookup, present = self._station_cells(cells, grids)

        values = decoded.where("fault is null").join(broadcast_if_small(listing), "path").join(
            broadcast_if_small(grids), "path")
        samples = [station_samples(values.where(F.col("grid") == grid), self.stations,
                                   lookup.where(F.col("grid") == grid)).dropDuplicates(["record_key"]) for grid in present]
        batch = Batch(self.spark, self.root, label)
        counts = self.spark.createDataFrame([], "model_run timestamp, valid_time timestamp, n long")
        if samples:
            rows = reduce(DataFrame.unionByName, samples).persist()
            new = self._new("stations", rows).persist()
            zones = self._new("zones", zone_samples(rows, self.stations)).persist()
            counts = new.groupBy(*SLOT).agg(F.count("*").alias("n"))
            for table, key, found in (("stations", "station_id", new), ("zones", "zone", zones)):
                batch.write(table, found, ["run"])
                batch.write("records", records(found, "record_key", [key, *SLOT, *FORECAST_VALUES]).withColumn(
                    "topic", F.lit(f"{key.removesuffix('_id')}_forecast")))
        batch.write("audit", self._audit(listing, decoded, counts))
        batch.commit()
        for table in (decoded, listing, grids, *((rows, new, zones) if samples else ())):
            table.unpersist()

    def _audit(self, listing: DataFrame, decoded: DataFrame, counts: DataFrame) -> DataFrame:
        faults = decoded.groupBy("path").agg(F.max("fault").alias("fault"), F.lit(True).alias("read"))
        tried = read_output(self.spark, self.root, "audit").groupBy("path").agg(F.max("tries").alias("before"))
        fault = F.when(F.col("read").isNull(), "no values").otherwise(F.col("fault"))
        status = (F.when(F.col("listed").isNull(), "skipped").when(fault.isNotNull(), "failed")
                  .when(F.col("n") > 0, "published").otherwise("skipped"))
        return (listing.join(faults, "path", "left").join(tried, "path", "left").join(counts, SLOT, "left")
                .withColumn("status", status).select(
                    "path", *SLOT, "status",
                    F.when(F.col("listed").isNull(), "not listed").when(F.col("status") == "failed", fault)
                    .when(F.col("status") == "skipped", "published before").alias("reason"),
                    F.when(F.col("status") == "published", F.col("n")).otherwise(0).alias("n_published"),
                    (F.coalesce("before", F.lit(0)) + 1).alias("tries")))


def start_extraction(files: DataFrame, extraction: Extraction, available_now: bool = True) -> StreamingQuery:
    """Start extracting the streaming ``files`` (format ``binaryFile``), failed ones of earlier runs first."""
    failed = extraction.failed_files()
    if not failed.isEmpty():
        extraction.publish(failed, f"retry {uuid.uuid4().hex}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        extraction.publish(batch.select("path", "content").unionByName(extraction.failed_files()), f"batch {batch_id}")

    return start(files.writeStream.foreachBatch(each_batch), f"{extraction.root}/checkpoint", available_now)


def published_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The published forecasts of stations and zones in one table, by ``kind`` and ``id``."""
    stations, zones = (read_output(spark, root, name) for name in ("stations", "zones"))
    columns = ["kind", "id", *SLOT, "n_stations", *FORECAST_VALUES]
    return (stations.withColumn("kind", F.lit("station")).withColumn("n_stations", F.lit(1).cast("long"))
            .withColumnRenamed("station_id", "id").select(*columns)
            .unionByName(zones.withColumn("kind", F.lit("zone")).withColumnRenamed("zone", "id").select(*columns)))
