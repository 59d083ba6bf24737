"""Forecast file records from the catalogue's raw replies.

A reply lists the files of the run it was asked for.  The catalogue answers
while a run is still being published, so the newest run is held back until a
reply has all its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.functions.timefmt import current_model_run, format_utc_z, parse_utc_z
from nordpulse.plans.messages import is_json_object
from nordpulse.plans.runs import is_publishable, pending
from nordpulse.session import work_dir
from nordpulse.sinks.archive import append_new_keys
from nordpulse.sinks.topics import records, write_records_to_files
from nordpulse.sources.tables import read_table

TOPIC = "forecast_urls"
COLLECTION, BOX = "nwpx_nord_sf", "7,54,16,58"

# The parts of a listed file; each feature is parsed alone, so a malformed one spoils no other.
FEATURE = ("id string, bbox array<double>, asset struct<data: struct<href: string>>, "
           "properties struct<created: string, datetime: string, modelRun: string>")


def catalogue_requests(runs: DataFrame, collection: str = COLLECTION, box: str = BOX) -> DataFrame:
    """One request per run in ``model_run``; the client adds the credentials when it sends them."""
    return runs.select("model_run", F.concat(F.lit(f"collections/{collection}/items?modelRun="),
                                             format_utc_z("model_run"), F.lit(f"&bbox={box}")).alias("request"))


def pending_run_requests(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue requests for the runs that cannot be published yet."""
    return catalogue_requests(pending(spark, read_table(spark, base, "forecast_files")))


def _file(feature: Column) -> Column:
    """A feature as a file record, with the first fault that makes it invalid."""
    f = F.from_json(feature, FEATURE)
    times = {name: parse_utc_z(f["properties"][key])
             for name, key in (("model_run", "modelRun"), ("valid_time", "datetime"), ("created", "created"))}
    parts = {"file_id": f["id"], "url": f["asset"]["data"]["href"], "bbox": f["bbox"], **times}
    fault = F.coalesce(*[F.when(value.isNull(), F.lit(f"no readable {name}")) for name, value in parts.items()])
    return F.struct(*[value.alias(name) for name, value in parts.items()], fault.alias("fault"))


def listed_replies(responses: DataFrame) -> DataFrame:
    """Every reply with the files it lists and what to do with it.

    ``fault`` says why a reply is unusable.  ``files`` are its valid files,
    ``invalid`` the other features, and ``n_files`` counts distinct file names.
    Only the files of ``publishable`` replies may be published.
    """
    run = parse_utc_z("requested_run")
    body = F.when((F.col("http_status") == 200) & is_json_object(F.col("body")), F.col("body"))
    features = F.from_json(body, "features array<string>")["features"]
    fault = (F.when(~F.col("http_status").eqNullSafe(200), "request failed")
             .when(F.col("run").isNull(), "unreadable run")
             .when(body.isNull(), "malformed body")
             .when(F.col("features").isNull(), "no list of features"))
    count = F.size(F.array_distinct(F.transform("files", lambda f: f["file_id"])))
    return (responses.withColumn("run", run).withColumn("features", features)
            .withColumn("fault", fault)
            .withColumn("features", F.when(F.col("fault").isNull(), F.transform("features", _file))
                        .otherwise(F.array()))
            .select("response_id", "requested_run", "replied_at", "fault", "run",
                    F.filter("features", lambda f: f["fault"].isNull()).alias("files"),
                    F.filter("features", lambda f: f["fault"].isNotNull()).alias("invalid"))
            .withColumn("n_files", count)
            .withColumn("publishable", F.col("fault").isNull() & is_publishable(
                F.col("n_files"), F.col("run"), current_model_run("replied_at"))))


def published_files(replies: DataFrame) -> DataFrame:
    """One row per file of the publishable replies, from the earliest reply that lists it."""
    rows = (replies.where("publishable")
            .select("response_id", "replied_at", F.posexplode("files").alias("place", "file")))
    first = F.min_by(F.struct("file", "response_id", "replied_at"), F.struct("replied_at", "response_id", "place"))
    return (rows.groupBy(F.col("file.file_id").alias("file_id")).agg(first.alias("first"))
            .select("file_id", *[F.col(f"first.file.{c}").alias(c)
                                 for c in ("url", "bbox", "model_run", "valid_time", "created")],
                    F.col("first.response_id").alias("response_id"),
                    F.col("first.replied_at").alias("published_at")))


def rejects(replies: DataFrame) -> DataFrame:
    """Unusable replies and invalid features, with the reason."""
    whole = replies.where("fault is not null").select(
        "response_id", "requested_run", F.lit(None).cast("string").alias("file_id"), F.col("fault").alias("reason"))
    features = (replies.select("response_id", "requested_run", F.explode("invalid").alias("file"))
                .select("response_id", "requested_run", "file.file_id", F.col("file.fault").alias("reason")))
    return whole.unionByName(features)


def reply_audit(replies: DataFrame) -> DataFrame:
    """What became of each reply: failed, held back or published."""
    status = (F.when(F.col("fault").isNotNull(), "failed").when(F.col("publishable"), "published")
              .otherwise("held back"))
    return replies.select("response_id", "requested_run", "replied_at", "n_files",
                          F.size("invalid").alias("n_invalid"), status.alias("status"))


def file_records(files: DataFrame) -> DataFrame:
    """Files as topic records keyed by file name."""
    properties = F.struct(format_utc_z("created").alias("created"), format_utc_z("valid_time").alias("datetime"),
                          format_utc_z("model_run").alias("modelRun"))
    return records(files, "file_id", ["url", "bbox", properties.alias("properties")])


def ingest_replies(responses: DataFrame, out_dir: str) -> int:
    """Publish the files not published before and audit new replies; returns the number of files."""
    replies = listed_replies(responses)
    count = append_new_keys(
        published_files(replies), f"{out_dir}/files", ["file_id"],
        before_write=lambda new: write_records_to_files(file_records(new), f"{out_dir}/topics", TOPIC))
    append_new_keys(reply_audit(replies), f"{out_dir}/audit", ["response_id"])
    return count


def forecast_catalogue_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The forecast files published from all replies of the catalogue."""
    responses = read_table(spark, base, "catalogue_responses")
    out_dir = work_dir(spark, "forecast_catalogue_ingest")
    if not ingest_replies(responses, out_dir):
        return published_files(listed_replies(responses))
    return spark.read.parquet(f"{out_dir}/files")


def forecast_catalogue_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue replies and listed files that cannot be used, with the reason."""
    return rejects(listed_replies(read_table(spark, base, "catalogue_responses")))


def forecast_catalogue_audit(spark: SparkSession, base: str) -> DataFrame:
    """What became of each reply of the catalogue."""
    return reply_audit(listed_replies(read_table(spark, base, "catalogue_responses")))
