"""Forecast runs: catalogue listings, completeness, catch-up, audit and manifest.

A model run is issued every 3 hours and holds 61 files (lead hours 0-60).
Runs older than 48 hours have expired.  The current run (``as_of`` floored to
3 hours) is publishable only with all 61 files; an older run with any file.
Completeness counts distinct listed files, never the listing's declared count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.functions.timefmt import (RUN_STEP_S, current_model_run, earliest_model_run,
                                         floor_seconds, hours_between, parse_utc_z,
                                         run_from_file_name, valid_time_from_file_name)
from nordpulse.session import work_dir
from nordpulse.sinks.archive import append_new_keys, read_or_empty
from nordpulse.sinks.topics import records, write_records_to_files
from nordpulse.sources.tables import read_table

# Columns of the audit and manifest tables.
AUDIT = "model_run timestamp, n_files bigint, status string, publishable boolean, expired boolean"
MANIFEST = "file_id string, url string, model_run timestamp, valid_time timestamp, lead_hours int"
FILES_PER_RUN = 61
DEFAULT_AS_OF = "2024-12-31T22:30:00Z"


def as_of_col(as_of: str) -> Column:
    ts = F.to_timestamp(F.lit(as_of), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return ts


def run_grid(spark: SparkSession, start: Column, stop: Column) -> DataFrame:
    """Runs every 3 hours from ``start`` to ``stop`` inclusive (none when start > stop)."""
    seq = F.when(start <= stop, F.sequence(start, stop, F.expr(f"INTERVAL {RUN_STEP_S} SECONDS")))
    return spark.range(1).select(F.explode(seq).alias("model_run"))


def listed(files: DataFrame) -> DataFrame:
    """Listings with readable run and valid times as timestamps."""
    return (files.withColumn("run_ts", parse_utc_z("model_run"))
            .withColumn("valid_ts", parse_utc_z("valid_time")))


def files_per_run(files: DataFrame) -> DataFrame:
    """Distinct listed files per readable run."""
    return (listed(files).where(F.col("run_ts").isNotNull())
            .select(F.col("run_ts").alias("model_run"), "file_id").distinct()
            .groupBy("model_run").agg(F.count(F.lit(1)).alias("n_files")))


def name_check(files: DataFrame) -> DataFrame:
    """Per distinct file name: the run and valid time it encodes and whether listings agree."""
    run_n, valid_n = run_from_file_name("file_id"), valid_time_from_file_name("file_id")
    rows = listed(files).withColumn("run_from_name", run_n).withColumn("valid_from_name", valid_n)
    agrees = F.coalesce((F.col("run_ts") == F.col("run_from_name"))
                        & (F.col("valid_ts") == F.col("valid_from_name")), F.lit(False))
    return (rows.groupBy("file_id")
            .agg(F.first("run_from_name").alias("run_from_name"),
                 F.first("valid_from_name").alias("valid_from_name"),
                 F.bool_and(agrees).alias("name_matches")))


def file_name_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each listed file name encodes the run and valid time it is listed under."""
    return name_check(read_table(spark, base, "forecast_files"))


def run_counts(files: DataFrame) -> DataFrame:
    """Per run: distinct files and listings, rows, declared count, first listing time."""
    return (listed(files).where(F.col("run_ts").isNotNull())
            .groupBy(F.col("run_ts").alias("model_run"))
            .agg(F.count_distinct("file_id").alias("n_files"),
                 F.count_distinct("listing_id").alias("n_listings"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.max("declared_count").alias("max_declared"),
                 F.min("listed_at").alias("first_listed_at"))
            .withColumn("complete", F.col("n_files") == FILES_PER_RUN))


def run_file_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per model run, distinct files listed against what the listings declared."""
    return run_counts(read_table(spark, base, "forecast_files"))


def latest_run(files: DataFrame) -> DataFrame:
    """The newest run encoded in a file name and its distinct file count (one row, nulls when none)."""
    per_run = (files.select(run_from_file_name("file_id").alias("run"), "file_id")
               .where(F.col("run").isNotNull()).distinct()
               .groupBy("run").agg(F.count(F.lit(1)).alias("n")))
    return per_run.agg(F.max("run").alias("latest_model_run"),
                       F.max_by("n", "run").alias("n_files"))


def latest_model_run(spark: SparkSession, base: str) -> DataFrame:
    """The newest forecast run among the listed file names."""
    return latest_run(read_table(spark, base, "forecast_files"))


def _latest_listed(files: DataFrame) -> DataFrame:
    return listed(files).agg(F.max("run_ts").alias("latest"))


def catch_up(spark: SparkSession, files: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Runs the poller would request next: from the newest listed run + 3 h (not
    before the 48-hour horizon) up to the current run."""
    t = as_of_col(as_of)
    bounds = _latest_listed(files).select(
        F.greatest(F.col("latest") + F.expr(f"INTERVAL {RUN_STEP_S} SECONDS"),
                   earliest_model_run(t)).alias("first"))
    first = F.coalesce(F.col("first"), earliest_model_run(t))
    current = current_model_run(t)
    runs = bounds.select(F.explode(F.when(first <= current, F.sequence(
        first, current, F.expr(f"INTERVAL {RUN_STEP_S} SECONDS")))).alias("model_run"))
    return (runs.join(files_per_run(files), "model_run", "left")
            .select("model_run", F.coalesce("n_files", F.lit(0)).alias("n_files")))


def catch_up_runs(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The runs the catalogue poller would request next."""
    return catch_up(spark, read_table(spark, base, "forecast_files"), as_of)


def is_publishable(n_files: Column, run: Column, current: Column) -> Column:
    """True for the current run with all its files and for older runs with any."""
    return ((run < current) & (n_files >= 1)) | ((run == current) & (n_files == FILES_PER_RUN))


def audit(spark: SparkSession, files: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Status of every grid run from the first listed run up to the current one."""
    t = as_of_col(as_of)
    current, earliest = current_model_run(t), earliest_model_run(t)
    counts = files_per_run(files)
    first = counts.agg(F.min("model_run").alias("first"))
    runs = first.select(F.explode(F.when(
        floor_seconds("first", RUN_STEP_S) <= current,
        F.sequence(floor_seconds("first", RUN_STEP_S), current,
                   F.expr(f"INTERVAL {RUN_STEP_S} SECONDS")))).alias("model_run"))
    n = F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint")
    return (runs.join(counts, "model_run", "left")
            .select("model_run", n.alias("n_files"),
                    F.when(n == FILES_PER_RUN, "complete").when(n >= 1, "incomplete")
                    .otherwise("missing").alias("status"),
                    is_publishable(n, F.col("model_run"), current).alias("publishable"),
                    (F.col("model_run") < earliest).alias("expired")))


def forecast_audit(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The audit table's rows: complete, incomplete or missing; publishable; expired -- per grid run."""
    path = f"{work_dir(spark, 'forecast_audit')}/audit"
    append_audit(audit(spark, read_table(spark, base, "forecast_files"), as_of), path, as_of)
    return read_or_empty(spark, path, f"{AUDIT}, as_of string").drop("as_of")


def pending(spark: SparkSession, files: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Horizon runs that cannot be published yet, flagging those after the newest listed run."""
    t = as_of_col(as_of)
    current = current_model_run(t)
    horizon = run_grid(spark, earliest_model_run(t), current)
    latest = _latest_listed(files).scalar()
    n = F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint")
    rows = (horizon.join(files_per_run(files), "model_run", "left")
            .select("model_run", n.alias("n_files"), latest.alias("latest")))
    waiting = (((F.col("model_run") < current) & (F.col("n_files") == 0))
               | ((F.col("model_run") == current) & (F.col("n_files") != FILES_PER_RUN)))
    return (rows.where(waiting)
            .select("model_run", "n_files",
                    (F.col("latest").isNull() | (F.col("model_run") > F.col("latest")))
                    .alias("after_latest")))


def pending_runs(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Forecast runs inside the 48-hour horizon that cannot be published yet."""
    return pending(spark, read_table(spark, base, "forecast_files"), as_of)


def manifest(spark: SparkSession, files: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every distinct file of the publishable runs inside the 48-hour horizon."""
    t = as_of_col(as_of)
    current, earliest = current_model_run(t), earliest_model_run(t)
    rows = (listed(files).where(F.col("run_ts").isNotNull() & F.col("valid_ts").isNotNull())
            .where((F.col("run_ts") >= earliest) & (F.col("run_ts") <= current)))
    per_file = (rows.groupBy("file_id")
                .agg(F.max_by(F.struct("url", "run_ts", "valid_ts"),
                              F.struct("listed_at", "listing_id")).alias("_f"))
                .select("file_id", F.col("_f.url").alias("url"),
                        F.col("_f.run_ts").alias("model_run"),
                        F.col("_f.valid_ts").alias("valid_time")))
    counts = (rows.select(F.col("run_ts").alias("model_run"), "file_id").distinct()
              .groupBy("model_run").agg(F.count(F.lit(1)).alias("n_files")))
    ok = counts.where(is_publishable(F.col("n_files"), F.col("model_run"), current)).select("model_run")
    return (per_file.join(ok, "model_run", "left_semi")
            .select("file_id", "url", "model_run", "valid_time",
                    hours_between("valid_time", "model_run").alias("lead_hours")))


def forecast_manifest(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The manifest that the download workers read, with each file's record published."""
    out_dir = work_dir(spark, "forecast_manifest")
    write_manifest(manifest(spark, read_table(spark, base, "forecast_files"), as_of), f"{out_dir}/manifest",
                   lambda recs: write_records_to_files(recs, f"{out_dir}/published", "forecast_urls"))
    return read_or_empty(spark, f"{out_dir}/manifest", MANIFEST)


def append_audit(audit_rows: DataFrame, path: str, as_of: str = DEFAULT_AS_OF) -> int:
    """Append one audit row per run and outcome not yet recorded; returns rows added.

    Rerunning with the same status adds nothing; a run whose status changes
    (missing -> complete) gets a new row.
    """
    rows = audit_rows.withColumn("as_of", F.lit(as_of))
    return append_new_keys(rows, path, ["model_run", "status", "publishable", "expired"])


def write_manifest(files: DataFrame, path: str, publish=None) -> int:
    """Add new manifest files to the table the download workers read.

    ``publish`` receives each new file's record keyed by ``file_id`` before it
    is written (see ``sinks.topics``).
    """
    hook = None if publish is None else (
        lambda new: publish(records(new, "file_id", ["url", "model_run", "valid_time", "lead_hours"])))
    return append_new_keys(files, path, ["file_id"], before_write=hook)
