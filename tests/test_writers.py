"""Jobs that write tables: audit trail, manifest, observation outputs, training table."""

from __future__ import annotations

import os

from nordpulse.plans import daily, observations, runs
from nordpulse.sources.tables import read_table


def base(folder="sf0.001"):
    return f"{os.environ['TEST_DATA_DIR']}/{folder}"


def test_audit_and_manifest_are_append_only(spark, tmp_path):
    files = read_table(spark, base(), "forecast_files")
    audit = runs.audit(spark, files)
    path = str(tmp_path / "audit")
    first = runs.append_audit(audit, path)
    assert first == audit.count() and runs.append_audit(audit, path) == 0
    published = []
    manifest = runs.manifest(spark, files)
    n = runs.write_manifest(manifest, str(tmp_path / "manifest"), publish=lambda recs: published.append(recs.count()))
    assert n == manifest.count() and published == [n]
    assert runs.write_manifest(manifest, str(tmp_path / "manifest")) == 0


def test_observation_tables_from_one_read(spark, tmp_path):
    out = str(tmp_path / "obs")
    observations.write_observation_tables(spark, base(), out)
    rows = spark.read.parquet(f"{out}/station_rows").count()
    assert rows == observations.station_observation_rows(spark, base()).count()
    assert spark.read.parquet(f"{out}/zone_means").count() == observations.zone_observation_avg(spark, base()).count()
    rejects = spark.read.parquet(f"{out}/rejects")
    assert {r["reason"] for r in rejects.select("reason").distinct().collect()} <= {"incomplete", "unknown_station"}


def test_training_table_written(spark, tmp_path):
    path = str(tmp_path / "training")
    daily.write_training_table(spark, base("sf0.01"), path)
    assert spark.read.parquet(path).count() == daily.training_table(spark, base("sf0.01")).count()


def _files_per_folder(path):
    counts = {}
    for folder, _, names in os.walk(path):
        n = sum(1 for name in names if name.endswith(".parquet"))
        if n:
            counts[folder] = n
    return counts


def test_partitioned_writes_cluster_rows_by_folder_with_adaptive_execution_off(spark, tmp_path):
    # Streaming micro-batches run with adaptive execution off; the write must
    # still put each folder's rows into few files, and a hot day must not end
    # up in a single task's file.
    from pyspark.sql import functions as F

    from nordpulse.sinks.archive import append_rows

    days = (spark.range(0, 40_000, 1, 8)
            .withColumn("day", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 20))
            .withColumn("day", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day").cast("int"))))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        append_rows(days, str(tmp_path / "t"), ["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    counts = _files_per_folder(str(tmp_path / "t"))
    assert len(counts) == 20
    assert sum(counts.values()) <= 20 + 8
    hot = [n for folder, n in counts.items() if folder.endswith("day=2024-01-01")]
    assert hot and hot[0] >= 2
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.count() == 40_000 and back.select("id").distinct().count() == 40_000


def test_offset_floor_keeps_new_keys_exact(spark, tmp_path):
    from nordpulse.sinks.archive import append_new_keys

    path = str(tmp_path / "landed")
    schema = "topic string, partition_id int, msg_offset bigint, v string"
    first = [("a", p, o, "x") for p in (0, 1) for o in range(10)] + [("b", 0, 3, "x")]
    floor = ("msg_offset", ["topic", "partition_id"])
    keys = ["topic", "partition_id", "msg_offset"]
    assert append_new_keys(spark.createDataFrame(first, schema), path, keys, ["topic"], floor=floor) == 21
    # Replays overlapping the tail, a new partition, a new topic and a null offset.
    second = [("a", 0, o, "y") for o in range(5, 13)] + [("a", 1, 0, "y"), ("a", 2, 0, "y"),
                                                        ("b", 0, 3, "y"), ("c", 0, None, "y")]
    assert append_new_keys(spark.createDataFrame(second, schema), path, keys, ["topic"], floor=floor) == 5
    stored = spark.read.parquet(path)
    assert stored.count() == 26
    assert stored.where("v = 'y'").select("topic", "partition_id", "msg_offset").orderBy(
        "topic", "partition_id", "msg_offset").collect() == [
        ("a", 0, 10), ("a", 0, 11), ("a", 0, 12), ("a", 2, 0), ("c", 0, None)]


def test_published_prices_can_be_parsed_back(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from nordpulse.plans import ingest, messages, prices

    summary = ingest.ingest(spark, ingest.PRICES, sf0001, str(tmp_path)).first()
    published = ingest.published(spark, str(tmp_path))
    log = published.select("topic", F.lit(0).alias("partition_id"), F.monotonically_increasing_id().alias("msg_offset"),
                           F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"))
    parsed, rejects = messages.price_records(log)
    columns = ["hour_utc", "price_area", "spot_price_dkk", "spot_price_eur"]
    archive = prices.home_archive(spark, sf0001).select(columns)
    assert rejects.count() == 0 and parsed.count() == archive.count() == summary["new_keys"]
    as_float = lambda df: {(r[0], r[1], round(r[2], 3), round(r[3], 3)) for r in df.select(columns).collect()}
    assert as_float(parsed) == as_float(archive)
    assert ingest.ingest(spark, ingest.PRICES, sf0001, str(tmp_path)).first()["new_keys"] == 0
