"""Compaction keeps every message once, also after an interrupted run."""

import datetime as dt

from pyspark.sql import functions as F

from nordpulse.sinks.archive import append_rows
from nordpulse.sinks.compaction import FOLDER, compact, compaction_report, folders
from tests.conftest import assert_same_rows


def _messages(spark, offsets):
    # Made up for the test, with null, blank and long values.
    values = [None, "", " ø \n", "x" * 5000]
    rows = [("t", 0, i, None if i % 3 else "k", values[i % 4], dt.datetime(2024, 11, 1 + i % 2)) for i in offsets]
    return spark.createDataFrame(rows, "topic string, partition_id int, msg_offset long, msg_key string, "
                                       "msg_value string, msg_time timestamp").withColumn("landing_date", F.to_date("msg_time"))


def test_compaction(spark, tmp_path):
    landed, compacted = str(tmp_path / "landed"), str(tmp_path / "compacted")
    for start in range(0, 40, 10):
        append_rows(_messages(spark, range(start, start + 10)), landed, FOLDER)
    # An interrupted run copied some messages of one day.
    append_rows(_messages(spark, (0, 2, 4)), compacted, FOLDER)
    compact(spark, landed, compacted)
    columns = _messages(spark, [0]).columns
    want = spark.read.parquet(landed).select(columns).collect()
    assert_same_rows(spark.read.parquet(compacted).select(columns).collect(), want)

    report = {r.landing_date.day: r for r in compaction_report(spark, landed, compacted).collect()}
    assert (report[1].n_messages, report[1].n_null_key, report[1].n_null_value) == (20, 13, 10)
    assert report[1].value_bytes == 10 * len(" ø \n".encode())
    assert (report[2].files_before, report[2].files_after) == (4, 1)

    before = folders(spark.read.parquet(compacted)).collect()
    compact(spark, landed, compacted)
    assert_same_rows(folders(spark.read.parquet(compacted)).collect(), before)
    append_rows(_messages(spark, range(40, 44)), landed, FOLDER)
    compact(spark, landed, compacted)
    assert spark.read.parquet(compacted).count() == 44
