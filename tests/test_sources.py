"""Sources on local files: paged REST reads, ZIP lines, grid decoding, wire framing."""

from __future__ import annotations

import io
import json
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThanOrEqual, IsNotNull, LessThan

from nordpulse.plans.ingest import PRICES
from nordpulse.sinks.topics import frame, schema_id, unframe
from nordpulse.sources import rest
from nordpulse.sources.files import archive_lines, fetch_and_decode
from nordpulse.sources.transport import FolderTransport, response_name

SCHEMA = "HourUTC string, PriceArea string, SpotPriceEUR double"


def write(root, name, body):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(body if isinstance(body, bytes) else body.encode())


def serve_pages(root, lo, hi, records, page_size):
    for offset in range(0, len(records) + 1, page_size):
        params = {"start": lo, "end": hi, "offset": str(offset), "limit": str(page_size)}
        write(root, response_name("prices", params),
              json.dumps({"records": records[offset:offset + page_size]}))


def read(spark, root, start, end, page_size):
    rest.register(spark)
    return (spark.read.format("nordpulse_rest").schema(SCHEMA).option("folder", root)
            .option("dataset", "prices").option("start", start).option("end", end)
            .option("slice_days", "7").option("page_size", str(page_size)).load())


def records(n, tag):
    return [{"HourUTC": f"{tag}-{i}", "PriceArea": "DK1", "SpotPriceEUR": float(i)} for i in range(n)]


def test_slices_are_newest_first_and_clipped():
    got = rest.slices(rest._parse("2024-09-01T00:00"), rest._parse("2024-09-17T00:00"), 7)
    assert got == [("2024-09-10T00:00", "2024-09-17T00:00"), ("2024-09-03T00:00", "2024-09-10T00:00"),
                   ("2024-09-01T00:00", "2024-09-03T00:00")]


def test_paging_short_and_full_pages(spark, tmp_path):
    root = str(tmp_path)
    serve_pages(root, "2024-09-08T00:00", "2024-09-15T00:00", records(6, "a"), 3)   # two full pages + empty
    serve_pages(root, "2024-09-01T00:00", "2024-09-08T00:00", records(4, "b"), 3)   # full + short
    rows = read(spark, root, "2024-09-01T00:00", "2024-09-15T00:00", 3).collect()
    assert sorted(r["HourUTC"] for r in rows) == sorted([f"a-{i}" for i in range(6)] + [f"b-{i}" for i in range(4)])


def test_failed_page_fails_the_read(spark, tmp_path):
    root = str(tmp_path)
    serve_pages(root, "2024-09-08T00:00", "2024-09-15T00:00", records(3, "a"), 3)
    os.remove(os.path.join(root, response_name("prices", {"start": "2024-09-08T00:00", "end": "2024-09-15T00:00",
                                                           "offset": "3", "limit": "3"})))
    with pytest.raises(Exception):
        read(spark, root, "2024-09-08T00:00", "2024-09-15T00:00", 3).collect()


def test_filters_change_the_requests():
    day = [GreaterThanOrEqual(("HourUTC",), "2024-09-08T12:00:00"), LessThan(("HourUTC",), "2024-09-09")]
    reader = rest.RestBatchReader({"start": "2024-09-01T00:00", "end": "2024-10-01T00:00",
                                   "time_field": "HourUTC", "filter": '{"Kind": ["spot"]}'}, None)
    asked = [*day, EqualTo(("PriceArea",), "DK1"), EqualTo(("Kind",), "other"), EqualTo(("SpotPriceEUR",), 1.0),
             LessThan(("HourUTC",), "soon"), IsNotNull(("PriceArea",))]
    assert list(reader.pushFilters(asked)) == asked
    assert [(p.start, p.end) for p in reader.partitions()] == [("2024-09-08T12:00", "2024-09-09T00:01")]
    assert json.loads(reader.options["filter"]) == {"Kind": ["spot"], "PriceArea": ["DK1"]}


def test_filtered_read_asks_only_for_matching_pages(spark, tmp_path):
    # Only the narrowed request has an answer; any other request fails the read.
    params = {"start": "2024-09-03T00:00", "end": "2024-09-08T00:00", "offset": "0", "limit": "10",
              "filter": '{"PriceArea": ["DK1", "DK2"]}'}
    found = [{"HourUTC": f"2024-09-0{d}T00:00:00", "PriceArea": area, "SpotPriceEUR": 1.0}
             for d in (3, 4) for area in ("DK1", "SE3")]
    write(str(tmp_path), response_name("prices", params), json.dumps({"records": found}))
    rest.register(spark)
    rows = (spark.read.format("nordpulse_rest").schema(SCHEMA).option("folder", str(tmp_path))
            .option("dataset", "prices").option("start", "2024-09-01T00:00").option("end", "2024-09-08T00:00")
            .option("page_size", "10").option("time_field", "HourUTC").load()
            .where("HourUTC >= '2024-09-03T00:00:00' AND PriceArea IN ('DK1', 'DK2')").collect())
    assert [(r["HourUTC"][:10], r["PriceArea"]) for r in rows] == [("2024-09-03", "DK1"), ("2024-09-04", "DK1")]


def test_archive_lines(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        archive.writestr("a.csv", "h1,h2\n1,2\r\n3,4")
        archive.writestr("dir/b.txt", "")
    write(str(tmp_path), "year.zip", buf.getvalue())
    rows = archive_lines(spark, str(tmp_path / "*.zip"), chunk_rows=2).orderBy("member", "line_no").collect()
    assert [(r["archive"], r["member"], r["line_no"], r["line"]) for r in rows] == \
        [("year.zip", "a.csv", 1, "h1,h2"), ("year.zip", "a.csv", 2, "1,2"), ("year.zip", "a.csv", 3, "3,4")]


def test_one_large_archive_feeds_many_tasks(spark, tmp_path):
    # A hole of 2 GB before the members, which takes no disk space.
    path = tmp_path / "old years.zip"
    with open(path, "wb") as file:
        file.truncate(2**31 + 10)
    with zipfile.ZipFile(path, "a", zipfile.ZIP_DEFLATED) as archive:
        for month in range(12):
            archive.writestr(f"{month}.csv", f"month\n{month}\n")
    rows = (archive_lines(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect())
    assert sorted((int(r["member"][:-4]), r["line"]) for r in rows if r["line_no"] == 2) == [
        (month, str(month)) for month in range(12)]
    assert len(rows) == 24 and len({r["task"] for r in rows}) > 3


def test_fetch_and_decode_reports_missing_files(spark, tmp_path):
    cells = pd.DataFrame({"message_no": [1, 2, 1], "layer": ["2 metre temperature", "2 metre temperature", "x"],
                          "cell_id": [7, 7, 7], "lat": [55.0] * 3, "lon": [10.0] * 3, "value": [280.0, 1.0, 2.0]})
    body = io.BytesIO()
    cells.to_parquet(body, index=False)
    write(str(tmp_path), "grid/a.grib", body.getvalue())
    manifest = spark.createDataFrame(
        [("a.grib", "https://host/grid/a.grib"), ("b.grib", "https://host/grid/b.grib")], "file_id string, url string"
    ).withColumn("model_run", F.current_timestamp()).withColumn("valid_time", F.current_timestamp())
    rows = fetch_and_decode(manifest, FolderTransport(str(tmp_path)), layers=["2 metre temperature"]).collect()
    decoded = [r for r in rows if r["file_id"] == "a.grib"]
    assert sorted(r["message_no"] for r in decoded) == [1, 2]
    missing = [r for r in rows if r["file_id"] == "b.grib"]
    assert len(missing) == 1 and missing[0]["status"] == 404 and missing[0]["cell_id"] is None


def test_registry_framing_round_trip(spark):
    df = spark.createDataFrame([('{"a": 1}',)], "v string")
    framed = df.select(frame(F.col("v").cast("binary"), 4242).alias("value"))
    row = framed.select(schema_id(F.col("value")).alias("id"),
                        unframe(F.col("value")).cast("string").alias("payload")).first()
    assert (row["id"], row["payload"]) == (4242, '{"a": 1}')
