"""Archives written and read back, with pages that contain records themselves."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from nordpulse.llm import web_archive

PAGES = "page_id long, url string, html string, digest string, original long"


def expected(rows) -> dict:
    smallest = {}
    for page_id, _, html in rows:
        smallest[html or ""] = min(page_id, smallest.get(html or "", page_id))
    result = {}
    for page_id, _, html in rows:
        payload, first = (html or "").encode(), smallest[html or ""]
        result[page_id] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                           *(("response", None) if page_id == first else ("revisit", first)))
    return result


@pytest.mark.parametrize("part_bytes", [None, 3000])
def test_archives_give_back_every_page(spark, tmp_path, part_bytes):
    rng = random.Random(3)
    magic = web_archive.MAGIC
    # Made-up pages that hold whole records, so that their first lines are no real ones.
    fake = f"{magic}WARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = [None, "", "<p>é日本</p>", "same", fake, f"x{fake}{fake}y", magic, magic * 3, "WARC/1.1", "\r\n\r\n",
             f"{magic}Content-Length: 99999\r\n\r\n", "long " * 4_000, f"{fake}{'z' * 900}"]
    rows = [(i, rng.choice([None, "http://a/b c", "u\r\nWARC-Type: odd"]), rng.choice(texts)) for i in range(-3, 60)]
    folder = f"{tmp_path}/archives"
    web_archive.write_archives(spark.createDataFrame([(*r, "x", 0) for r in rows], PAGES).repartition(3), folder)
    settings = {"spark.sql.files.maxPartitionBytes": part_bytes, "spark.sql.files.openCostInBytes": 10} if part_bytes else {}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = web_archive.read_archives(spark, folder, stretch=part_bytes or web_archive.STRETCH).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected(rows)
    assert len(got) == len(rows) and all(r.intact is (True if r.record_type == "response" else None) for r in got)


def test_equal_and_missing_ids(spark, tmp_path):
    rows = [(2, None, "a"), (2, None, "a"), (None, None, "a"), (None, None, "b"), (3, None, "a")]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    got = [(r.page_id, r.record_type, r.refers_to) for r in web_archive.read_archives(spark, f"{tmp_path}/a").collect()]
    assert sorted(got, key=str) == sorted([(2, "response", None)] * 2 + [(None, "revisit", 2), (None, "response", None),
                                                                         (3, "revisit", 2)], key=str)


def test_no_pages_give_no_records(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/none")
    assert web_archive.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_a_cut_file_is_damaged(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "text " * i) for i in range(9)], PAGES.split(", digest")[0]).coalesce(1)
    web_archive.write_archives(pages, f"{tmp_path}/whole")
    whole = b"".join(path.read_bytes() for path in (tmp_path / "whole").glob("part-*"))
    (tmp_path / "cut").mkdir()
    # Deliberately cut short for the test.
    (tmp_path / "cut" / "part-0").write_bytes(whole[:-20])
    with pytest.raises(ValueError, match="records end at"):
        web_archive.read_archives(spark, f"{tmp_path}/cut")
