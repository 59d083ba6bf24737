"""Catalogue replies against a plain reading of the same JSON."""

import datetime as dt
import json

import pytest

from nordpulse.plans.catalogue import (catalogue_requests, ingest_replies, listed_replies, published_files, rejects,
                                       reply_audit)
from nordpulse.sources.tables import read_table
from tests.conftest import assert_same_rows


def _time(text):
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")


def _expected(rows):
    """Published files by name, reply after reply."""
    files = {}
    for row in sorted(rows, key=lambda r: (r.replied_at, r.response_id)):
        try:
            run, features = _time(row.requested_run), json.loads(row.body)["features"]
        except (TypeError, ValueError, KeyError):
            continue
        if row.http_status != 200:
            continue
        valid = {}
        for f in features:
            try:
                p = f["properties"]
                record = (f["id"], f["asset"]["data"]["href"], f["bbox"], _time(p["modelRun"]), _time(p["datetime"]),
                          _time(p["created"]), row.response_id, row.replied_at)
            except (TypeError, ValueError, KeyError):
                continue
            if None not in record:
                valid.setdefault(f["id"], record)
        current = row.replied_at.replace(hour=row.replied_at.hour // 3 * 3, minute=0, second=0, microsecond=0)
        if run < current and valid or run == current and len(valid) == 61:
            files = valid | files
    return files


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_published_files(spark, folder, request):
    responses = read_table(spark, request.getfixturevalue(folder), "catalogue_responses")
    got = published_files(listed_replies(responses)).collect()
    want = _expected(responses.collect())
    assert want
    assert_same_rows(got, want.values(), folder)


def test_faults_and_repeated_runs(spark, tmp_path):
    def feature(name, **changes):
        return {"id": name, "bbox": [1.0, 2.0], "asset": {"data": {"href": "u/" + name}},
                "properties": dict.fromkeys(("created", "datetime", "modelRun"), "2024-11-01T00:00:00Z"), **changes}

    # Made up for the test: each reply but the first has one fault.
    bodies = [(200, {"features": [feature("a"), feature("a", bbox=[9.0]), feature("b", bbox="none"), 7]}),
              (500, {"features": [feature("c")]}), (200, {"features": "none"}), (200, {"features": []})]
    at = dt.datetime(2024, 11, 1, 7)
    rows = [(i, "2024-11-01T00:00:00Z", at, status, json.dumps(body)) for i, (status, body) in enumerate(bodies)]
    rows += [(4, "yesterday", at, 200, rows[0][4]), (5, rows[0][1], at, 200, rows[0][4] + "}"), (6, None, at, 200, None)]
    responses = spark.createDataFrame(
        rows, "response_id long, requested_run string, replied_at timestamp, http_status int, body string")
    replies = listed_replies(responses)
    assert [(r.file_id, r.bbox) for r in published_files(replies).collect()] == [("a", [1.0, 2.0])]
    assert sorted((r.response_id, r.file_id or "", r.reason) for r in rejects(replies).collect()) == [
        (0, "", "no readable file_id"), (0, "b", "no readable bbox"), (1, "", "request failed"),
        (2, "", "no list of features"), (4, "", "unreadable run"), (5, "", "malformed body"), (6, "", "unreadable run")]
    assert [r.status for r in reply_audit(replies).orderBy("response_id").collect()] == [
        "published", "failed", "failed", "held back", "failed", "failed", "failed"]

    out = str(tmp_path / "out")
    assert [ingest_replies(responses, out), ingest_replies(responses, out)] == [1, 0]
    assert spark.read.parquet(f"{out}/topics").count() == 1
    assert spark.read.parquet(f"{out}/audit").count() == len(rows)


def test_requests_name_the_run(spark):
    runs = spark.createDataFrame([(dt.datetime(2024, 11, 1, 3),)], "model_run timestamp")
    request = catalogue_requests(runs, "grid", "1,2,3,4").first().request
    assert request == "collections/grid/items?modelRun=2024-11-01T03:00:00Z&bbox=1,2,3,4"
