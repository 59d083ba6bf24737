"""Price validation, first-fetch dedup and archive behaviour on small built inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from nordpulse import schemas
from nordpulse.plans import prices
from nordpulse.plans.ingest import PRICES, archive_batch, archived, forward, published, rejected
from nordpulse.sinks.commits import Batch

T0 = dt.datetime(2024, 10, 1, 12, 0, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    full = [(seq, hu, hd, area, dkk, eur, T0) for seq, hu, hd, area, dkk, eur in rows]
    return spark.createDataFrame(full, schemas.PRICE_FEED)


def test_first_fetch_wins(spark):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 75.0, 10.0),
                      (2, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 90.0, 12.0)])
    rows = prices.price_archive(df).collect()
    assert len(rows) == 1 and rows[0]["spot_price_eur"] == 10.0 and rows[0]["seq"] == 1
    assert rows[0]["record_key"] == "2024-10-01T10:00:00_DK1"


def test_dst_end_keeps_two_hours(spark):
    df = feed(spark, [(1, "2024-10-27T00:00:00", "2024-10-27T02:00:00", "DK1", 1.0, 1.0),
                      (2, "2024-10-27T01:00:00", "2024-10-27T02:00:00", "DK1", 2.0, 2.0)])
    rows = prices.price_archive(df).collect()
    assert len(rows) == 2
    assert {str(r["hour_dk"]) for r in rows} == {"2024-10-27 02:00:00"}
    stats = prices.daily_stats(prices.price_archive(df)).collect()
    assert stats[0]["n_hours"] == 2


def test_null_price_does_not_hide_later_valid_fetch(spark):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK2", 75.0, None),
                      (2, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK2", 90.0, 12.0),
                      (3, "bad", "2024-10-01T12:00:00", "DK2", 90.0, 12.0),
                      (4, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "SE3", None, None)])
    valid, rejects = prices.split_valid(df)
    assert [r["spot_price_eur"] for r in prices.archive_rows(valid).collect()] == [12.0]
    reasons = {r["seq"]: r["reason"] for r in rejects.collect()}
    assert reasons == {1: "spot_price_eur", 3: "hour_utc"}


def test_zone_text_is_exact(spark):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "dk1", 1.0, 1.0),
                      (2, "2024-10-01T10:00:00", "2024-10-01T12:00:00", " DK1", 1.0, 1.0)])
    assert prices.price_archive(df).count() == 0


def test_spread_needs_both_zones(spark):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 1.0, 10.0),
                      (2, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK2", 1.0, 14.5),
                      (3, "2024-10-01T11:00:00", "2024-10-01T13:00:00", "DK1", 1.0, 9.0)])
    rows = prices.spread(prices.price_archive(df)).collect()
    assert len(rows) == 1 and rows[0]["spread_eur"] == 4.5


def test_page_numbers_rows_newest_first(spark):
    rows = [(i, f"2024-10-01T{h:02d}:00:00", f"2024-10-01T{h:02d}:00:00", area, 1.0, float(h))
            for i, (h, area) in enumerate((h, a) for h in range(10) for a in ("DK1", "DK2"))]
    page = prices.page(prices.price_archive(feed(spark, rows)), offset=3, limit=4).collect()
    assert [r["row_no"] for r in page] == [4, 5, 6, 7]
    assert [(r["hour_utc"].hour, r["price_area"]) for r in page] == [(8, "DK2"), (7, "DK1"), (7, "DK2"), (6, "DK1")]


def test_archive_rerun_adds_nothing(spark, tmp_path):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 75.0, 10.0),
                      (2, "2024-11-01T10:00:00", "2024-11-01T11:00:00", "DK2", 75.0, None)])
    root = str(tmp_path)
    assert archive_batch(PRICES, df.limit(0), root) == (0, 0, 0)
    assert archived(spark, PRICES, root).columns == prices.ARCHIVE_COLUMNS
    assert archive_batch(PRICES, df, root) == (1, 0, 1)
    assert archive_batch(PRICES, df, root) == (0, 1, 0)
    later = feed(spark, [(9, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 99.0, 99.0)])
    assert archive_batch(PRICES, later, root) == (0, 1, 0)
    assert [row["seq"] for row in archived(spark, PRICES, root).collect()] == [1]
    assert [row["seq"] for row in rejected(spark, PRICES, root).collect()] == [2]


@pytest.mark.parametrize("step", ["published", "rejects"])
def test_stop_between_archive_and_topic_repeats_and_loses_nothing(spark, tmp_path, monkeypatch, step):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 75.0, 10.0),
                      (2, "2024-10-01T11:00:00", "2024-10-01T13:00:00", "DK2", 75.0, 11.0)])
    root, write = str(tmp_path), Batch.write

    def stop(batch, table, *rest):
        if table == step:
            raise OSError("stopped")
        return write(batch, table, *rest)

    monkeypatch.setattr(Batch, "write", stop)
    with pytest.raises(OSError):
        archive_batch(PRICES, df, root)
    monkeypatch.undo()
    assert archived(spark, PRICES, root).isEmpty() and published(spark, root).isEmpty()
    assert archive_batch(PRICES, df, root) == (2, 0, 0)
    assert archived(spark, PRICES, root).count() == 2
    assert sorted(row["key"] for row in published(spark, root).collect()) == [
        "2024-10-01T10:00:00_DK1", "2024-10-01T11:00:00_DK2"]


def test_published_records_are_forwarded_once(spark, tmp_path):
    row = (1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 75.0, 10.0)
    root, sent = str(tmp_path), []

    def send(records):
        sent.extend((r["topic"], r["key"]) for r in records.collect())

    def fail(records):
        raise OSError("no broker")

    assert forward(spark, root, send) == 0
    archive_batch(PRICES, feed(spark, [row]), root)
    with pytest.raises(OSError):
        forward(spark, root, fail)
    assert (forward(spark, root, send), forward(spark, root, send)) == (1, 0)
    archive_batch(PRICES, feed(spark, [row, (2, "2024-10-01T11:00:00", *row[2:])]), root)
    assert forward(spark, root, send) == 1
    assert sent == [("spot_price", "2024-10-01T10:00:00_DK1"), ("spot_price", "2024-10-01T11:00:00_DK1")]


def test_ingest_counts_classes(spark):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 1.0, 1.0),
                      (2, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 1.0, 1.0),
                      (3, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK2", None, 1.0),
                      (4, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "NO2", 1.0, 1.0)])
    row = prices.daily_ingest_counts(df).first()
    assert (row["n_total"], row["n_new"], row["n_repeat"], row["n_rejected"], row["n_other_zone"]) == (4, 1, 1, 1, 1)


def test_corrections_report_kept_and_latest(spark):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 1.0, 10.0),
                      (2, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 1.0, 12.0),
                      (3, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 1.0, 11.0),
                      (4, "2024-10-01T11:00:00", "2024-10-01T13:00:00", "DK1", 1.0, 5.0),
                      (5, "2024-10-01T11:00:00", "2024-10-01T13:00:00", "DK1", 1.0, 5.0)])
    rows = prices.corrections(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["n_fetches"], r["n_versions"], r["first_eur"], r["last_eur"], r["max_abs_change"]) == (3, 3, 10.0, 11.0, 2.0)


def test_plan_dedup_is_aggregate_with_partial_combine(spark):
    df = feed(spark, [(1, "2024-10-01T10:00:00", "2024-10-01T12:00:00", "DK1", 1.0, 1.0)])
    plan = prices.price_archive(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "Window" not in plan


@pytest.mark.parametrize("offset,limit", [(0, 7), (100, 10_000), (250, 50), (10**9, 10)])
def test_pages_equal_the_sorted_archive(spark, offset, limit):
    archive = prices.home_archive(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    rows = sorted(archive.collect(), key=lambda r: r["price_area"])
    rows.sort(key=lambda r: r["hour_utc"], reverse=True)
    page = sorted(prices.page(archive, offset, limit).collect(), key=lambda r: r["row_no"])
    expected = [(*row, at) for at, row in enumerate(rows, start=1)][offset:offset + limit]
    assert [tuple(r) for r in page] == expected
