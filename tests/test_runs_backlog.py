"""Forecast run bookkeeping and consumer backlog on small built inputs."""

from __future__ import annotations

import datetime as dt

from nordpulse import schemas
from nordpulse.plans import backlog, runs

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def listing(spark, run_files):
    rows = []
    for run, leads in run_files:
        for lead in leads:
            name = f"NWPX_NORD_SF_{run.replace(':', '').replace('Z', '')}Z_{lead:02d}.grib"
            rows.append((1, name, "u", [0.0], run, run, run, 61, T))
    return spark.createDataFrame(rows, schemas.FORECAST_FILES)


def test_cold_start_pending_horizon(spark):
    rows = runs.pending(spark, listing(spark, []), as_of="2024-11-16T16:00:00Z").collect()
    assert len(rows) == 16
    assert str(min(r["model_run"] for r in rows)) == "2024-11-14 18:00:00"
    assert str(max(r["model_run"] for r in rows)) == "2024-11-16 15:00:00"
    assert all(r["after_latest"] for r in rows)


def test_publishable_rules(spark):
    files = listing(spark, [("2024-11-16T15:00:00Z", range(60)), ("2024-11-16T12:00:00Z", range(61)),
                            ("2024-11-16T09:00:00Z", range(1))])
    audit = {str(r["model_run"])[11:16]: (r["status"], r["publishable"])
             for r in runs.audit(spark, files, as_of="2024-11-16T16:00:00Z").collect()}
    assert audit["15:00"] == ("incomplete", False)
    assert audit["12:00"] == ("complete", True)
    assert audit["09:00"] == ("incomplete", True)
    current_62 = listing(spark, [("2024-11-16T15:00:00Z", range(62))])
    assert runs.audit(spark, current_62, as_of="2024-11-16T16:00:00Z").first()["publishable"] is False


def test_catch_up_starts_after_latest(spark):
    files = listing(spark, [("2024-11-10T00:00:00Z", range(61))])
    rows = runs.catch_up(spark, files, as_of="2024-11-16T16:00:00Z").collect()
    assert str(min(r["model_run"] for r in rows)) == "2024-11-14 18:00:00" and len(rows) == 16
    files = listing(spark, [("2024-11-16T09:00:00Z", range(61))])
    rows = runs.catch_up(spark, files, as_of="2024-11-16T16:00:00Z").collect()
    assert sorted(str(r["model_run"]) for r in rows) == ["2024-11-16 12:00:00", "2024-11-16 15:00:00"]
    files = listing(spark, [("2024-11-16T15:00:00Z", range(61))])
    assert runs.catch_up(spark, files, as_of="2024-11-16T16:00:00Z").count() == 0


def test_latest_run_from_names(spark):
    files = listing(spark, [("2024-11-16T15:00:00Z", [0, 1, 1]), ("2024-11-16T12:00:00Z", range(5))])
    row = runs.latest_run(files).first()
    assert str(row["latest_model_run"]) == "2024-11-16 15:00:00" and row["n_files"] == 2
    empty = runs.latest_run(listing(spark, [])).collect()
    assert len(empty) == 1 and empty[0]["latest_model_run"] is None and empty[0]["n_files"] is None


def test_lag_rules(spark):
    ends = [("t", p, off, None, "v", T) for p, end in enumerate([10, 5, 7, 3]) for off in range(end)]
    messages = spark.createDataFrame(ends, schemas.RAW_MESSAGES)
    commits = spark.createDataFrame([("t", "g", 0, 4), ("t", "g", 2, 7), ("t", "g", 3, 9),
                                     ("t", "g", 9, 100)], schemas.CONSUMER_COMMITS)
    lags = {r["partition_id"]: r["lag"] for r in backlog.lag_per_partition(messages, commits).collect()}
    assert lags == {0: 6, 1: 5, 2: 0, 3: 0}
    row = backlog.summary(backlog.lag_per_partition(messages, commits)).first()
    assert (row["total_lag"], row["lagging_partitions"], row["uncommitted_lag"], row["n_partitions"]) == (6, 1, 5, 4)
