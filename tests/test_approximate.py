"""Sketch-based queries stay within their stated error of a brute-force answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import pytest

from nordpulse.plans import observations, prices

FOLDERS = ["sf0.001", "odd"]


def base(folder):
    return f"{os.environ['TEST_DATA_DIR']}/{folder}"


def within_rank(values, got, q, tol_rows):
    """True when ``got`` is a group value whose tie range comes within tol of rank ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = next((i + 1 for i, v in enumerate(values) if v == got), None)
    if lo is None:
        return False
    hi = max(i + 1 for i, v in enumerate(values) if v == got)
    return lo - tol_rows <= target <= hi + tol_rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles(spark, folder):
    archive = prices.price_archive(
        spark.read.parquet(f"{base(folder)}/price_feed.parquet"), zones=None).collect()
    groups = defaultdict(list)
    for r in archive:
        groups[(r["price_area"], r["hour_utc"].date().replace(day=1))].append(r["spot_price_eur"])
    got = prices.price_quantiles(spark, base(folder)).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["price_area"], r["month"])]
        assert r["n"] == len(values)
        for q, col in ((0.05, "p05_eur"), (0.5, "p50_eur"), (0.95, "p95_eur")):
            assert within_rank(values, r[col], q, 0.01 * len(values)), (r, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles(spark, folder):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT station_id, epoch(try_strptime(created, '%Y-%m-%dT%H:%M:%SZ'))
                           - epoch(try_strptime(observed, '%Y-%m-%dT%H:%M:%SZ')) AS d
        FROM read_parquet('{base(folder)}/obs_features.parquet')""").fetchall()
    groups = defaultdict(list)
    for sid, d in rows:
        if d is not None:
            groups[sid].append(int(d))
    got = observations.observation_latency_quantiles(spark, base(folder)).collect()
    assert {r["station_id"] for r in got} == set(groups)
    for r in got:
        values = groups[r["station_id"]]
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50_delay_s"), (0.95, "p95_delay_s"), (0.99, "p99_delay_s")):
            assert within_rank(values, r[col], q, 0.01 * len(values)), (r, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_reporting_stations(spark, folder):
    con = duckdb.connect()
    exact = dict(((z, d), n) for z, d, n in con.execute(f"""
        SELECT s.zone, CAST(try_strptime(o.observed, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day,
               count(DISTINCT o.station_id)
        FROM read_parquet('{base(folder)}/obs_features.parquet') o
        JOIN read_parquet('{base(folder)}/stations.parquet') s ON s.station_id = o.station_id
        WHERE s.zone IS NOT NULL AND try_strptime(o.observed, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
        GROUP BY 1, 2""").fetchall())
    got = {(r["zone"], r["day"]): r["n_stations"]
           for r in observations.distinct_reporting_stations(spark, base(folder)).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.05 * n), key
