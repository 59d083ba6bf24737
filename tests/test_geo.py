"""Nearest-neighbour lookups: exact against brute force, and known place pairs."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from nordpulse import schemas
from nordpulse.operators.nearest import nearest_targets
from nordpulse.plans import geo


def brute(queries, targets):
    def hav(a, b, c, d):
        la1, lo1, la2, lo2 = map(math.radians, (a, b, c, d))
        x = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))
    out = {}
    for qk, qlat, qlon in queries:
        best = min(((hav(qlat, qlon, tlat, tlon), tk) for tk, tlat, tlon in targets))
        out[qk] = best
    return out


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000))
def test_matches_exhaustive_search(spark, seed):
    rnd = random.Random(seed)
    targets = [(i, rnd.uniform(53, 59), rnd.uniform(5, 17)) for i in range(rnd.randint(1, 60))]
    targets += [(1000, targets[0][1], targets[0][2])]  # an exact tie at the same position
    queries = [(f"q{i}", rnd.uniform(45, 65), rnd.uniform(-5, 30)) for i in range(15)]
    q = spark.createDataFrame(queries, "k string, lat double, lon double")
    t = spark.createDataFrame(targets, "id long, lat double, lon double")
    got = {r["k"]: (r["distance_km"], r["id"]) for r in nearest_targets(q, "k", t, "id").collect()}
    want = brute(queries, targets)
    assert set(got) == set(want)
    for k, (d, tid) in want.items():
        assert got[k][1] == tid, k
        assert math.isclose(got[k][0], d, rel_tol=1e-9, abs_tol=1e-9)


def test_far_queries_still_find_the_nearest(spark):
    targets = [(1, 55.0, 10.0), (2, 57.0, 12.0), (3, 54.0, 8.0)]
    queries = [("far", -45.0, 170.0), ("pole", 89.9, 0.0), ("near", 55.1, 10.1)]
    q = spark.createDataFrame(queries, "k string, lat double, lon double")
    t = spark.createDataFrame(targets, "id long, lat double, lon double")
    got = {r["k"]: r["id"] for r in nearest_targets(q, "k", t, "id").collect()}
    want = {k: tid for k, (_, tid) in brute(queries, targets).items()}
    assert got == want


def test_known_station_municipality_pairs(spark):
    stations = spark.createDataFrame(
        [("06030", "s", [9.8505, 57.0963], [], "DK1"), ("06081", "s", [8.0828, 55.5575], [], "DK1"),
         ("06151", "s", [11.1339, 55.1598], [], "DK2"), ("06180", "s", [12.6455, 55.614], [], "DK2")],
        schemas.STATIONS)
    munis = spark.createDataFrame(
        [("m1", "Aalborg", 57.048, 9.918, "DK1"), ("m2", "Fanø", 55.426, 8.406, "DK1"),
         ("m3", "Nyborg", 55.310, 10.791, "DK2"), ("m4", "Tårnby", 55.617, 12.605, "DK2")],
        schemas.MUNICIPALITIES)
    got = {r["name"]: round(r["distance_km"], 3) for r in geo.municipality_stations(munis, stations).collect()}
    assert got == {"Aalborg": 6.745, "Fanø": 25.067, "Nyborg": 27.416, "Tårnby": 2.565}
    labels = {r["station_id"]: (r["name"], r["zone_agrees"]) for r in geo.station_labels(stations, munis).collect()}
    assert labels["06180"] == ("Tårnby", True)


def test_capable_stations_filter(spark):
    five = ["temp_dry", "cloud_cover", "humidity", "wind_dir", "wind_speed"]
    rows = [("1", "in", [10.0, 56.0], five + ["x", "temp_dry"], "DK1"),
            ("2", "edge", [16.0, 58.0], list(reversed(five)), None),
            ("3", "out", [16.01, 56.0], five, "DK1"),
            ("4", "missing", [10.0, 56.0], five[:4], "DK1"),
            ("5", "bad coords", [10.0], five, "DK1")]
    got = [r["station_id"] for r in geo.capable(spark.createDataFrame(rows, schemas.STATIONS)).collect()]
    assert sorted(got) == ["1", "2"]


def test_the_date_line_is_no_border(spark):
    queries = spark.createDataFrame([(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 10.0, 180.0)], "q long, lat double, lon double")
    targets = spark.createDataFrame([(1, 0.0, 179.0), (2, 0.0, -179.95), (3, 0.0, -178.0), (4, 10.0, -179.5), (5, 10.0, 170.0)],
                                    "t long, lat double, lon double")
    for size in (None, 0.5, 60.0):
        got = nearest_targets(queries, "q", targets, "t", base_bin_deg=size).collect()
        assert {r["q"]: r["t"] for r in got} == {1: 2, 2: 2, 3: 4}
