"""Column expressions against hand-computed values."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nordpulse.functions.geo import haversine_km
from nordpulse.functions.text import parse_decimal_comma
from nordpulse.functions.timefmt import (current_model_run, earliest_model_run, parse_utc_z,
                                         run_from_file_name, valid_time_from_file_name)
from nordpulse.functions.weather import circular_mean_deg, kelvin_to_celsius, total_cloud_cover


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("r")).first()["r"]


def test_kelvin_to_celsius(spark):
    assert one(spark, kelvin_to_celsius(F.lit(273.15))) == 0
    assert math.isclose(one(spark, kelvin_to_celsius(F.lit(283.15))), 10)


def test_total_cloud_cover(spark):
    cases = [((0, 0, 0), 0), ((50, 50, 50), 87.5), ((20, 30, 40), 66.4), ((100, 7, 9), 100)]
    for (low, mid, high), want in cases:
        got = one(spark, total_cloud_cover(F.lit(float(low)), F.lit(float(mid)), F.lit(float(high))))
        assert math.isclose(got, want, abs_tol=1e-9)


def test_haversine_known_distance(spark):
    got = one(spark, haversine_km(F.lit(55.657), F.lit(12.353), F.lit(55.871), F.lit(12.350)))
    assert math.isclose(got, 23.796454, abs_tol=1e-5)


@settings(max_examples=25, deadline=None)
@given(st.floats(-89, 89), st.floats(-179, 179), st.floats(-89, 89), st.floats(-179, 179))
def test_haversine_symmetric_and_bounded(spark, lat1, lon1, lat2, lon2):
    row = (lat1, lon1, lat2, lon2)
    df = spark.createDataFrame([row], "a double, b double, c double, d double")
    ab, ba = df.select(haversine_km("a", "b", "c", "d"), haversine_km("c", "d", "a", "b")).first()
    assert math.isclose(ab, ba, rel_tol=1e-9, abs_tol=1e-9)
    assert 0 <= ab <= math.pi * 6371.0 + 1e-6


@settings(max_examples=25, deadline=None)
@given(st.floats(0, 100), st.floats(0, 100), st.floats(0, 100))
def test_cloud_cover_stays_in_range(spark, low, mid, high):
    df = spark.createDataFrame([(low, mid, high)], "l double, m double, h double")
    got = df.select(total_cloud_cover("l", "m", "h")).first()[0]
    assert -1e-9 <= got <= 100 + 1e-9


def test_decimal_comma(spark):
    # Made-up feature texts covering the accepted and rejected forms.
    cases = {"-3,5": -3.5, "1.234,5": None, "": None, "12,5": 12.5, " 3,2 ": 3.2, "12.5": 12.5,
             "n/a": None, None: None, "\t7,0\n": 7.0, "NaN": None, "1e5": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_decimal_comma("s").alias("v")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text


def test_run_and_valid_time_from_file_name(spark):
    name = "NWPX_NORD_SF_2024-11-14T150000Z_2024-11-17T030000Z.grib"
    df = spark.createDataFrame([(name,), ("short_name.grib",)], "f string")
    rows = df.select(run_from_file_name("f").alias("r"), valid_time_from_file_name("f").alias("v")).collect()
    assert str(rows[0]["r"]) == "2024-11-14 15:00:00"
    assert str(rows[0]["v"]) == "2024-11-17 03:00:00"
    assert rows[1]["r"] is None and rows[1]["v"] is None


def test_run_grid_floor_and_horizon(spark):
    df = spark.createDataFrame([("2024-11-16T17:59:59Z",), ("2024-11-16T18:00:00Z",)], "t string")
    rows = df.select(current_model_run(parse_utc_z("t")).alias("c"),
                     earliest_model_run(parse_utc_z("t")).alias("e")).collect()
    assert [str(r["c"]) for r in rows] == ["2024-11-16 15:00:00", "2024-11-16 18:00:00"]
    # 48 h back rounded up to the 3-hour grid; a run exactly 48 h old is kept.
    assert [str(r["e"]) for r in rows] == ["2024-11-14 18:00:00", "2024-11-14 18:00:00"]


def test_circular_mean(spark):
    rad = [math.radians(350), math.radians(10)]
    s = sum(math.sin(x) for x in rad) / 2
    c = sum(math.cos(x) for x in rad) / 2
    got = one(spark, circular_mean_deg(F.lit(s), F.lit(c)))
    assert got < 1e-6 or got > 360 - 1e-6
    assert one(spark, circular_mean_deg(F.lit(0.0), F.lit(0.0))) is None
