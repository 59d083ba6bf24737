"""The zone price model against a plain least-squares solution."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from nordpulse.plans import zone_model
from nordpulse.plans.daily import training_table

SCHEMA = "zone string, hour_utc timestamp, temp_dry double, cloud_cover double, wind_speed double, price double"


def solve(features, prices):
    terms = np.column_stack([np.ones(len(features)), features])
    return np.linalg.lstsq(terms, np.asarray(prices), rcond=None)[0]


def test_evaluation_uses_earlier_hours_only(spark):
    draw = np.random.default_rng(3)
    start = dt.datetime(2024, 11, 29, tzinfo=dt.timezone.utc)
    rows = [(zone, start + dt.timedelta(hours=h), *map(float, draw.normal(size=3)), float(draw.normal(50, 9)))
            for h in range(72) for zone in ("DK1", "DK2") if zone == "DK1" or h >= 60]
    got = {r["zone"]: r for r in zone_model.evaluation(spark.createDataFrame(rows, SCHEMA)).collect()}
    split = start + dt.timedelta(days=2)
    train, test = [r for r in rows if r[1] < split], [r for r in rows if r[1] >= split]
    weights = solve([r[2:5] for r in train], [r[5] for r in train])
    for zone in ("DK1", "DK2"):
        error = np.array([weights @ [1, *r[2:5]] - r[5] for r in test if r[0] == zone])
        assert got[zone]["n_test"] == len(error)
        assert got[zone]["mae"] == pytest.approx(np.abs(error).mean())
        assert got[zone]["rmse"] == pytest.approx(np.sqrt((error ** 2).mean()))
        assert got[zone]["bias"] == pytest.approx(error.mean())
    mean = np.mean([r[5] for r in train])
    assert got["DK1"]["n_train"] == 48 and got["DK2"]["n_train"] == 0
    assert got["DK1"]["baseline_mae"] == pytest.approx(np.mean([abs(mean - r[5]) for r in test if r[0] == "DK1"]))
    assert got["DK2"]["baseline_mae"] is None


def test_evaluation_without_earlier_hours(spark):
    late = dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)
    row = zone_model.evaluation(spark.createDataFrame([("DK1", late, 1.0, 2.0, 3.0, 4.0)], SCHEMA)).first()
    assert (row["n_train"], row["n_test"], row["mae"]) == (0, 1, None)


def test_forecast_prices_follow_the_fitted_model(spark, sf0001):
    known = training_table(spark, sf0001).dropna(subset=[*zone_model.FEATURES, "price_eur"]).collect()
    weights = solve([[r[f] for f in zone_model.FEATURES] for r in known], [r["price_eur"] for r in known])
    rows = zone_model.zone_price_forecast(spark, sf0001).collect()
    assert rows and len({(r["zone"], r["valid_time"]) for r in rows}) == len(rows)
    assert {r["zone"] for r in rows} <= {"DK1", "DK2"}
    for r in rows:
        assert r["n_train"] == len(known)
        assert r["price_eur"] == pytest.approx(weights @ [1, *[r[f] for f in zone_model.FEATURES]], rel=1e-6)


def test_newest_run_with_a_forecast_counts(spark):
    at = [dt.datetime(2024, 12, 1, h, tzinfo=dt.timezone.utc) for h in range(7)]
    rows = spark.createDataFrame(
        [("DK1", at[6], at[0], 6, 1.0, 1.0, 1.0), ("DK1", at[6], at[3], 3, 2.0, 2.0, 2.0),
         ("DK1", at[5], at[0], 5, 3.0, 3.0, 3.0)],
        "zone string, valid_time timestamp, model_run timestamp, lead_hours int, temp_dry double, "
        "cloud_cover double, wind_speed double")
    assert {(r["lead_hours"], r["temp_dry"]) for r in zone_model.newest_forecasts(rows).collect()} == {
        (3, 2.0), (5, 3.0)}
