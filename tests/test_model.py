"""The price model recovers known coefficients and survives save and reload."""

from __future__ import annotations

import math
import random

import pytest

from nordpulse import schemas
from nordpulse.plans import model


def comma(x: float) -> str:
    return f"{x:.3f}".replace(".", ",")


def training(spark, n=200, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, c, d = (rnd.uniform(-10, 30), rnd.uniform(0, 15), rnd.uniform(0, 60), rnd.uniform(0, 5))
        a, b, c, d = (round(v, 3) for v in (a, b, c, d))
        price = 50 - 2 * a - 3 * b + 0.5 * c + d
        rows.append((i, comma(a), comma(b), " " + comma(c) + " ", comma(d), price))
    # Made-up dirty rows that must be left out of the fit.
    rows += [(n, "1.234,5", "1,0", "1,0", "1,0", 10.0), (n + 1, "n/a", "1,0", "1,0", "1,0", 10.0),
             (n + 2, "1,0", "", "1,0", "1,0", 10.0), (n + 3, "1,0", "1,0", "1,0", "1,0", None)]
    return spark.createDataFrame(rows, schemas.PRICE_TRAINING)


def test_recovers_exact_linear_coefficients(spark):
    data = training(spark)
    fitted = model.fit(data)
    terms = {r["term"]: r["coefficient"] for r in model.coefficients(spark, fitted, 200).collect()}
    want = {"intercept": 50, "Temperature": -2, "Wind": -3, "Sunshine": 0.5, "Rain": 1}
    for term, value in want.items():
        assert math.isclose(terms[term], value, abs_tol=1e-6), term
    assert fitted.stages[-1].summary.numInstances == 200


def test_reload_scores_the_same_and_never_overwrites(spark, tmp_path):
    data = training(spark)
    fitted = model.fit(data)
    path = str(tmp_path / "model")
    model.save_model(fitted, path)
    with pytest.raises(Exception):
        model.save_model(fitted, path)
    rows = model.numeric_features(data)
    before = {r["sample_id"]: r["prediction"] for r in model.score(fitted, rows, ["sample_id"]).collect()}
    after = {r["sample_id"]: r["prediction"]
             for r in model.score(model.load_model(path), rows, ["sample_id"]).collect()}
    assert before == after
    # The row with a null price is still scored; rows with an unreadable feature are not.
    assert 203 in before and 200 not in before and 201 not in before


def test_predictions_follow_the_formula(spark):
    data = training(spark)
    fitted = model.fit(data)
    lr = fitted.stages[-1]
    coef = list(lr.coefficients)
    for r in model.score(fitted, model.numeric_features(data), ["sample_id"]).limit(20).collect():
        manual = lr.intercept + sum(c * r[f] for c, f in zip(coef, ["temperature", "wind", "sunshine", "rain"]))
        assert math.isclose(r["prediction"], manual, rel_tol=1e-9, abs_tol=1e-9)
