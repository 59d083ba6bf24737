"""Shared fixtures: a local UTC session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time

import pytest
from pyspark.sql import Row, SparkSession

from nordpulse.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Collected timestamps are converted in the Python process's zone; keep it UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session("local[4]", shuffle_partitions=8, extra={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def normalise(value):
    """Plain, comparable Python values (timestamps as naive UTC, structs as tuples)."""
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", "nan" if math.isnan(v) else f"{v:.5f}")
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__, repr(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, label: str = "") -> None:
    """Compare two row collections as multisets, floats within a small tolerance."""
    got = sorted((normalise(r) for r in actual), key=_sort_key)
    want = sorted((normalise(r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{label}: row differs\n got  {g}\n want {w}"
