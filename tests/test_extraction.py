"""Grid files in a folder: decoded once each, damaged ones tried again, known grids not searched again."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from nordpulse import schemas
from nordpulse.plans.forecasts import LAYERS
from nordpulse.sources.files import read_grid_files
from nordpulse.streaming import extraction

RUN = dt.datetime(2024, 12, 31, 21)


def write_grid(folder, lead, shift=0.0, temperature=280.0):
    valid = RUN + dt.timedelta(hours=lead)
    rows = [(i, layer, cell, 55.0 + cell + shift, 10.0, temperature if i == 0 else 50.0)
            for i, layer in enumerate(LAYERS) for cell in (1, 2)]
    path = folder / f"NWPX_NORD_SF_{RUN:%Y-%m-%dT%H%M%SZ}_{valid:%Y-%m-%dT%H%M%SZ}.grib"
    pd.DataFrame(rows, columns=["message_no", "layer", "cell_id", "lat", "lon", "value"]).to_parquet(path)
    return path


@pytest.fixture
def tables(spark):
    stations = spark.createDataFrame([("00001", "A", [10.0, 56.1], [], "DK1"), ("00002", "B", [10.0, 57.2], [], None)],
                                     schemas.STATIONS)
    wanted = spark.createDataFrame([(RUN, RUN + dt.timedelta(hours=h)) for h in range(4)],
                                   "model_run timestamp, valid_time timestamp")
    return wanted, stations


def test_a_replayed_batch_is_not_published_again(spark, tmp_path, tables):
    write_grid(tmp_path, 0)
    root = str(tmp_path / "out")
    job = extraction.Extraction(*tables, root)
    files = spark.read.format("binaryFile").load(f"{tmp_path}/*.grib").select("path", "content")
    for label in ("batch 0", "batch 0", "batch 1"):
        job.publish(files, label)
    assert [r.status for r in extraction.read_output(spark, root, "audit").orderBy("tries").collect()] == ["published", "skipped"]
    assert extraction.read_output(spark, root, "stations").count() == 2


def test_empty_and_damaged_grid_files(spark, tmp_path):
    write_grid(tmp_path, 0)
    pd.DataFrame({c: [] for c in ("message_no", "layer", "cell_id", "lat", "lon", "value")}).to_parquet(tmp_path / "empty.grib")
    (tmp_path / "none.grib").write_bytes(b"no grid")
    rows = read_grid_files(spark, f"{tmp_path}/*.grib", layers=["2 metre temperature"]).collect()
    assert sorted((r.path.rsplit("/")[-1][:4], r.fault is None, r.cell_id) for r in rows if r.cell_id) == [
        ("NWPX", True, 1), ("NWPX", True, 2)]
    assert [r.path.rsplit("/")[-1] for r in rows if r.fault] == ["none.grib"]
