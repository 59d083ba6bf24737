"""Station rows and zone means on small built feature sets."""

from __future__ import annotations


from nordpulse import schemas
from nordpulse.plans import observations as obs

# Made-up registry: two DK1 stations, one DK2 station, one without a zone.
STATIONS = [("00001", "A", [10.0, 56.0], ["temp_dry"], "DK1"),
            ("00002", "B", [10.5, 56.5], ["temp_dry"], "DK1"),
            ("00003", "C", [12.0, 55.5], ["temp_dry"], "DK2"),
            ("00004", "D", [12.5, 55.0], ["temp_dry"], None)]
FULL = {"temp_dry": 1.0, "cloud_cover": 2.0, "humidity": 3.0, "wind_dir": 4.0, "wind_speed": 5.0}


def features(spark, rows):
    return spark.createDataFrame(rows, schemas.OBS_FEATURES)


def stations(spark):
    return spark.createDataFrame(STATIONS, schemas.STATIONS)


def feature_rows(start_id, station, observed, values, created=None, poll=1):
    return [(start_id + i, poll, station, p, v, observed, created or observed)
            for i, (p, v) in enumerate(values.items())]


def test_true_mean_per_zone(spark):
    rows = (feature_rows(1, "00001", "2024-10-01T10:01:00Z", {"temp_dry": 10.0})
            + feature_rows(2, "00002", "2024-10-01T10:02:00Z", {"temp_dry": 20.0})
            + feature_rows(3, "00003", "2024-10-01T10:03:00Z", {"temp_dry": 30.0}))
    groups = obs.station_groups(obs.used_features(features(spark, rows)))
    means = {r["zone"]: (r["temp_dry"], r["n_stations"]) for r in obs.zone_means(groups, stations(spark)).collect()}
    assert means == {"DK1": (15.0, 2), "DK2": (30.0, 1)}


def test_wind_direction_means(spark):
    rows = (feature_rows(1, "00001", "2024-10-01T10:01:00Z", {"wind_dir": 350.0})
            + feature_rows(2, "00002", "2024-10-01T10:02:00Z", {"wind_dir": 10.0}))
    groups = obs.station_groups(obs.used_features(features(spark, rows)))
    row = obs.zone_means(groups, stations(spark)).first()
    assert row["wind_dir"] == 180.0
    assert min(row["wind_dir_circular"], 360 - row["wind_dir_circular"]) < 1e-6


def test_incomplete_station_rejected_but_counted_in_zone(spark):
    four = {k: v for k, v in FULL.items() if k != "wind_speed"}
    rows = feature_rows(1, "00001", "2024-10-01T10:01:00Z", four) + \
        feature_rows(10, "00002", "2024-10-01T10:04:00Z", FULL)
    groups = obs.station_groups(obs.used_features(features(spark, rows)))
    good, rejects = obs.split_station_rows(groups, stations(spark))
    assert [r["station_id"] for r in good.collect()] == ["00002"]
    assert [(r["station_id"], r["reason"]) for r in rejects.collect()] == [("00001", "incomplete")]
    zone = obs.zone_means(groups, stations(spark)).first()
    assert zone["n_stations"] == 2 and zone["temp_dry"] == 1.0 and zone["wind_speed"] == 5.0


def test_last_arrival_wins_and_first_times_kept(spark):
    rows = (feature_rows(1, "00001", "2024-10-01T10:01:00Z", FULL, created="2024-10-01T10:02:00Z")
            + [(50, 2, "00001", "temp_dry", 9.5, "2024-10-01T10:07:00Z", "2024-10-03T00:00:00Z"),
               (60, 3, "00001", "temp_dry", None, "2024-10-01T10:08:00Z", "2024-10-03T00:00:00Z"),
               (70, 3, "00001", "pressure", 1000.0, "2024-10-01T10:09:00Z", "2024-10-03T00:00:00Z")])
    groups = obs.station_groups(obs.used_features(features(spark, rows)))
    row = obs.station_rows(groups, stations(spark)).first()
    assert row["temp_dry"] == 9.5
    assert str(row["observed"]) == "2024-10-01 10:01:00" and str(row["created"]) == "2024-10-01 10:02:00"
    assert row["record_key"] == "00001_2024-10-01T10:01:00Z"
    assert (row["lat"], row["lon"]) == (56.0, 10.0)


def test_unknown_station_and_bad_time(spark):
    rows = feature_rows(1, "99999", "2024-10-01T10:01:00Z", FULL) + \
        feature_rows(10, "00001", "not a time", FULL) + \
        feature_rows(20, "1", "2024-10-01T10:01:00Z", {"temp_dry": 1.0})
    groups = obs.station_groups(obs.used_features(features(spark, rows)))
    good, rejects = obs.split_station_rows(groups, stations(spark))
    assert good.count() == 0
    assert {r["station_id"]: r["reason"] for r in rejects.collect()} == {"99999": "unknown_station",
                                                                         "1": "unknown_station"}
    unknown = {r["station_id"]: r["n_features"] for r in obs.unknown_stations(features(spark, rows), stations(spark)).collect()}
    assert unknown == {"99999": 5, "1": 1}


def test_late_counts(spark):
    rows = [(1, 1, "00001", "temp_dry", 1.0, "2024-10-01T10:00:00Z", "2024-10-01T13:00:01Z"),
            (2, 1, "00001", "temp_dry", 1.0, "2024-10-01T11:00:00Z", "2024-10-01T14:00:00Z"),
            (3, 1, "00001", "temp_dry", 1.0, "2024-10-01T11:00:00Z", "garbage")]
    row = obs.late_counts(features(spark, rows)).first()
    assert (row["n_features"], row["n_late"], row["max_delay_s"]) == (2, 1, 10801)


def test_request_plan_has_five_per_station(spark):
    plan = obs.request_plan(stations(spark)).collect()
    assert len(plan) == 20
    assert plan[0]["request"].startswith("collections/observation/items?period=latest&parameterId=")
    assert "api" not in " ".join(r["request"] for r in plan)


def test_reporting_stations_estimate_is_close(spark):
    rows = [(i, 1, f"{i % 4 + 1:05d}", "temp_dry", 1.0, "2024-10-01T10:00:00Z", "2024-10-01T10:00:00Z")
            for i in range(40)]
    got = {r["zone"]: r["n_stations"] for r in obs.reporting_stations(features(spark, rows), stations(spark)).collect()}
    assert got == {"DK1": 2, "DK2": 1}
