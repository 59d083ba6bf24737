"""Published weather records come back unchanged and are published once."""

from pyspark.sql import functions as F

from nordpulse.functions.timefmt import parse_utc_z
from nordpulse.plans.forecasts import forecast_wire_records, zone_forecasts
from nordpulse.plans.weather_topics import publish_weather, read_records
from nordpulse.plans.wire import observation_wire_records, zone_wire_records
from tests.conftest import assert_same_rows


def test_publish_and_read_back(spark, sf0001, tmp_path):
    path = str(tmp_path / "topics")
    counts = publish_weather(spark, sf0001, path)
    assert min(counts.values()) > 0
    assert set(publish_weather(spark, sf0001, path).values()) == {0}

    def nested(df, *times):
        return df.select("key", *[parse_utc_z(t) for t in times], "energyGrid", "values.*")

    sent = {
        "station_obs": nested(observation_wire_records(spark, sf0001), "properties.created", "properties.observed"),
        "zone_obs": nested(zone_wire_records(spark, sf0001), "observed"),
        "station_forecast": nested(forecast_wire_records(spark, sf0001), "properties.created", "properties.datetime",
                                   "properties.modelRun"),
        "zone_forecast": zone_forecasts(spark, sf0001).select(
            "record_key", "valid_time", "model_run", "zone", "temp_dry", "cloud_cover", "specific_humidity",
            "wind_dir", "wind_speed"),
    }
    times = {"station_obs": ["created", "event_time"], "zone_obs": ["event_time"],
             "station_forecast": ["created", "event_time", "model_run"], "zone_forecast": ["event_time", "model_run"]}
    for topic, rows in sent.items():
        got = read_records(spark, topic, path)
        assert got.count() == counts[topic]
        assert_same_rows(got.select("msg_key", *times[topic], "zone", "temp_dry", "cloud_cover", "humidity",
                                    "wind_dir", "wind_speed").collect(), rows.collect(), topic)
    names = {r.municipality for r in observation_wire_records(spark, sf0001).collect()}
    assert names == {r.municipality for r in read_records(spark, "station_obs", path).collect()}
    assert read_records(spark, "zone_obs", path).where(F.col("station_id").isNotNull()).isEmpty()
