"""Parsing landed messages: JSON records, scoring inputs, log lines, landing order."""

from __future__ import annotations

import datetime as dt

from nordpulse import schemas
from nordpulse.plans import messages

T = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def log(spark, topic, values, times=None):
    rows = [(topic, 0, i, f"k{i}", v, (times or {}).get(i, T)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def test_price_records_and_rejects(spark):
    # Made-up price messages, including broken ones.
    values = ['{"HourUTC": "2024-10-01T10:00:00", "HourDK": "2024-10-01T12:00:00", "PriceArea": "DK1", '
              '"SpotPriceDKK": 745, "SpotPriceEUR": 100.1}',
              '{"HourUTC": "2024-10-01T10:00:00", "HourDK": "2024-10-01T12:00:00", "PriceArea": "DK1", '
              '"SpotPriceDKK": 745.0}',
              '{"HourUTC": "2024-10-01T10:00:00", "HourDK": "2024-10-01T12:00:00",',
              None, '[1, 2]',
              '{"hourutc": "2024-10-01T10:00:00", "HourDK": "x", "PriceArea": "DK1", '
              '"SpotPriceDKK": 1, "SpotPriceEUR": 1}']
    rows, rejects = messages.price_records(log(spark, "spot_price", values))
    got = rows.collect()
    assert len(got) == 1 and got[0]["spot_price_dkk"] == 745.0 and str(got[0]["hour_dk"]) == "2024-10-01 12:00:00"
    reasons = {r["msg_offset"]: r["reason"] for r in rejects.collect()}
    assert reasons == {1: "missing_field", 2: "malformed", 3: "null_value", 4: "malformed", 5: "missing_field"}


def test_scoring_records(spark):
    values = ['{"Temperature": "12,5", "Wind": " 3,2 ", "Sunshine": "12.5", "Rain": "0,0"}',
              '{"Temperature": "1.234,5", "Wind": "", "Sunshine": "n/a"}',
              'not json', '"text"']
    got = {r["msg_offset"]: r for r in messages.scoring_records(log(spark, "weather_input", values)).collect()}
    assert set(got) == {0, 1}
    assert (got[0]["temperature"], got[0]["wind"], got[0]["sunshine"], got[0]["rain"], got[0]["valid"]) == \
        (12.5, 3.2, 12.5, 0.0, True)
    assert got[1]["temperature"] is None and got[1]["rain"] is None and got[1]["valid"] is False


def test_log_lines(spark):
    values = ["run 2024-10-06T04:25:38Z: download failed | missing lead 00h; missing lead 01h",
              "run 2024-10-06T04:25:38Z: Published 61 files ",
              "run 2024-10-06T04:2", "run 2024-10-06T04:25:38Z", "run 2024-13-06T04:25:38Z: x",
              "xrun 2024-10-06T04:25:38Z: expired"]
    got = {r["msg_offset"]: (r["outcome"], r["n_missing"])
           for r in messages.log_status(log(spark, "forecast_log", values)).collect()}
    assert got == {0: ("download failed", 2), 1: ("Published 61 files ", 0)}


def test_out_of_order_across_blocks(spark):
    times = {0: T, 1: T + dt.timedelta(seconds=5), 2: T + dt.timedelta(seconds=3),
             3: T + dt.timedelta(seconds=4), 4: T + dt.timedelta(seconds=1)}
    df = log(spark, "t", ["v"] * 5, times)
    for block in (1, 2, 100):
        row = messages.landing_stats(df, block_size=block).first()
        assert row["n_out_of_order"] == 2, block
        assert (row["n_messages"], row["min_offset"], row["max_offset"]) == (5, 0, 4)


def test_values_with_more_than_one_object_or_odd_numbers_are_rejected(spark):
    # Made-up records: valid ones with text, another object or a number that isn't one.
    price = '{"HourUTC": "2024-10-01T10:00:00", "HourDK": "2024-10-01T12:00:00", "PriceArea": "DK1", ' \
            '"SpotPriceDKK": 7.5, "SpotPriceEUR": 1.0}'
    station = '{"stationId": "00001", "properties": {"observed": "2024-10-01T10:00:00Z"}, "values": {%s}}' % ", ".join(
        f'"{p}": 1.0' for p in schemas.WEATHER_PARAMETERS)
    scoring = '{"Temperature": "1,5", "Wind": "2", "Sunshine": "3", "Rain": "4"}'
    when = dt.datetime(2024, 10, 1)
    for topic, value, parse in (("spot_price", price, lambda m: messages.price_records(m)[0]),
                                ("station_obs", station, lambda m: messages.station_records(m)[0]),
                                ("weather_input", scoring, messages.scoring_records)):
        values = [value, f" {value} \n", value + " trailing", value + value, f"{value}, {value}", value[:-1],
                  value.replace("1.0", '"NaN"', 1) if "1.0" in value else "[]"]
        rows = [(topic, 0, i, "k", v, when) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, schemas.TABLES["raw_messages"])
        assert sorted(r["msg_offset"] for r in parse(df).collect()) == [0, 1], topic
