"""Declared schemas of every input table and record.

Jobs read inputs with these schemas instead of inferring them, so a stray file
cannot change a column's type and streams know their shape up front.
"""

from pyspark.sql import types as T

# The five weather parameters a station row carries, in record order.
WEATHER_PARAMETERS = ("temp_dry", "cloud_cover", "humidity", "wind_dir", "wind_speed")

# The price zones the archive keeps.
HOME_ZONES = ("DK1", "DK2")

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("parameters", T.ArrayType(T.StringType())),
    T.StructField("zone", T.StringType()),
])

MUNICIPALITIES = T.StructType([
    T.StructField("muni_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("zone", T.StringType()),
])

OBS_FEATURES = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("parameter_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("observed", T.StringType()),
    T.StructField("created", T.StringType()),
])

PRICE_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("hour_utc", T.StringType()),
    T.StructField("hour_dk", T.StringType()),
    T.StructField("price_area", T.StringType()),
    T.StructField("spot_price_dkk", T.FloatType()),
    T.StructField("spot_price_eur", T.FloatType()),
    T.StructField("fetched_at", T.TimestampType()),
])

POWER_FORECASTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("minutes5_utc", T.StringType()),
    T.StructField("minutes5_dk", T.StringType()),
    T.StructField("price_area", T.StringType()),
    T.StructField("forecast_type", T.StringType()),
    T.StructField("forecast_day_ahead", T.DoubleType()),
    T.StructField("forecast_5hour", T.DoubleType()),
    T.StructField("forecast_1hour", T.DoubleType()),
    T.StructField("forecast_current", T.DoubleType()),
    T.StructField("timestamp_utc", T.StringType()),
    T.StructField("timestamp_dk", T.StringType()),
])

FORECAST_FILES = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("model_run", T.StringType()),
    T.StructField("valid_time", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("declared_count", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
])

GRID_VALUES = T.StructType([
    T.StructField("model_run", T.TimestampType()),
    T.StructField("valid_time", T.TimestampType()),
    T.StructField("message_no", T.IntegerType()),
    T.StructField("layer", T.StringType()),
    T.StructField("cell_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])

CATALOGUE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_run", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
])

CONSUMER_COMMITS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("consumer_group", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("committed", T.LongType()),
])

PRICE_TRAINING = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("Temperature", T.StringType()),
    T.StructField("Wind", T.StringType()),
    T.StructField("Sunshine", T.StringType()),
    T.StructField("Rain", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

TABLES = {
    "stations": STATIONS,
    "municipalities": MUNICIPALITIES,
    "obs_features": OBS_FEATURES,
    "price_feed": PRICE_FEED,
    "power_forecasts": POWER_FORECASTS,
    "forecast_files": FORECAST_FILES,
    "grid_values": GRID_VALUES,
    "run_grids": GRID_VALUES,
    "catalogue_responses": CATALOGUE_RESPONSES,
    "raw_messages": RAW_MESSAGES,
    "consumer_commits": CONSUMER_COMMITS,
    "price_training": PRICE_TRAINING,
}

VALUES_STRUCT = T.StructType([T.StructField(p, T.DoubleType()) for p in WEATHER_PARAMETERS])

# JSON records on the topics (only the fields the jobs read).
SPOT_PRICE_RECORD = T.StructType([
    T.StructField("HourUTC", T.StringType()),
    T.StructField("HourDK", T.StringType()),
    T.StructField("PriceArea", T.StringType()),
    T.StructField("SpotPriceDKK", T.DoubleType()),
    T.StructField("SpotPriceEUR", T.DoubleType()),
])

STATION_RECORD = T.StructType([
    T.StructField("stationId", T.StringType()),
    T.StructField("energyGrid", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("properties", T.StructType([
        T.StructField("created", T.StringType()),
        T.StructField("observed", T.StringType()),
    ])),
    T.StructField("values", VALUES_STRUCT),
])

SCORING_RECORD = T.StructType([
    T.StructField("Temperature", T.StringType()),
    T.StructField("Wind", T.StringType()),
    T.StructField("Sunshine", T.StringType()),
    T.StructField("Rain", T.StringType()),
])
