"""Landed broker messages: key/value checks, JSON records, log lines, landing quality.

``raw_messages`` is the message log as landed: topic, partition, offset, key
and value text and broker time.  Typed consumers ignore messages without a
key or value; parsers return rejected messages with a reason instead of
dropping them silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordpulse import schemas
from nordpulse.functions.text import parse_decimal_comma
from nordpulse.functions.timefmt import parse_utc_plain, parse_utc_z, parse_wall_clock
from nordpulse.sources.tables import read_table

LOG_LINE = r"^run (\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z): (.+?)(?: \| |$)"
MISSING_LEAD = "missing lead"


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == topic)


def non_empty(messages: DataFrame) -> DataFrame:
    """Messages with both a key and a value (an empty string counts as present)."""
    return messages.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())


def drop_empty_messages(spark: SparkSession, base: str) -> DataFrame:
    """Broker messages that have both a key and a value."""
    return non_empty(read_table(spark, base, "raw_messages")).select(
        "topic", "partition_id", "msg_offset", "msg_key", "msg_value")


def is_json_object(value: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    JSON readers stop at the end of the first value.  Within an array, text or a
    second object after it is an error or counts as another element.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.json_object_keys(value).isNotNull() & F.coalesce(alone, F.lit(False)) & value.rlike(r"\}\s*$")


def _not_finite(number: Column) -> Column:
    """True for NaN and infinities, which JSON readers accept as text."""
    number = number.cast("double")
    return F.coalesce(F.isnan(number) | (F.abs(number) == float("inf")), F.lit(False))


def _parse(messages: DataFrame, schema) -> DataFrame:
    return (messages.withColumn("_obj", is_json_object(F.col("msg_value")))
            .withColumn("r", F.from_json("msg_value", schema)))


def _split(parsed: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = parsed.withColumn("reason", reason)
    rejects = tagged.where(F.col("reason").isNotNull()).select(
        "topic", "partition_id", "msg_offset", "msg_key", "msg_value", "reason")
    return tagged.where(F.col("reason").isNull()), rejects


def price_records(messages: DataFrame, topic: str = "spot_price") -> tuple[DataFrame, DataFrame]:
    """Typed price rows from the price topic's JSON values, and the rejects."""
    parsed = _parse(of_topic(messages, topic), schemas.SPOT_PRICE_RECORD)

    def r(field: str) -> Column:
        return F.col("r." + field)

    missing = (r("HourUTC").isNull() | r("HourDK").isNull() | r("PriceArea").isNull()
               | r("SpotPriceDKK").isNull() | r("SpotPriceEUR").isNull())
    reason = (F.when(F.col("msg_value").isNull(), "null_value")
              .when(~F.col("_obj"), "malformed")
              .when(missing, "missing_field")
              .when(_not_finite(r("SpotPriceDKK")) | _not_finite(r("SpotPriceEUR")), "malformed")
              .when(parse_utc_plain(r("HourUTC")).isNull(), "unreadable_time"))
    valid, rejects = _split(parsed, reason)
    rows = valid.select("partition_id", "msg_offset", "msg_key",
                        parse_utc_plain(r("HourUTC")).alias("hour_utc"),
                        parse_wall_clock(r("HourDK")).alias("hour_dk"),
                        r("PriceArea").alias("price_area"),
                        r("SpotPriceDKK").alias("spot_price_dkk"),
                        r("SpotPriceEUR").alias("spot_price_eur"))
    return rows, rejects


def parse_price_messages(spark: SparkSession, base: str) -> DataFrame:
    """The price topic's JSON records as typed rows (rejects via ``price_records``)."""
    rows, _ = price_records(read_table(spark, base, "raw_messages"))
    return rows


def price_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Price topic messages that are not valid records, with the reason."""
    _, rejects = price_records(read_table(spark, base, "raw_messages"))
    return rejects


def station_records(messages: DataFrame, topic: str = "station_obs") -> tuple[DataFrame, DataFrame]:
    """Flat typed station rows from the station topic's nested JSON, and the rejects."""
    parsed = _parse(of_topic(messages, topic), schemas.STATION_RECORD)
    values_missing = F.lit(False)
    for p in schemas.WEATHER_PARAMETERS:
        values_missing = values_missing | F.col("r.values." + p).isNull() | _not_finite(F.col("r.values." + p))
    observed = parse_utc_z(F.col("r.properties.observed"))
    reason = (F.when(F.col("msg_value").isNull(), "null_value")
              .when(~F.col("_obj"), "malformed")
              .when(F.col("r.stationId").isNull() | F.col("r.properties.observed").isNull(),
                    "missing_field")
              .when(observed.isNull(), "unreadable_time")
              .when(values_missing, "missing_value"))
    valid, rejects = _split(parsed, reason)
    coords = F.col("r.coordinates")
    rows = valid.select("partition_id", "msg_offset",
                        F.col("r.stationId").alias("station_id"),
                        F.col("r.energyGrid").alias("zone"),
                        F.try_element_at(coords, F.lit(1)).alias("lat"),
                        F.try_element_at(coords, F.lit(2)).alias("lon"),
                        observed.alias("observed"),
                        parse_utc_z(F.col("r.properties.created")).alias("created"),
                        *[F.col("r.values." + p).alias(p) for p in schemas.WEATHER_PARAMETERS])
    return rows, rejects


def parse_station_messages(spark: SparkSession, base: str) -> DataFrame:
    """The station topic's nested JSON records as flat typed rows."""
    rows, _ = station_records(read_table(spark, base, "raw_messages"))
    return rows


SCORING_FIELDS = ("Temperature", "Wind", "Sunshine", "Rain")


def scoring_records(messages: DataFrame, topic: str = "weather_input") -> DataFrame:
    """Scoring inputs: four decimal-comma texts as numbers and a ``valid`` flag.

    Values that are not JSON objects are skipped; a missing field is null.
    """
    parsed = _parse(of_topic(messages, topic), schemas.SCORING_RECORD).where(F.col("_obj"))
    nums = [parse_decimal_comma(F.col("r." + f)).alias(f.lower()) for f in SCORING_FIELDS]
    rows = parsed.select("partition_id", "msg_offset", *nums)
    valid = F.lit(True)
    for f in SCORING_FIELDS:
        valid = valid & F.col(f.lower()).isNotNull()
    return rows.withColumn("valid", valid)


def parse_scoring_messages(spark: SparkSession, base: str) -> DataFrame:
    """Weather scoring messages with numeric features and a completeness flag."""
    return scoring_records(read_table(spark, base, "raw_messages"))


def log_status(messages: DataFrame, topic: str = "forecast_log") -> DataFrame:
    """Run time, outcome and count of missing lead hours from each forecast log line."""
    line = F.col("msg_value")
    run = parse_utc_z(F.regexp_extract(line, LOG_LINE, 1))
    n_missing = ((F.length(line) - F.length(F.replace(line, F.lit(MISSING_LEAD), F.lit(""))))
                 / len(MISSING_LEAD)).cast("int")
    return (of_topic(messages, topic).where(line.isNotNull() & line.rlike(LOG_LINE))
            .select("partition_id", "msg_offset", run.alias("model_run"),
                    F.regexp_extract(line, LOG_LINE, 2).alias("outcome"),
                    n_missing.alias("n_missing"))
            .where(F.col("model_run").isNotNull()))


def forecast_log_status(spark: SparkSession, base: str) -> DataFrame:
    """Outcome per forecast log line."""
    return log_status(read_table(spark, base, "raw_messages"))


def landing_stats(messages: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Per topic and partition: counts, empty keys/values, offset range and out-of-order arrivals.

    A message is out of order when its broker time is earlier than that of the
    message with the next smaller offset.  The predecessor is found inside
    fixed offset blocks with a window, and across block borders from a small
    per-block summary, so no task ever holds a whole partition.
    """
    keys = ["topic", "partition_id"]
    rows = messages.select(*keys, "msg_offset", "msg_time", F.col("msg_key").isNull().alias("no_key"),
                           F.col("msg_value").isNull().alias("no_value"),
                           F.floor(F.col("msg_offset") / block_size).alias("block"))
    w = Window.partitionBy(*keys, "block").orderBy("msg_offset")
    inner = rows.withColumn("prev_time", F.lag("msg_time").over(w)) \
                .withColumn("is_first", F.row_number().over(w) == 1)
    tails = (rows.groupBy(*keys, "block")
             .agg(F.max_by("msg_time", "msg_offset").alias("tail_time")))
    tails = tails.withColumn(
        "prev_block_tail",
        F.lag("tail_time").over(Window.partitionBy(*keys).orderBy("block")))
    prev = F.when(F.col("is_first"), F.col("prev_block_tail")).otherwise(F.col("prev_time"))
    joined = inner.join(tails.select(*keys, "block", "prev_block_tail"), [*keys, "block"])
    return (joined.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_if("no_key").alias("n_null_key"),
                 F.count_if("no_value").alias("n_null_value"),
                 F.min("msg_offset").alias("min_offset"),
                 F.max("msg_offset").alias("max_offset"),
                 F.count_if(F.col("msg_time") < prev).alias("n_out_of_order")))


def landing_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and partition, message counts, gaps in keys/values and out-of-order arrivals."""
    return landing_stats(read_table(spark, base, "raw_messages"))


def key_snapshot(messages: DataFrame, topic: str = "forecast_urls") -> DataFrame:
    """Distinct non-null keys of a topic with their message count and latest broker time."""
    return (of_topic(messages, topic).where(F.col("msg_key").isNotNull())
            .groupBy("msg_key")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.max("msg_time").alias("last_msg_time")))


def topic_key_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The forecast file names already published on the URL topic."""
    return key_snapshot(read_table(spark, base, "raw_messages"))
