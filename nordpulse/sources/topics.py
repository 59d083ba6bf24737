"""Topics as DataFrames with the broker's columns.

``read_topic`` uses Spark's Kafka source (batch or stream) when the
connector is on the classpath.  ``landed_topic`` presents a landed message
log with the same columns, so the decoding steps below work on either.
Values may carry the schema-registry header (one zero byte and a 4-byte
schema id) before the serialized record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nordpulse.sinks.topics import schema_id, unframe

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", streaming: bool = False) -> DataFrame:
    """Read ``topic`` from the broker, from the ``earliest`` or ``latest`` offsets."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def landed_topic(messages: DataFrame, topic: str) -> DataFrame:
    """A landed message log restricted to ``topic``, with the broker's column names."""
    return (messages.where(F.col("topic") == topic)
            .select(F.col("msg_key").cast("binary").alias("key"),
                    F.col("msg_value").cast("binary").alias("value"),
                    "topic", F.col("partition_id").alias("partition"),
                    F.col("msg_offset").alias("offset"), F.col("msg_time").alias("timestamp")))


def from_positions(records: DataFrame, starting: str, commits: DataFrame | None = None,
                   group: str | None = None) -> DataFrame:
    """Records at or after the starting position of each partition.

    ``earliest`` keeps everything, ``latest`` keeps nothing already in the log
    (only later arrivals), ``committed`` starts at ``group``'s committed offsets
    (a missing or negative commit starts at the beginning).
    """
    if starting == "earliest":
        return records
    if starting == "latest":
        return records.limit(0)
    if starting == "committed":
        c = (commits.where(F.col("consumer_group") == group)
             .select("topic", F.col("partition_id").alias("partition"), "committed"))
        joined = records.join(c, ["topic", "partition"], "left")
        start = F.coalesce(F.when(F.col("committed") >= 0, F.col("committed")), F.lit(0))
        return joined.where(F.col("offset") >= start).drop("committed")
    raise ValueError(f"unknown starting position {starting!r}")


def decode(records: DataFrame, schema: StructType, codec: str = "json", framed: bool = False,
           avro_schema: str | None = None) -> DataFrame:
    """Decode record values with the writer's schema; adds ``record`` and ``schema_id``."""
    payload = unframe(F.col("value")) if framed else F.col("value")
    if codec == "json":
        record = F.from_json(payload.cast("string"), schema)
    elif codec == "avro":
        from pyspark.sql.avro.functions import from_avro
        record = from_avro(payload, avro_schema)
    else:
        raise ValueError(f"unknown codec {codec!r}")
    sid = schema_id(F.col("value")) if framed else F.lit(None).cast("int")
    return records.withColumn("record", record).withColumn("schema_id", sid)


def read_text(records: DataFrame) -> DataFrame:
    """Values as UTF-8 text."""
    return records.withColumn("text", F.col("value").cast("string"))
