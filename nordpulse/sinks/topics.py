"""Keyed records for a broker topic.

Records are a ``key`` and a ``value`` (JSON text, or Avro when the Avro
functions are on the classpath), optionally with a target ``partition``.
``publish`` writes them with Spark's Kafka sink using lz4 compression, full
acknowledgement and retries; ``write_records_to_files`` lands the same columns
as Parquet where no broker is reachable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCER_OPTIONS = {
    "kafka.compression.type": "lz4",
    "kafka.acks": "all",
    "kafka.retries": "5",
}

# Schema-registry wire format: one zero byte, then the schema id as 4 big-endian bytes.
MAGIC_BYTE = "00"


def frame(payload: Column, schema_id: int) -> Column:
    """Prefix a serialized record with the registry header."""
    header = F.unhex(F.lit(MAGIC_BYTE + format(schema_id, "08x")))
    return F.concat(header, payload)


def unframe(value: Column) -> Column:
    """The serialized record after the 5-byte registry header."""
    return F.substring(value, 6, 2147483647)


def schema_id(value: Column) -> Column:
    """The schema id stored in the registry header (null when the magic byte is missing)."""
    head = F.hex(F.substring(value, 1, 5))
    return F.when(F.substring(head, 1, 2) == MAGIC_BYTE,
                  F.conv(F.substring(head, 3, 8), 16, 10).cast("int"))


def records(df: DataFrame, key: str, value_columns: Sequence[str | Column],
            partition: Column | None = None, codec: str = "json",
            avro_schema: str | None = None) -> DataFrame:
    """Shape rows as ``key, value[, partition]`` for the Kafka sink."""
    payload = F.struct(*[F.col(c) if isinstance(c, str) else c for c in value_columns])
    if codec == "json":
        value = F.to_json(payload)
    elif codec == "avro":
        from pyspark.sql.avro.functions import to_avro
        value = to_avro(payload, avro_schema) if avro_schema else to_avro(payload)
    else:
        raise ValueError(f"unknown codec {codec!r}")
    cols = [F.col(key).cast("string").alias("key"), value.alias("value")]
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def publish(recs: DataFrame, topic: str, bootstrap_servers: str,
            options: dict[str, str] | None = None) -> None:
    """Write records to ``topic`` through Spark's Kafka sink (needs the Kafka connector)."""
    writer = (recs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for k, v in {**PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    writer.save()


def write_records_to_files(recs: DataFrame, path: str, topic: str) -> None:
    """Land records with their topic as Parquet (for environments without a broker)."""
    recs.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
