"""Typed binary records: known bytes, round trips and damaged values."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordpulse.functions.binary_records import from_binary, reader, to_binary, writer
from nordpulse.sinks.topics import frame, schema_id, unframe

SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("at", T.ArrayType(T.DoubleType())),
    T.StructField("values", T.StructType([T.StructField("temp", T.DoubleType())])),
])


def test_known_bytes():
    out = bytearray()
    writer(T.StringType())("foo", out)
    writer(T.ArrayType(T.StringType()))(["a", None], out)
    assert out == b"\x02\x06foo" + b"\x02\x04\x02\x02a\x00\x00"
    assert reader(T.StringType())(bytes(out), 0) == ("foo", 5)


def test_round_trip_and_damaged_values(spark):
    rows = [("Rødby  ", [55.5, None], (1.5,)), (None, None, None), ("", [], (None,)), ("å" * 70_000, [0.0], (-0.25,))]
    df = spark.createDataFrame(rows, SCHEMA)
    value = frame(to_binary(F.struct(*SCHEMA.names), SCHEMA), 300)
    sent = df.select(value.alias("value"))
    back = sent.select(schema_id(F.col("value")).alias("id"), from_binary(unframe(F.col("value")), SCHEMA).alias("r"))
    assert [r.id for r in back.collect()] == [300] * 4
    assert back.select("r.*").collect() == df.collect()
    # Damaged on purpose: cut off, text behind the record, no record at all.
    whole = unframe(F.col("value"))
    for damaged in (F.substring(whole, 1, 3), F.concat(whole, F.lit(b"x")), F.lit(b"\xff\xff"), F.lit(None).cast("binary")):
        assert sent.limit(1).select(from_binary(damaged, SCHEMA).alias("r")).first().r is None
