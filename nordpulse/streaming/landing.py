"""Land every broker message unparsed, once, as a restartable stream.

Messages are written as Parquet partitioned by topic and UTC landing date.
Each micro-batch drops keys (topic, partition, offset) already landed, so a
message replayed by the source or read again after a restart lands once.  The
check reads only the touched topic-days, and within them only offsets at or
above each broker partition's smallest offset in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from nordpulse.schemas import RAW_MESSAGES
from nordpulse.session import work_dir
from nordpulse.sinks.archive import append_new_keys, read_or_empty
from nordpulse.sources.tables import stream_table
from nordpulse.streaming.runner import drain, start

KEYS = ["topic", "partition_id", "msg_offset"]


def start_landing(messages: DataFrame, landed_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.dropDuplicates(KEYS)
                .withColumn("landing_date", F.to_date("msg_time")))
        append_new_keys(rows, landed_path, KEYS, ["topic", "landing_date"],
                        floor=("msg_offset", ["topic", "partition_id"]))

    return start(messages.writeStream.foreachBatch(each_batch), checkpoint, available_now)


def raw_message_landing(spark: SparkSession, base: str) -> DataFrame:
    """All broker messages landed once in a Parquet archive."""
    out_dir = work_dir(spark, "raw_message_landing")
    drain(start_landing(stream_table(spark, base, "raw_messages"), f"{out_dir}/landed",
                        f"{out_dir}/checkpoint"))
    landed = read_or_empty(spark, f"{out_dir}/landed", StructType([
        *RAW_MESSAGES.fields, StructField("landing_date", DateType())]))
    return landed.select("topic", "partition_id", "msg_offset", "msg_key", "msg_value",
                         "msg_time", "landing_date")
