"""Score the weather input topic as a stream with the saved price model.

The model is fitted and saved once (``PipelineModel``, feature order
included) and loaded by the stream.  Scored rows go to the checkpointed
Parquet file sink, whose commit log gives each message exactly one output
row across restarts; an optional console sink prints them as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nordpulse.plans.messages import scoring_records
from nordpulse.plans.model import fit, load_model, save_model, score
from nordpulse.session import work_dir
from nordpulse.sources.tables import read_table, stream_table
from nordpulse.streaming.runner import drain, start

KEYS = ["partition_id", "msg_offset"]


def scored_stream(messages: DataFrame, model_path: str) -> DataFrame:
    """Predictions for the complete scoring messages of a streaming message DataFrame."""
    rows = scoring_records(messages).where("valid")
    return score(load_model(model_path), rows, KEYS)


def start_scoring(messages: DataFrame, model_path: str, out_path: str, checkpoint: str,
                  available_now: bool = True, console: bool = False) -> StreamingQuery:
    writer = scored_stream(messages, model_path).writeStream.outputMode("append")
    writer = writer.format("console") if console else writer.format("parquet").option("path", out_path)
    return start(writer, checkpoint, available_now)


def price_scoring_stream(spark: SparkSession, base: str) -> DataFrame:
    """Predictions for the weather input topic, scored as a stream with the saved model."""
    out_dir = work_dir(spark, "price_scoring_stream")
    model_path = f"{out_dir}/model"
    save_model(fit(read_table(spark, base, "price_training")), model_path)
    drain(start_scoring(stream_table(spark, base, "raw_messages"), model_path,
                        f"{out_dir}/predictions", f"{out_dir}/checkpoint"))
    return spark.read.parquet(f"{out_dir}/predictions").select(
        "partition_id", "msg_offset", "temperature", "wind", "sunshine", "rain", "prediction")
