"""Live ingestion of a feed as a stream: first fetch per key, archive, publish.

The feed is read in arrival (``seq``) order.  Each micro-batch is validated,
reduced to its first valid fetch per key and anti-joined against the archive,
so a key is emitted once however late it arrives and however often it is
fetched again, also across restarts.  There is no watermark: history is
never dropped; the archive itself is the dedup state, read only in the
partitions (UTC months) the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nordpulse.plans.ingest import POWER_FORECASTS, PRICES, DatasetSpec, archive_batch, archived
from nordpulse.session import work_dir
from nordpulse.sources.tables import stream_table
from nordpulse.streaming.runner import drain, start


def start_ingest(spec: DatasetSpec, feed: DataFrame, out_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream of ``spec`` over the streaming DataFrame ``feed``.

    Each micro-batch is one commit below ``out_dir``; read the results with
    ``archived``, ``rejected`` and ``published`` of ``nordpulse.plans.ingest``.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            archive_batch(spec, batch, out_dir)
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(each_batch)
    return start(writer, f"{out_dir}/checkpoint", available_now)


def _run(spark: SparkSession, spec: DatasetSpec, base: str, name: str) -> DataFrame:
    out_dir = work_dir(spark, name)
    drain(start_ingest(spec, stream_table(spark, base, spec.table), out_dir))
    return archived(spark, spec, out_dir)


def price_live_stream(spark: SparkSession, base: str) -> DataFrame:
    """The price feed ingested as a stream into the deduplicated home-zone archive."""
    archive = _run(spark, PRICES, base, "price_live_stream")
    return archive.select("hour_utc", "hour_dk", "price_area", "spot_price_dkk", "spot_price_eur",
                          "seq", "record_key")


def power_forecast_stream(spark: SparkSession, base: str) -> DataFrame:
    """The 5-minute power forecasts ingested as a stream, first fetch per key."""
    archive = _run(spark, POWER_FORECASTS, base, "power_forecast_stream")
    return archive.select("minutes5_utc", "minutes5_dk", "price_area", "forecast_type",
                          "forecast_day_ahead", "forecast_5hour", "forecast_1hour",
                          "forecast_current", "seq")
