"""Shards of near-equal size by longest-processing-time scheduling.

Documents with equal texts stay together.  Groups go, largest first, to the
shard with the least bytes so far.  Only groups that matter on their own are
scheduled one by one; the many small ones are first packed by hash into
parcels, so the schedule has a bounded number of entries for any corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.work import running_total, shuffled_order, stored, table

# Parcels per shard.  A group counts as large from the mean size of a parcel
# on, so at most shards * PARCELS groups are large.
PARCELS = 1000
ROW_BYTES = 8


def longest_first(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """A shard for each named size: largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        placed[name] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    ``docs`` needs ``doc_id`` (unique long) and ``text``.  A document's size is
    its UTF-8 length plus 8; null texts count as empty.  Equal texts share a
    shard, so a text whose copies exceed a shard's fair part makes that shard
    larger.  Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot`` (0, 1, ... within the shard, in a repeatable shuffled order).
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("content")), "sizes")
    groups = stored(rows.groupBy("content").agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    parcel = F.pmod(F.xxhash64("content"), F.lit(shards * PARCELS)).cast("string")
    # The entry under which a group is scheduled: itself or its parcel.
    groups = groups.withColumn("entry", F.when(F.col("bytes") * (shards * PARCELS) >= total, F.col("content"))
                               .otherwise(parcel))
    sizes = {r["entry"]: r["bytes"] for r in
             groups.groupBy("entry").agg(F.sum("bytes").alias("bytes")).collect()}
    schedule = spark.createDataFrame(list(longest_first(sizes, shards).items()), "entry string, shard int")
    placed = groups.join(F.broadcast(schedule), "entry").select("content", "shard")
    sharded = stored(rows.join(placed, "content").drop("content")
                     .withColumn("position", shuffled_order("doc_id")), "sharded")
    return (running_total(sharded, "shard", "position", F.lit(1), "slot", "doc_id")
            .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))


def documents_in_shards(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """All ``documents`` in 24 shards of near-equal bytes."""
    placed = balanced_shards(table(spark, base, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
