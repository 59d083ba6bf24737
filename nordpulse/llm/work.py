"""Steps shared by the operators: stored intermediate tables, sorted groups, running totals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from nordpulse.session import work_dir

# What separates words: the ASCII white space that ``bytes.split`` knows, as a Java pattern.
SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage, so a lost executor costs a re-read of files and not
    a recomputation, and several later passes share one computation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.parquet(path, compression=compression)
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    return spark.read.schema(nullable).parquet(path)


def sorted_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key from batches in which equal keys follow each other.

    Only one group is held at a time, so use it where groups are bounded.
    """
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        change = (batch[key] != batch[key].shift()).to_numpy()
        starts = [int(i) for i in change.nonzero()[0]]
        if kept and kept[-1][key].iloc[-1] != batch[key].iloc[0]:
            yield pd.concat(kept, ignore_index=True)
            kept = []
        for begin, end in zip(starts, starts[1:]):
            kept.append(batch.iloc[begin:end])
            yield pd.concat(kept, ignore_index=True)
            kept = []
        kept.append(batch.iloc[starts[-1]:])
    if kept:
        yield pd.concat(kept, ignore_index=True)


# A group is numbered in this many pieces; each piece is sorted on its own.
ORDER_BLOCKS = 4096


def shuffled_order(*columns: str, seed: int = 7) -> Column:
    """A repeatable pseudo-random 64-bit position for a row."""
    return F.xxhash64(F.lit(seed), *columns)


def running_total(df: DataFrame, group: str, position: str, value: Column, name: str,
                  tie: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``group``.

    Rows are ordered by ``position``, a uniform 64-bit hash, then by ``tie``.
    The hash range is cut into blocks that are summed first, so that a group
    holding most of the rows is still spread over thousands of window
    partitions.  ``df`` is read twice; pass a stored table.  Nulls of ``group``
    form one group.
    """
    block = F.shiftright(F.col(position), 64 - ORDER_BLOCKS.bit_length() + 1)
    rows = df.withColumn("_block", block).withColumn("_value", value)
    sums = rows.groupBy(group, "_block").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col(group).alias("_group"), F.col("_block").alias("_at"),
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(group, "_block").orderBy(position, tie)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = rows.withColumn("_local", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (local.join(offsets, F.col(group).eqNullSafe(F.col("_group"))
                       & (F.col("_block") == F.col("_at")))
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_block", "_value", "_group", "_at", "_offset", "_local"))
