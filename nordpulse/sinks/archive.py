"""Append-only Parquet archives keyed by a record key.

New rows are anti-joined against the keys already archived, so re-running a
job, or replaying a micro-batch, adds nothing.  The archive is partitioned;
the anti-join reads only the partitions the new rows fall into.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nordpulse.operators.joins import broadcast_if_small


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or ``None`` when nothing has been written there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # The folder is there, but holds no file yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, or no rows with the columns of ``schema`` before the first write."""
    table = read_existing(spark, path)
    return spark.createDataFrame([], schema) if table is None else table


def _from_floor(old: DataFrame, df: DataFrame, floor: tuple[str, Sequence[str]]) -> DataFrame:
    """The rows of ``old`` that a key of ``df`` can match, given a column that grows per group.

    The overall smallest new value reaches the scan as a filter; the smallest
    value per group (a row per broker partition) then drops the rest.
    """
    col, groups = floor
    lowest = df.groupBy(*groups).agg(F.min(col).alias("_floor"))
    least = lowest.agg(F.min("_floor")).first()[0]
    if least is None:
        return old
    names = {g: f"_floor_{g}" for g in groups}
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(n)) for g, n in names.items()])
    return (old.where(F.col(col) >= F.lit(least))
            .join(broadcast_if_small(lowest.withColumnsRenamed(names)),
                  same & (F.col(col) >= F.col("_floor")), "left_semi"))


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str],
                    partition_by: Sequence[str] = (),
                    before_write: Callable[[DataFrame], None] | None = None,
                    floor: tuple[str, Sequence[str]] | None = None) -> int:
    """Append the rows of ``df`` whose ``keys`` are not archived yet; returns their count.

    ``df`` should hold one row per key (dedup first).  With ``partition_by``
    the archive is written in partition folders and the existing keys are read
    only from the partitions present in ``df`` (a short list of values, e.g.
    months or landing dates, gathered from the new rows).  ``floor`` =
    ``(column, group columns)`` names a key column that grows within each group
    (offsets within a broker partition); existing keys are then read only from
    each group's smallest new value upwards.  ``before_write`` receives the new
    rows before they are archived (used to publish them, so a failure between
    the two steps republishes rather than loses a record).
    """
    spark = df.sparkSession
    df = df.persist()
    try:
        existing = read_existing(spark, path)
        new = df
        if existing is not None:
            old = existing
            for col in partition_by:
                values = [r[0] for r in df.select(col).distinct().collect()]
                old = old.where(F.col(col).isin(values))
            if floor is not None:
                old = _from_floor(old, df, floor)
            new = df.join(old.select(*keys), list(keys), "left_anti")
        new = new.persist()
        count = new.count()
        if count and before_write is not None:
            before_write(new)
        if count:
            append_rows(new, path, partition_by)
        new.unpersist()
        return count
    finally:
        df.unpersist()


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output folder so each folder gets few files.

    With adaptive execution the ``rebalance`` hint merges small partitions and
    splits a skewed one (a hot topic-day).  Streaming micro-batches run with
    adaptive execution off, where the hint is dropped and every task would
    write a file into every folder; there the rows are range-partitioned on
    the folder columns plus a row hash instead, so a folder's rows go to one
    or a few neighbouring tasks and a hot folder is still split by the hash.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true") == "true":
        return df.hint("rebalance", *partition_by)
    return df.repartitionByRange(*partition_by, F.xxhash64(*df.columns))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` and return its number of rows, counted on the way.

    With partition columns, rows are first clustered by folder.
    """
    if partition_by:
        df = cluster_for_write(df, partition_by)
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return written.get["rows"]
