"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nordpulse import schemas
from nordpulse.session import require_utc


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base`` (one Parquet file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a table with its declared schema; filters and projections reach the scan."""
    require_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    The path is given as a glob so the same call works for a single Parquet
    file and for a landing folder that keeps receiving files.
    """
    require_utc(spark)
    path = table_path(base, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(glob)
