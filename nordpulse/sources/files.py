"""Binary files: forecast grid files and zipped observation archives.

Grid files are decoded inside tasks by a caller-supplied decoder
``decode(content: bytes) -> pandas.DataFrame`` returning the long message
table (``message_no, layer, cell_id, lat, lon, value``).  Only the needed
layers and the cells inside the optional box leave the task, so column and
row pruning happen before any shuffle.  ``parquet_grid_decoder`` reads grid
files stored as Parquet; a GRIB decoder can be plugged in the same way.
"""

from __future__ import annotations

import io
import itertools
import urllib.parse
import zipfile
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordpulse.operators.joins import broadcast_if_small
from nordpulse.sources.http_jobs import _plain, split_request

CELL_SCHEMA = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("message_no", T.IntegerType()),
    T.StructField("layer", T.StringType()),
    T.StructField("cell_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
])

Decoder = Callable[[bytes], pd.DataFrame]


def parquet_grid_decoder(content: bytes) -> pd.DataFrame:
    import pyarrow.parquet as pq
    return pq.read_table(io.BytesIO(content)).to_pandas()


def _prune(cells: pd.DataFrame, layers: Sequence[str] | None, box: dict | None) -> pd.DataFrame:
    cells = _plain(cells)
    if layers is not None:
        cells = cells[cells["layer"].isin(list(layers))]
    if box is not None:
        cells = cells[cells["lat"].between(box["lat_min"], box["lat_max"])
                      & cells["lon"].between(box["lon_min"], box["lon_max"])]
    return cells


def fetch_and_decode(manifest: DataFrame, transport, decoder: Decoder = parquet_grid_decoder,
                     layers: Sequence[str] | None = None, box: dict | None = None,
                     n_tasks: int = 8) -> DataFrame:
    """Download each manifest file and decode it into cell rows.

    Returns ``file_id, model_run, valid_time, status`` plus the cell columns;
    a file that could not be fetched gives one row with its status and null
    cells, an empty file none.  Only ``file_id`` and ``url`` travel to the
    Python tasks; the run and valid time are joined back from the manifest.
    """
    names = [f.name for f in CELL_SCHEMA.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, url in zip(batch["file_id"], batch["url"]):
                path, params = split_request(url)
                try:
                    status, body = transport.get(path, params)
                except RuntimeError:
                    status, body = -1, b""
                if status != 200:
                    failed = {n: pd.Series([None], dtype=object) for n in names}
                    failed.update(file_id=pd.Series([file_id], dtype=object),
                                  status=pd.Series([status], dtype="int32"))
                    yield pd.DataFrame(failed)[names]
                    continue
                cells = _prune(decoder(body), layers, box)
                if cells.empty:
                    continue
                yield _plain(cells.assign(file_id=file_id, status=status)[names])

    decoded = (manifest.select("file_id", "url").repartition(n_tasks)
               .mapInPandas(run, CELL_SCHEMA))
    times = manifest.select("file_id", "model_run", "valid_time")
    return decoded.join(broadcast_if_small(times), "file_id").select(
        "file_id", "model_run", "valid_time", *names[1:])


def decode_grids(files: DataFrame, decoder: Decoder = parquet_grid_decoder,
                 layers: Sequence[str] | None = None, box: dict | None = None) -> DataFrame:
    """Decode grid files given as ``path`` and ``content``, one file at a time.

    Returns ``path``, ``fault`` and the cell columns.  A file that the decoder
    can't read gives one row with the fault and null cells, an empty one none.
    """
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("fault", T.StringType()),
                           *CELL_SCHEMA.fields[2:]])
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    cells = _prune(decoder(bytes(content)), layers, box)
                except Exception as error:  # whatever a decoder makes of a damaged file
                    fault = f"{type(error).__name__}: {error}"
                    yield pd.DataFrame([[path, fault, *[None] * (len(names) - 2)]], columns=names, dtype=object)
                    continue
                if not cells.empty:
                    yield _plain(cells.assign(path=path, fault=None)[names])

    return files.select("path", "content").mapInPandas(run, schema)


def read_grid_files(spark: SparkSession, path: str, decoder: Decoder = parquet_grid_decoder,
                    layers: Sequence[str] | None = None, box: dict | None = None) -> DataFrame:
    """Decode the grid files below ``path``; see :func:`decode_grids`."""
    return decode_grids(spark.read.format("binaryFile").load(path), decoder, layers, box)


def stream_files(spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int = 1000) -> DataFrame:
    """The files that arrive below ``folder``, as a stream of ``path`` and ``content``."""
    return (spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length long, content binary")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", max_files_per_trigger).load(folder).select("path", "content"))


ARCHIVE_LINES = "archive string, member string, line_no bigint, line string"
LINE_COLUMNS = ["archive", "member", "line_no", "line"]


def _open(path: str) -> BinaryIO:
    """The file at a path as Spark gives it, open for reading at any position."""
    if path.startswith("file:"):
        return open("/" + path.removeprefix("file:").lstrip("/"), "rb")
    system, name = fs.FileSystem.from_uri(urllib.parse.quote(path, safe=":/@"))
    return system.open_input_file(name)


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The members that each archive's directory names, by position."""
    for batch in batches:
        for path in batch["path"]:
            with _open(path) as file, zipfile.ZipFile(file) as archive:
                places = [at for at, member in enumerate(archive.infolist()) if not member.is_dir()]
            yield pd.DataFrame({"path": path, "place": pd.Series(places, dtype="int64")})


def archive_lines(spark: SparkSession, path: str, encoding: str = "utf-8",
                  chunk_rows: int = 10_000, n_tasks: int | None = None) -> DataFrame:
    """Every line of every member of the ZIP archives at ``path``.

    The archives' directories are read first; then the members are spread over
    ``n_tasks`` tasks (four for each core by default), which read only their
    own part of the file.  So one archive feeds many tasks and may have any
    size.  Lines leave a task in chunks of ``chunk_rows``.  A damaged archive
    fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, places in batch.groupby("path")["place"]:
                with _open(name) as file, zipfile.ZipFile(file) as archive:
                    for member in map(archive.infolist().__getitem__, places):
                        with archive.open(member) as handle:
                            lines = enumerate(io.TextIOWrapper(handle, encoding=encoding, newline=None), start=1)
                            while chunk := [(name, member.filename, no, line.rstrip("\r\n"))
                                            for no, line in itertools.islice(lines, chunk_rows)]:
                                yield _plain(pd.DataFrame(chunk, columns=LINE_COLUMNS))

    members = files.mapInPandas(_members, "path string, place bigint").repartition(
        n_tasks or 4 * spark.sparkContext.defaultParallelism, "path", "place")
    return members.mapInPandas(run, ARCHIVE_LINES).withColumn("archive", F.element_at(
        F.split("archive", "/"), -1))
