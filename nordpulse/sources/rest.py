"""A paged REST dataset as a Spark data source (batch and streaming).

The service returns ``{"records": [...]}`` for a time range, a field filter,
a sort order, a page size and an offset.  The batch reader splits the range
into time slices (newest first) and reads each slice in its own task, paging
until a short page; a failed page is retried by the transport and then fails
the task rather than passing for the end of the data.  The streaming reader
re-reads a look-back window (2 hours by default) up to the current time on
every trigger; repeats are removed downstream by the ingest job's dedup.

DataFrame filters reach the service: ``column = value`` and ``column IN (...)``
on text columns become its field filter, and bounds on the column named by the
option ``time_field`` shorten the time range.  Spark still checks every row.

Register once per session with ``register(spark)`` and read with
``spark.read.format("nordpulse_rest").options(...)``.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter,
                                    GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan,
                                    LessThanOrEqual)
from pyspark.sql.types import StructType

from nordpulse.sources.transport import FolderTransport, HttpTransport

TIME_FORMAT = "%Y-%m-%dT%H:%M"
PAGE_SIZE = 10_000


def _parse(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, TIME_FORMAT)


def _format(t: dt.datetime) -> str:
    return t.strftime(TIME_FORMAT)


def slices(start: dt.datetime, end: dt.datetime, days: int) -> list[tuple[str, str]]:
    """Half-open slices of ``days`` covering [start, end), newest first; the last is clipped."""
    out = []
    hi = end
    while hi > start:
        lo = max(start, hi - dt.timedelta(days=days))
        out.append((_format(lo), _format(hi)))
        hi = lo
    return out


@dataclass
class SlicePartition(InputPartition):
    start: str
    end: str


def _transport(options: dict[str, str]):
    if options.get("folder"):
        return FolderTransport(options["folder"])
    return HttpTransport(options["base_url"], api_key=options.get("api_key"))


def request_params(options: dict[str, str], start: str, end: str, offset: int) -> dict[str, str]:
    params = {"start": start, "end": end, "offset": str(offset),
              "limit": str(int(options.get("page_size", PAGE_SIZE)))}
    if options.get("filter"):
        params["filter"] = options["filter"]
    if options.get("sort"):
        params["sort"] = options["sort"]
    return params


def read_slice(options: dict[str, str], schema: StructType, start: str, end: str):
    """All records of one slice, page by page, as tuples in schema order."""
    transport = _transport(options)
    limit = int(options.get("page_size", PAGE_SIZE))
    names = [f.name for f in schema.fields]
    offset = 0
    while True:
        status, body = transport.get(options["dataset"], request_params(options, start, end, offset))
        if status != 200:
            raise RuntimeError(f"page at offset {offset} of {start}..{end} answered {status}")
        page = json.loads(body or b"{}").get("records", [])
        for record in page:
            yield tuple(record.get(n) for n in names)
        if len(page) < limit:
            return
        offset += limit


def _minute(value: object) -> dt.datetime | None:
    """The minute of a time text without a zone, else ``None``."""
    try:
        t = dt.datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return None if t.tzinfo else t.replace(second=0, microsecond=0)


class RestBatchReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.options, self.schema = options, schema

    def _narrow(self, found: Filter) -> None:
        """Shorten the time range to what can pass a bound on the time column."""
        t = _minute(found.value)
        if t is None:
            return
        if isinstance(found, (EqualTo, GreaterThan, GreaterThanOrEqual)):
            self.options["start"] = _format(max(_parse(self.options["start"]), t))
        if isinstance(found, (EqualTo, LessThan, LessThanOrEqual)):
            after = t + dt.timedelta(minutes=1)
            self.options["end"] = _format(min(_parse(self.options["end"]), after))

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Send what the service can filter by; all filters stay with Spark too."""
        wanted = json.loads(self.options.get("filter") or "{}")
        for found in filters:
            if isinstance(found, (EqualTo, In, GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual)):
                column = ".".join(found.attribute)
                if column == self.options.get("time_field"):
                    if not isinstance(found, In):
                        self._narrow(found)
                elif isinstance(found, (EqualTo, In)) and column not in wanted:
                    values = list(found.value) if isinstance(found, In) else [found.value]
                    if all(isinstance(value, str) for value in values):
                        wanted[column] = sorted(values)
            yield found
        if wanted:
            self.options["filter"] = json.dumps(wanted, sort_keys=True)

    def partitions(self):
        start, end = _parse(self.options["start"]), _parse(self.options["end"])
        days = int(self.options.get("slice_days", 7))
        return [SlicePartition(lo, hi) for lo, hi in slices(start, end, days)]

    def read(self, partition: SlicePartition):
        yield from read_slice(self.options, self.schema, partition.start, partition.end)


class RestStreamReader(DataSourceStreamReader):
    """Each batch reads from ``lookback_minutes`` before the last one's end up to the current minute.

    An offset holds the minute ``t`` up to which records have been read, and
    the minute ``from`` at which the next batch starts.
    """

    def __init__(self, options: dict[str, str], schema: StructType):
        self.options, self.schema = options, schema
        self.lookback = dt.timedelta(minutes=int(options.get("lookback_minutes", 120)))

    def _now(self) -> dt.datetime:
        if self.options.get("now"):
            return _parse(self.options["now"])
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, second=0, microsecond=0)

    def initialOffset(self):
        begin = _format(self._now() - self.lookback)
        return {"t": begin, "from": begin}

    def latestOffset(self):
        return {"t": _format(self._now()), "from": _format(self._now() - self.lookback)}

    def partitions(self, start, end):
        return [SlicePartition(start["from"], end["t"])]

    def read(self, partition: SlicePartition):
        yield from read_slice(self.options, self.schema, partition.start, partition.end)

    def commit(self, end):
        return None


class RestDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "nordpulse_rest"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return RestBatchReader(dict(self.options), schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return RestStreamReader(dict(self.options), schema)


def register(spark: SparkSession) -> None:
    """Make the source known to the session, which then also hands it filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(RestDataSource)
