"""Web pages in WARC archives, written once per payload and read back in parallel.

A page whose payload another page has too becomes a ``revisit`` record, which
names that page and holds no payload.

An archive is read in pieces that start anywhere, so a reader finds records by
their first line.  A page can contain that line as well, even a whole record.
The length that each record declares says where the next one begins; only the
records on the chain from the start of the file are real.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nordpulse.llm.work import stored, table
from nordpulse.operators.joins import broadcast_if_small
from nordpulse.session import work_dir

# The first line of every record.
MAGIC = "WARC/1.1\r\n"
END_OF_HEADERS = "\r\n\r\n"
PAGE_ID = "urn:page:"
# Chains are followed within stretches of this many bytes, then from stretch to stretch.
STRETCH = 2**26
# The copies of a payload are looked up in this many groups.
COPY_GROUPS = 64


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column as 32 characters of base 32.

    Five hexadecimal digits are 20 bits, hence four characters.
    """
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def copies(rows: DataFrame) -> DataFrame:
    """The rows whose ``digest`` a smaller ``page_id`` has too, with that id as ``original``.

    Rows are dealt into groups first, so that a payload that most pages share
    is neither gathered nor looked up in one task.  Rows without a page_id come
    last; rows that share the smallest page_id are no copies.
    """
    dealt = rows.withColumn("deal", F.pmod(F.hash("page_id"), F.lit(COPY_GROUPS)))
    originals = (dealt.groupBy("digest", "deal").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                 .groupBy("digest").agg(F.min("first").alias("original"), F.sum("n").alias("n"),
                                        F.collect_list("deal").alias("deals"))
                 .where("n > 1").select("digest", "original", F.explode("deals").alias("deal")))
    return (dealt.join(originals, ["digest", "deal"]).where("not page_id <=> original")
            .select("page_id", "digest", "original").distinct())


def _records(pages: DataFrame, date: str) -> DataFrame:
    """The bytes of each page's record, less the line end that closes it."""
    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    def page(name: str) -> Column:
        return F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))

    revisit = F.col("original").isNotNull()
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    reply = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Type", "text/html; charset=utf-8"),
                     F.lit("Content-Length: "), F.octet_length("payload").cast("string"), F.lit(END_OF_HEADERS))
    block = F.concat(reply.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    headers = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")), line("WARC-Date", date), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", page("original")),
            line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        line("Content-Type", "application/http;msgtype=response"),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END_OF_HEADERS))
    return pages.withColumn("block", block).select(
        F.concat(headers.cast("binary"), "block", F.lit(b"\r\n")).cast("string").alias("record"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page below ``folder``, which must not exist.

    ``pages`` needs ``page_id``, ``url`` and ``html``; null html counts as empty,
    null urls as ''.  Of pages with equal html the one with the smallest
    page_id is the ``response`` (all, if several rows have that id); the others
    are revisits.  Rows without a page_id come last.  ``date`` is the time of
    capture that the records name.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), payload_digest(html).alias("digest"))
    known = stored(copies(stored(rows.select("page_id", "digest"), "digests")), "copies").select(
        F.col("page_id").alias("copy"), F.col("digest").alias("same"), "original")
    marked = rows.join(broadcast_if_small(known), F.col("page_id").eqNullSafe(F.col("copy"))
                       & (F.col("digest") == F.col("same")), "left")
    (_records(marked, date).write.option("lineSep", "\r\n").option("compression", "none").text(folder))


def _parsed(value: Column) -> dict[str, Column]:
    """What a record says and holds, from the bytes after its first line up to the next record."""
    headers = F.substring_index(value, END_OF_HEADERS, 1)
    both = F.substring_index(value, END_OF_HEADERS, 2)
    reply = F.substring_index(both, END_OF_HEADERS, -1)
    start = F.octet_length(both) + len(END_OF_HEADERS)
    payload = F.substring(value.cast("binary"), start + 1,
                          F.octet_length(value) - start - len(END_OF_HEADERS))

    def field(text: Column, pattern: str) -> Column:
        return F.regexp_extract(text, rf"(?:^|\r\n){pattern}(?=\r\n|$)", 1)

    response = field(headers, "WARC-Type: (.*)") == "response"
    said = field(headers, "WARC-Payload-Digest: sha1:(.*)")
    found = F.when(response, payload_digest(payload))
    return {"page_id": field(headers, f"WARC-Record-ID: <{PAGE_ID}(.*)>").try_cast("long"),
            "url": field(headers, "WARC-Target-URI: (.*)"),
            "record_type": field(headers, "WARC-Type: (.*)"),
            "refers_to": field(headers, f"WARC-Refers-To: <{PAGE_ID}(.*)>").try_cast("long"),
            "payload_bytes": F.when(response, F.octet_length(payload).cast("long")).otherwise(
                field(reply, r"Content-Length: (\d+)").try_cast("long")),
            "payload_digest": F.coalesce(found, said), "intact": found == said}


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The files cut at the first line of records: ``file``, ``part``, ``place``, ``size``, ``length``, and the record.

    ``length`` is what the record declares, counted from its first line to the
    next record.  ``record`` holds its fields as far as this piece has them.
    """
    headers = F.substring_index("value", END_OF_HEADERS, 1)
    block = F.regexp_extract(headers, r"\r\nContent-Length: (\d+)", 1).try_cast("long")
    pieces = (spark.read.option("lineSep", MAGIC).text(folder)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                      F.monotonically_increasing_id().alias("place"), "value")
              .select("file", "part", "place", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
                      (F.octet_length(headers) + block + len(MAGIC) + 2 * len(END_OF_HEADERS)).alias("length"),
                      "value", F.struct(*[c.alias(n) for n, c in _parsed(F.col("value")).items()]).alias("record")))
    return stored(pieces, "pieces", compression="zstd")


def _offsets(pieces: DataFrame) -> DataFrame:
    """Where each piece's first line stands in its file: ``offset``, with what identifies and measures the piece."""
    sizes = pieces.select("file", "part", "place", "size", "length")
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("file", "part").agg(F.sum("size").alias("bytes")).select(
        "file", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("file", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # What comes before a file's first record has no first line of its own.
    offset = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)) - len(MAGIC)
    return stored(sizes.join(broadcast_if_small(parts), ["file", "part"]).withColumn("offset", offset), "offsets")


def _successors(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted offsets of a stretch, where their records end, and the place of the next one here, else -1."""
    rows = rows.sort_values("offset")
    offsets, ends = rows["offset"].to_numpy(), rows["end"].to_numpy()
    places = np.searchsorted(offsets, ends)
    here = offsets[np.minimum(places, len(offsets) - 1)] == ends
    return offsets, ends, np.where(here, places, -1)


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each record leaves its stretch."""
    offsets, ends, following = _successors(rows)
    exits = ends.copy()
    for place in range(len(exits) - 1, -1, -1):
        if following[place] >= 0:
            exits[place] = exits[following[place]]
    return pd.DataFrame({"file": rows["file"].iloc[0], "offset": offsets, "exit": exits})


def _follow(rows: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """The records on the chain from where it enters their stretch."""
    if rows.empty or entries.empty:
        return rows.head(0)[["file", "offset", "end"]]
    offsets, ends, following = _successors(rows)
    place, chain = int(np.searchsorted(offsets, entries["entry"].iloc[0])), []
    while place >= 0:
        chain.append(place)
        place = following[place]
    return pd.DataFrame({"file": rows["file"].iloc[0], "offset": offsets[chain], "end": ends[chain]})


def chained_records(candidates: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The candidates that can be reached from the start of their file.

    ``candidates`` has ``file``, ``offset`` and ``end``, the offset that follows
    the record.  Within a stretch of the file a task follows the chains; from
    stretch to stretch pointers jump twice as far in each round, so a file of n
    stretches needs log2(n) rounds.  Returns the three columns.
    """
    number = F.expr(f"offset div {stretch}L").alias("stretch")
    links = candidates.where("offset >= 0 and end > offset").select("file", "offset", "end", number)
    exits = stored(links.groupBy("file", "stretch").applyInPandas(_exits, "file string, offset long, exit long"), "exits")
    # Chains enter a stretch at its file's start or where another stretch is left.
    targets = exits.select("file", F.col("exit").alias("offset")).distinct()
    jumps = stored(exits.join(broadcast_if_small(targets), ["file", "offset"], "left_semi")
                   .unionByName(exits.where("offset = 0")), "jumps")
    reached, known = jumps.where("offset = 0"), 0
    while (n := reached.count()) > known:
        known = n
        far = jumps.select("file", F.col("offset").alias("exit"), F.col("exit").alias("far"))
        landed = reached.select("file", F.col("exit").alias("offset")).join(jumps, ["file", "offset"])
        reached = stored(reached.select("file", "offset").unionByName(landed.select("file", "offset")).distinct()
                         .join(jumps.join(far, ["file", "exit"], "left").select(
                             "file", "offset", F.coalesce("far", "exit").alias("exit")), ["file", "offset"]), "reached")
        jumps = stored(jumps.join(far, ["file", "exit"], "left").select(
            "file", "offset", F.coalesce("far", "exit").alias("exit")), "jumps")
    entries = reached.select("file", number, F.col("offset").alias("entry"))
    return links.groupBy("file", "stretch").cogroup(entries.groupBy("file", "stretch")).applyInPandas(
        _follow, "file string, offset long, end long")


def read_archives(spark: SparkSession, folder: str, stretch: int = STRETCH) -> DataFrame:
    """The records of all files below ``folder`` that :func:`write_archives` made.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the whole payload, also for
    revisits), ``intact`` (whether a response's payload has the digest it
    declares, else null), ``file`` and ``offset``.  A file in which the chain of
    records stops before the end is damaged and raises ValueError.
    """
    pieces = _pieces(spark, folder)
    found = _offsets(pieces)
    records = stored(chained_records(found.withColumn("end", F.col("offset") + F.col("length")), stretch), "records")
    ends = found.groupBy("file").agg(F.max(F.col("offset") + F.col("size")).alias("bytes")).join(
        records.groupBy("file").agg(F.max("end").alias("end")), "file", "left")
    damaged = ends.where("bytes > 0 and not end <=> bytes").first()
    if damaged:
        raise ValueError(f"{damaged.file}: records end at {damaged.end}, the file at {damaged.bytes}")

    real = found.join(records, ["file", "offset"])
    whole = pieces.select("file", "part", "place", "record").join(
        real.where("end = offset + size").select("file", "part", "place", "offset"), ["file", "part", "place"])
    # Records that hold the first line of records themselves lie in several pieces.
    cut = real.where("end > offset + size").select(
        "file", F.col("offset").alias("begin"), "end",
        F.explode(F.expr(f"sequence(offset div {stretch}L, end div {stretch}L)")).alias("stretch"))
    parts = stored(found.withColumn("stretch", F.expr(f"offset div {stretch}L"))
                   .join(broadcast_if_small(cut), ["file", "stretch"]).where("offset >= begin and offset < end")
                   .select("file", "part", "place", "begin", "offset"), "cut_records")
    mended = (pieces.select("file", "part", "place", "value").join(broadcast_if_small(parts), ["file", "part", "place"])
              .groupBy("file", "begin").agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("pieces"))
              .select("file", F.col("begin").alias("offset"), F.array_join("pieces.value", MAGIC).alias("value")))
    return whole.select("file", "offset", "record.*").unionByName(mended.select(
        "file", "offset", *[column.alias(name) for name, column in _parsed(F.col("value")).items()]))


def pages_archived(spark: SparkSession, base: str) -> DataFrame:
    """The records of all ``pages``, read back from the archives written of them."""
    folder = f"{work_dir(spark, 'web_archives')}/records"
    write_archives(table(spark, base, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact", "file", "offset")
