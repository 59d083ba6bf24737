"""Token ids in length-delimited binary files, with an offset index.

A record is a 4-byte length and its masked checksum, the payload and its
masked checksum, all little-endian, and a line feed.  The payload is the
document's id (8 bytes) and its token ids, two bytes each where the vocabulary
allows it, else four.  Files hold documents in ascending doc_id order; the
index gives each record's file, offset and length for reads in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from nordpulse.llm.work import stored, table
from nordpulse.session import work_dir

END_ID = 1
# Encodings of words that a worker remembers before it keeps only those in use.
CACHED_WORDS = 1_000_000
# Stands between words that are encoded together.
MARK = "\x01"
# Files are read whole, so large tables get a file for each FILE_BYTES of text.
# Ranges of doc_id differ in size; this leaves room below the 2 GB of a value.
FILE_BYTES = 2**27


def masked(checksum: int) -> int:
    """A checksum made safe to store beside data that holds checksums itself."""
    return (((checksum >> 15) | (checksum << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<I", len(payload))
    return b"".join((length, struct.pack("<I", masked(zlib.crc32(length))), payload,
                     struct.pack("<I", masked(zlib.crc32(payload))), b"\n"))


def record_at(content: bytes | memoryview, offset: int) -> tuple[memoryview, int]:
    """The payload of the record at ``offset`` and the offset of the next one.

    Raises ValueError when a checksum does not hold or the record is cut short.
    """
    view = memoryview(content)
    if len(view) < offset + 8:
        raise ValueError(f"record at {offset} is cut short")
    length, check = struct.unpack_from("<II", view, offset)
    end = offset + 8 + length
    if masked(zlib.crc32(view[offset:offset + 4])) != check or len(view) < end + 5:
        raise ValueError(f"record at {offset} has a damaged length")
    payload = view[offset + 8:end]
    if masked(zlib.crc32(payload)) != struct.unpack_from("<I", view, end)[0]:
        raise ValueError(f"record at {offset} has a damaged payload")
    return payload, end + 5


class WordEncoder:
    """Encode texts word by word, remembering words.

    Only for tokenizers that lower-case, never join characters across white
    space and drop it, so that a text's ids are its words' ids in order.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.known: dict[bytes, bytes] = {}

        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one text of all words with a mark between them."""
        joined = self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, self.dtype)
        marks = np.flatnonzero(ids == self.mark).tolist()
        if len(marks) != len(words) - 1:  # a word holds the mark itself
            each = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return [np.array(e.ids, self.dtype).tobytes() for e in each]
        packed, size = ids.tobytes(), self.dtype.itemsize
        return [packed[(before + 1) * size:mark * size] for before, mark in pairwise([-1, *marks, len(ids)])]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as packed integers of ``dtype``."""
        # Special tokens keep their case, so a text that may hold one does too.
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(pc.replace_substring(lower, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.known = {word: self.known[word] for word in different if word in self.known}
        new = [word for word in different if word not in self.known]
        for begin in range(0, len(new), 1000):
            part = new[begin:begin + 1000]
            self.known.update(zip(part, self._encoded([word.decode() for word in part])))
        ids = pa.array([self.known[word] for word in different], pa.large_binary()).take(words.indices)
        _, offsets, packed = ids.buffers()
        ends = np.frombuffer(offsets, "<i8")[split.offsets.to_numpy()].tolist()
        return [packed[begin:end].to_pybytes() for begin, end in pairwise(ends)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def _records(tokenizer: str, end_id: int):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                part = batch.slice(begin, 2000)
                ids = encoder.encode(part["text"].fill_null(""))
                # The writer adds the line feed.
                yield pa.record_batch({"record": pa.array(
                    [frame(struct.pack("<q", doc_id) + i + end)[:-1]
                     for doc_id, i in zip(part["doc_id"].to_pylist(), ids)], pa.binary())})
    return records


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text and write the records below ``folder``, which must not exist.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty and gives the
    end id alone.  Rows that share a doc_id are ordered by text.  Spark's own
    file writer is used, so any storage works and a lost task leaves no part.
    """
    files = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES
    many = [files] if files > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    ordered = (docs.select("doc_id", "text").repartitionByRange(*many, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(_records(tokenizer, end_id), "record binary")
     .select(F.col("record").cast("string")).write.text(folder))


def _index(width: int):
    dtype = np.dtype(f"<u{width}")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, offset, start = [], 0, 0
                while offset < len(content):
                    payload, after = record_at(content, offset)
                    ids = np.frombuffer(payload, dtype, offset=8)
                    rows.append((path, offset, after - offset, struct.unpack_from("<q", payload)[0], start,
                                 len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    offset, start = after, start + len(ids)
                yield pd.DataFrame(rows, columns=["file", "offset", "length", "doc_id", "start_in_file",
                                                  "n_tokens", "ids_crc32"])
    return index


def index_token_files(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    """Read the files below ``folder`` and list their records.

    Returns ``file``, ``offset``, ``length``, ``doc_id``, ``start`` (ids of all
    records before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers).  Every checksum is verified on the way.
    """
    width = WordEncoder(tokenizer).dtype.itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    records = stored(files.mapInPandas(_index(width), "file string, offset long, length long, doc_id long, "
                                       "start_in_file long, n_tokens long, ids_crc32 long"), "token_index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files_before = records.groupBy("file").agg(F.sum("n_tokens").alias("ids")).select(
        "file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return records.join(files_before, "file").select(
        "file", "offset", "length", "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"),
        "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in shared storage and return their index."""
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{work_dir(spark, 'tokens')}/records"
    write_token_files(docs, folder, tokenizer)
    return index_token_files(spark, folder, tokenizer)


def documents_token_records(spark: SparkSession, base: str) -> DataFrame:
    """The token records of all ``documents``, read back from their files."""
    return tokenized(table(spark, base, "documents")).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")
