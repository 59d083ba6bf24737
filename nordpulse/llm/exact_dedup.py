"""Exact duplicates through a cuckoo-filter index of text digests.

Texts are equal when they are identical after lower-casing A-Z.  The digests
are dealt by hash into buckets; each bucket is served by a cuckoo filter whose
slots point to the stored digest, so a fingerprint hit is always verified.  An
index can take in new documents and forget withdrawn texts later on.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.work import stored, table


class DigestIndex:
    """A cuckoo filter with stored keys: finds, inserts and deletes digests.

    A digest has a 16-bit fingerprint and two buckets of four slots.  When an
    insertion moves too many fingerprints about, the table doubles and is
    filled again from the stored keys.
    """

    SLOTS, MAX_MOVES = 4, 100

    def __init__(self, buckets: int = 256) -> None:
        self.keys: list[bytes | None] = []
        self.values: list[list[int] | None] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = array("H", bytes(2 * self.SLOTS * buckets))
        self.entries = array("q", bytes(8 * self.SLOTS * buckets))

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little") or 1
        one = int.from_bytes(key[2:10], "little") & self.mask
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995) & self.mask)

    def _slot(self, key: bytes) -> int:
        mark, one, two = self._places(key)
        for bucket in (one, two):
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.prints[slot] == mark and self.keys[self.entries[slot]] == key:
                    return slot
        return -1

    def get(self, key: bytes) -> list[int] | None:
        """The value stored for ``key``, or None."""
        slot = self._slot(key)
        return None if slot < 0 else self.values[self.entries[slot]]

    def insert(self, key: bytes, value: list[int]) -> None:
        """Add a key that is not in the index."""
        self.keys.append(key)
        self.values.append(value)
        if not self._place(key, len(self.keys) - 1):
            self._grow()

    def _place(self, key: bytes, entry: int) -> bool:
        mark, one, two = self._places(key)
        bucket = one
        for move in range(self.MAX_MOVES):
            for candidate in (one, two) if move == 0 else (bucket,):
                for slot in range(candidate * self.SLOTS, (candidate + 1) * self.SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.entries[slot] = mark, entry
                        return True
            slot = bucket * self.SLOTS + move % self.SLOTS
            mark, self.prints[slot] = self.prints[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        live = [(k, v) for k, v in zip(self.keys, self.values) if k is not None]
        self.keys, self.values = [k for k, _ in live], [v for _, v in live]
        buckets = 2 * (self.mask + 1)
        self._clear(buckets)
        while not all(self._place(key, entry) for entry, key in enumerate(self.keys)):
            buckets *= 2
            self._clear(buckets)

    def delete(self, key: bytes) -> bool:
        """Forget a key; false if it is not in the index."""
        slot = self._slot(key)
        if slot < 0:
            return False
        entry = self.entries[slot]
        self.prints[slot] = 0
        self.keys[entry] = self.values[entry] = None
        return True

    def items(self) -> Iterator[tuple[bytes, list[int]]]:
        return ((k, v) for k, v in zip(self.keys, self.values) if k is not None)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        digests = [hashlib.sha256((t or "").encode().lower()).digest() for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": digests})


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each text with A-Z lower-cased (null: empty text)."""
    return docs.select("doc_id", "text").mapInPandas(_digests, "doc_id long, digest binary")


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the rows to an index: copies of 0 withdraw a digest, others add documents."""
    index = DigestIndex()
    for batch in batches:
        for digest, keep_id, copies in zip(batch["digest"], batch["keep_id"], batch["copies"]):
            known = index.get(digest)
            if copies == 0:
                index.delete(digest)
            elif known is None:
                index.insert(digest, [keep_id, copies])
            else:
                known[0] = max(known[0], keep_id)
                known[1] += copies
    rows = [(digest, keep_id, copies) for digest, (keep_id, copies) in index.items()]
    for begin in range(0, len(rows), 50_000):
        yield pd.DataFrame(rows[begin:begin + 50_000], columns=["digest", "keep_id", "copies"])


INDEX = "digest binary, keep_id long, copies long"


def update_index(added: DataFrame, index: DataFrame | None = None,
                 withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after forgetting withdrawn texts and taking in new documents.

    ``added`` and ``withdrawn`` are results of :func:`text_digests`; ``index``
    is an earlier result.  A withdrawn digest leaves with all its copies; added
    documents count after that.  Returns one row per live digest with the
    largest doc_id and the number of copies.  Copies are folded within their
    input partition first, so a text that fills a third of the corpus reaches
    its bucket as one row per partition.
    """
    partial = added.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    steps = partial.mapInPandas(_fold, INDEX).withColumn("step", F.lit(2))
    if index is not None:
        steps = steps.unionByName(index.withColumn("step", F.lit(0)))
    if withdrawn is not None:
        gone = withdrawn.select("digest").distinct()
        steps = steps.unionByName(gone.select("digest", F.lit(0).cast("long").alias("keep_id"),
                                              F.lit(0).cast("long").alias("copies"), F.lit(1).alias("step")))
    return (steps.repartition("digest").sortWithinPartitions("step").drop("step")
            .mapInPandas(_fold, INDEX))


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every document the one that stays of its equal texts: the largest doc_id.

    ``docs`` needs ``doc_id`` (unique long) and ``text``.  Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Null counts as
    the empty text; an empty table gives an empty result.
    """
    digests = stored(text_digests(docs), "digests")
    index = update_index(digests)
    return digests.join(index, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def documents_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates over all ``documents``."""
    return exact_duplicate_groups(table(spark, base, "documents"))
