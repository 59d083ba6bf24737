"""Near-duplicate documents by a MinHash LSH forest with exact confirmation.

A document is its set of distinct five-word shingles.  Documents with the same
set are collapsed first.  The others are placed in several sorted orders of
their MinHash signature; each order starts at another position of the
signature.  Neighbours in an order share the longest common prefixes, so a run
of rows with a common prefix of ``MIN_DEPTH`` hashes is a region of candidates.
A crowded region is cut along the order into smaller ones, which share longer
prefixes: the depth adapts to the region.  Every region compares its members on
their full sets, and the confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.components import connected_components
from nordpulse.llm.work import sorted_groups, stored, table
from nordpulse.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
# Sorted orders, and hashes that the members of a region have in common.  Two
# sets of similarity 0.85 miss each other in all orders once in 100,000 pairs.
ORDERS, MIN_DEPTH = 16, 4
# Hashes kept in a row of an order, to sort crowded regions more finely.
KEY_HASHES = 8
# A region is cut beyond this many members or shingles; the pieces overlap in
# the members that agree best with the region.
REGION_ROWS, REGION_SHINGLES, HUBS = 4096, 2_000_000, 16

_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**31, ORDERS * MIN_DEPTH, dtype=np.uint32) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z are lower-cased first.

    A text with fewer than five words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for k in range(width):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * _MIX + hashes[k:k + count]
    return np.unique((shingles ^ (shingles >> np.uint64(32))) * _MIX)


def signature(shingles: np.ndarray) -> bytes:
    """MinHash signature: for each hash function the smallest value, two bytes of it."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 2**32 - 1, np.uint32)
    for begin in range(0, len(values), 1024):
        part = values[begin:begin + 1024, None] * _MULTIPLIERS
        np.minimum(least, part.min(axis=0), out=least)
    # The smallest values crowd near zero, so mix before cutting to 16 bits.
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2").tobytes()


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text)
            if len(shingles):
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             signature(shingles)))
            else:
                rows.append((doc_id, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "signature"])


def _hubs(region: list[tuple[int, bytes]]) -> set[int]:
    """The members whose keys agree with the region's most frequent hashes at most positions."""
    keys = np.frombuffer(b"".join(key for _, key in region), ">u2").reshape(len(region), -1)
    agree = np.zeros(len(region), np.int64)
    for column in keys.T:
        _, inverse, counts = np.unique(column, return_inverse=True, return_counts=True)
        agree += inverse == counts.argmax()
    return {region[i][0] for i in np.argsort(-agree, kind="stable")[:HUBS]}


def _regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Member lists of the regions along one stretch of the sorted orders."""
    prefix, region, hubs, load = None, [], set(), 0
    found: list[list[int]] = []

    def close() -> None:
        members = hubs | {doc_id for doc_id, _ in region}
        if len(members) > 1:
            found.append(sorted(members))

    for batch in batches:
        for tree, key, doc_id, size in zip(batch["tree"], batch["key"], batch["doc_id"],
                                           batch["n_shingles"]):
            if prefix != (tree, key[:2 * MIN_DEPTH]):
                close()
                prefix, region, hubs, load = (tree, key[:2 * MIN_DEPTH]), [], set(), 0
            elif len(region) >= REGION_ROWS or load + size > REGION_SHINGLES:
                close()
                hubs = hubs or _hubs(region)
                region, load = [], 0
            region.append((doc_id, key))
            load += size
        yield pd.DataFrame({"members": pd.Series(found, dtype=object)})
        found.clear()
    close()
    yield pd.DataFrame({"members": pd.Series(found, dtype=object)})


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same members as all pairs of at least ``percent`` similarity do.

    A pair counts when ``100 * |intersection| >= percent * |union|``.  One
    member is compared with all later ones at a time, through a mask over the
    shingles of the region.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    values, codes = np.unique(flat, return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    root = np.arange(len(sets))
    mask = np.zeros(len(values), np.int32)
    found = []
    for i in range(len(sets) - 1):
        if (root[i:] == root[i]).all():
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        mask[own] = 1
        begin = starts[i + 1]
        common = np.add.reduceat(mask[codes[begin:]], starts[i + 1:] - begin)
        mask[own] = 0
        union = sizes[i] + sizes[i + 1:] - common
        for j in np.flatnonzero(100 * common >= percent * union) + i + 1:
            if root[j] != root[i]:
                found.append((i, int(j)))
                root[root == root[j]] = root[i]
    return found


def _confirm(percent: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = []
        for region in sorted_groups(batches, "region"):
            ids = region["doc_id"].tolist()
            found = similar_links([shingle_set(t) for t in region["text"]], percent)
            pairs += [(ids[i], ids[j]) for i, j in found]
            if len(pairs) > 10_000:
                yield pd.DataFrame(pairs, columns=["a", "b"])
                pairs = []
        yield pd.DataFrame(pairs, columns=["a", "b"]).astype("int64")
    return confirm


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near duplicates of every document.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links of at least ``percent`` similarity) and
    ``kept`` (true for that document).  Texts that are null or have no words
    are linked with nothing and kept; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInPandas(
        _sketches, "doc_id long, n_shingles long, digest binary, signature binary"), "sketches")
    distinct = stored(sketches.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles")), "distinct_sets")

    width = 2 * MIN_DEPTH
    doubled = F.concat("signature", "signature")
    orders = F.array(*[F.substring(doubled, t * width + 1, 2 * KEY_HASHES) for t in range(ORDERS)])
    ordered = (distinct.select(F.col("first_id").alias("doc_id"), "n_shingles",
                               F.posexplode(orders).alias("tree", "key"))
               .repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "doc_id"))
    regions = (ordered.mapInPandas(_regions, "members array<long>").distinct()
               .select(F.xxhash64("members").alias("region"), F.explode("members").alias("doc_id")))
    candidates = (texts.join(broadcast_if_small(stored(regions, "regions")), "doc_id")
                  .repartition("region").sortWithinPartitions("region", "doc_id"))
    links = candidates.mapInPandas(_confirm(percent), "a long, b long")
    groups = connected_components(links)

    first = distinct.select("digest", "first_id").join(
        groups, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    return (sketches.join(first, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def documents_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``."""
    return near_duplicate_groups(table(spark, base, "documents"))
