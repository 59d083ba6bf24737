"""How far the sources of a language differ in the words they use.

Only terms that enough documents hold are compared.  They are found by growing
prefixes: a pass counts the documents that hold each prefix of a certain number
of bytes, drops those in too few, and the next pass looks only at terms that
begin with a prefix left over.  A term ends in the pass whose prefixes are
longer than itself.  So the many rare terms are dropped by their first bytes
and most of them never leave the task that reads them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nordpulse.llm.work import stored, table

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Shares are whole billionths, after adding PRIOR to each term's count.
UNIT, PRIOR = 1_000_000_000, 5
# Bytes of the first prefixes, and how much longer each pass makes them.
FIRST_PREFIX, PREFIX_GROWTH = 4, 4
# Tasks know the prefixes left over by one bit each, in a table of fixed size.
# Prefixes that share a bit let a few rare terms through; their own count stops them.
FILTER_BITS, BITMAP_BITS = 2**26, 2**15
# Sources and terms that are compared in one piece.
TILE_SOURCES, TILE_TERMS = 256, 8192

# A-Z become a-z; every other ASCII character separates terms.
LETTERS = bytes(c if c > 0x7F or chr(c).isalpha() else 0x20 for c in range(256)).lower()


def _counts(length: int, before: int, left: dict[int, bytes] | None):
    """Count terms of ``before`` to ``length - 1`` bytes, and the first ``length`` bytes of longer ones.

    Words are numbered at once, so that counting is sorting numbers.
    """

    def is_left(term: bytes, seed: int) -> bool:
        bit = zlib.crc32(term[:before], seed) % FILTER_BITS
        bitmap = left.get(bit // BITMAP_BITS)
        return bitmap is not None and bool(bitmap[bit % BITMAP_BITS // 8] >> bit % 8 & 1)

    def count_language(lang: bytes, docs: pd.DataFrame) -> Iterator[pd.DataFrame]:
        texts = pa.array([text.translate(LETTERS) for text in docs["text"]], pa.large_string())
        words = pc.ascii_split_whitespace(texts)
        numbered = words.flatten().dictionary_encode()
        terms = numbered.dictionary.cast(pa.large_binary())
        sizes, n_terms = pc.binary_length(terms).to_numpy(), len(terms)
        wanted = sizes >= before
        if left is not None:
            seed = zlib.crc32(lang + b"\0")
            wanted[wanted] = [is_left(term, seed) for term in terms.filter(pa.array(wanted)).to_pylist()]
        term = numbered.indices.to_numpy()
        in_doc = pc.list_parent_indices(words).to_numpy() * n_terms + term
        in_doc, n = np.unique(in_doc[wanted[term]], return_counts=True)
        doc, term = np.divmod(in_doc, n_terms)

        def rows(numbers, names: pa.Array, **columns) -> pd.DataFrame:
            return pd.DataFrame({"lang": lang, "term": names.take(pa.array(numbers)).to_pandas(), **columns})

        ends = sizes[term] < length
        source_no, sources = pd.factorize(docs["source"])
        found, place = np.unique(source_no[doc[ends]] * n_terms + term[ends], return_inverse=True)
        yield rows(found % n_terms, terms, source=sources[found // n_terms], is_open=False,
                   n=np.bincount(place, n[ends], len(found)).astype(np.int64),
                   documents=np.bincount(place, minlength=len(found)))

        beginnings = pc.binary_slice(terms.cast(pa.binary()), 0, length).dictionary_encode()
        held, _ = np.unique(doc[~ends] * n_terms + beginnings.indices.to_numpy()[term[~ends]], return_counts=True)
        found, documents = np.unique(held % n_terms, return_counts=True)
        yield rows(found, beginnings.dictionary, source=None, is_open=True, n=0, documents=documents)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, docs in batch.groupby("lang"):
                yield from (rows for rows in count_language(lang, docs) if len(rows))
    return count


def _bitmaps(prefixes: DataFrame) -> dict[int, bytes]:
    """The bits of ``prefixes``, at most FILTER_BITS of them whatever their number."""
    bit = F.crc32(F.concat("lang", F.lit(b"\0"), "term")) % FILTER_BITS
    return {row.place: bytes(row.bits) for row in prefixes.select(bit.alias("bit")).groupBy(
        F.expr(f"bit div {BITMAP_BITS}").alias("place")).agg(
        F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bits")).collect()}


def common_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The terms that at least ``min_documents`` documents of a language hold.

    ``docs`` has the binary columns ``lang``, ``source`` and ``text``, without
    nulls; every row counts as one document.  Returns ``lang``, ``source``,
    ``term``, ``n`` (its occurrences there) and ``lang_n`` (in the language).
    """
    length, before, left, complete = FIRST_PREFIX, 1, None, []
    while left is None or left:
        counted = stored(docs.mapInPandas(
            _counts(length, before, left),
            "lang binary, source binary, term binary, is_open boolean, n long, documents long")
            .groupBy("lang", "source", "term", "is_open")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term_counts")
        complete.append(counted.where("not is_open"))
        left = _bitmaps(counted.where(F.col("is_open") & (F.col("documents") >= min_documents)))
        before, length = length, length * PREFIX_GROWTH
    terms = reduce(DataFrame.unionByName, complete)
    common = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("held")).where(
        F.col("held") >= min_documents)
    return terms.join(common, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """The share of a term in billionths, rounded down, plus one; exact for all longs."""
    wide = "decimal(20,0)"
    smoothed = (count + PRIOR).cast(wide) * F.lit(UNIT).cast("decimal(10,0)")
    whole = F.call_function("div", smoothed, (total + n_terms * PRIOR).cast(wide))
    return F.when(n_terms > 0, 1 + whole)


def _distances(tile_sources: int):
    """Compare the sources of two tiles over the terms of one piece.

    Rows without a term hold the share of every term that a source lacks.
    """
    def compare(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        lang, left, right, _ = key
        sources = cells[cells["term"].isna()].sort_values("source_no")
        found = cells[cells["term"].notna()]
        places = np.searchsorted(sources["source_no"], found["source_no"])
        codes, terms = pd.factorize(found["term"])
        shares = np.tile(sources["share"].to_numpy(), (len(terms), 1))
        shares[codes, places] = found["share"]
        numbers = sources["source_no"].to_numpy()
        others = np.flatnonzero(numbers // tile_sources == right)
        result = pd.concat([
            pd.DataFrame({"a": numbers[mine], "b": numbers[others],
                          "distance": np.abs(shares[:, others] - shares[:, [mine]]).sum(axis=0)})
            for mine in np.flatnonzero(numbers // tile_sources == left)])
        if left != right:
            result = pd.concat([result, result.rename(columns={"a": "b", "b": "a"})])
        return result[result["a"] != result["b"]].assign(lang=lang, n_terms=len(terms))
    return compare


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (the other source) and ``value`` (the distance).

    Sources are compared tile by tile and terms piece by piece, so a task's
    matrix has a fixed size however many there are.
    """
    pieces = F.expr(f"int(n_terms div {TILE_TERMS}) + 1")
    known = cells.select("lang", "source_no", "n_sources", "term", "share",
                         (F.crc32("term") % pieces).cast("int").alias("piece"))
    lacking = groups.select("lang", "source_no", "n_sources", F.lit(None).cast("binary").alias("term"),
                            F.col("absent").alias("share"),
                            F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    tile = f"source_no div {TILE_SOURCES}"
    tiles = F.explode(F.expr(f"""transform(sequence(0, (n_sources - 1) div {TILE_SOURCES}),
        other -> struct(least({tile}, other) as left, greatest({tile}, other) as right))"""))
    sums = (known.unionByName(lacking)
            .select("lang", "piece", "source_no", "term", "share", tiles.alias("tiles"))
            .groupBy("lang", "tiles.left", "tiles.right", "piece")
            .applyInPandas(_distances(TILE_SOURCES), "lang binary, a long, b long, distance long, n_terms long")
            .groupBy("lang", "a", "b").agg(F.sum("distance").alias("distance"), F.sum("n_terms").alias("compared")))
    one = groups.select("lang", F.col("source_no").alias("a"), "source", "absent", "n_terms")
    other = groups.select("lang", F.col("source_no").alias("b"), F.col("source").alias("item"),
                          F.col("absent").alias("other_absent"))
    # Terms that no source of either tile has were in no piece.
    rest = (F.col("n_terms") - F.col("compared")) * F.abs(F.col("absent") - F.col("other_absent"))
    return sums.join(one, ["lang", "a"]).join(other, ["lang", "b"]).select(
        "lang", "source", "item", (F.col("distance") + rest).alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as ''.  Terms
    are runs of letters and non-ASCII characters, A-Z lower-cased.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair`` the item is another source of the language and the value the sum of
    the differences of all shares.  In part ``term`` it is one of the
    ``top_terms`` terms that the source uses more than its language does, with
    the difference.  Ties go to the smaller item.  A language without common
    terms has pairs of value 0; an empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)
                          for name in ("lang", "source", "text")])
    terms = stored(common_terms(texts, min_documents), "common_terms")
    langs = terms.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    n_terms = F.coalesce("n_terms", F.lit(0))
    groups = stored(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", n_terms.alias("n_terms"), F.coalesce("total", F.lit(0)).alias("total"), "lang_total",
                (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("source_no"),
                F.count("*").over(Window.partitionBy("lang")).alias("n_sources"))
        .withColumn("absent", F.coalesce(_share(F.lit(0), F.col("total"), F.col("n_terms")), F.lit(0))), "sources")
    cells = stored(terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "source_no", "n_sources", "n_terms", "term",
        _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("lang_share")), "term_shares")
    own = cells.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    text = [F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    return (_pairs(cells, groups).withColumn("rank", rank).withColumn("part", F.lit("pair"))
            .unionByName(own.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")))
            .select(*text, "part", F.col("item").cast("string").alias("item"), "value", "rank"))


def documents_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of all ``documents`` differ within each language."""
    return source_divergence(table(spark, base, "documents"))
