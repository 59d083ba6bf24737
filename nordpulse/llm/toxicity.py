"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and word beginnings, so inflected forms of an insult share a
term.  Those whose presence depends on the label span the vector space; their
document frequencies come from the whole corpus.  A block-max inverted index
finds the exact nearest examples: blocks of examples are visited in order of
the best cosine they could hold, until no block can improve the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.work import stored, table

# Labelled rows used as examples, picked by a hash of their id; terms that mark
# clean texts.  These bounds keep the index small enough to ship to every task.
MAX_EXAMPLES, MAX_TERMS = 20_000, 2_000
# Lengths of the word beginnings that count as terms.
BEGINNINGS = range(3, 8)
# A term needs this many examples and this chi-squared statistic.  All that mark
# toxic texts are used, as an insult may be rare; others also need this much of
# the statistic per example, since with many examples any difference is certain.
MIN_SUPPORT, MIN_CHI2, MIN_EFFECT = 5, 40.0, 0.01
NEIGHBOURS, BLOCK = 15, 64
# Added to distances, so that an exact match doesn't outvote all others, and
# weight of the overall rate in a vote.
DISTANCE_FLOOR, PRIOR_WEIGHT = 0.1, 1.0
_CACHED_WORDS = 1_000_000


class TermReader:
    """Terms of a text; with a vocabulary, only those in it.  Remembers words."""

    def __init__(self, vocabulary: dict[str, int] | None = None) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, tuple] = {}

    def _terms(self, word: str) -> tuple:
        core = "".join(filter(str.isalpha, word.lower()))
        terms = {core, *(core[:n] + "-" for n in BEGINNINGS if len(core) > n)} - {""}
        if self.vocabulary is None:
            return tuple(terms)
        return tuple(self.vocabulary[t] for t in terms if t in self.vocabulary)

    def counts(self, text: str | None) -> Counter:
        """How often each term occurs."""
        known, found = self.known, Counter()
        words = (text or "").split()
        for word in set(words).difference(known):
            known[word] = self._terms(word)
        hits = [terms for terms in map(known.__getitem__, words) if terms]
        for terms in hits:
            found.update(terms)
        if len(known) > _CACHED_WORDS:
            known.clear()
        return found


class ExampleIndex:
    """Labelled example vectors behind a block-max inverted index."""

    def __init__(self, vocabulary: dict[str, int], idf: np.ndarray, rate: float) -> None:
        self.vocabulary, self.idf, self.rate = vocabulary, idf, rate
        self.ids = self.labels = np.empty(0, np.int64)
        self.postings: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.tops: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.empty_score = rate

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Sorted terms and their weights, of length 1 unless there are none."""
        terms = np.array(sorted(counts), np.int64)
        weights = (1 + np.log(np.array([counts[t] for t in terms], float))) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)

    def fill(self, examples: list[tuple[int, int, dict[int, int]]]) -> None:
        """Index ``(id, label, term counts)``; alike examples share blocks."""
        blank = [label for _, label, counts in examples if not counts]
        self.empty_score = (sum(blank) + self.rate) / (len(blank) + 1)
        vectors = [(i, label, *self.vector(c)) for i, label, c in examples if c]
        vectors.sort(key=lambda v: (v[2].tolist(), v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], np.int64)
        lists: dict[int, list] = {}
        for at, (_, _, terms, weights) in enumerate(vectors):
            for term, weight in zip(terms.tolist(), weights.tolist()):
                lists.setdefault(term, []).append((at, weight))
        for term, pairs in lists.items():
            places = np.array([p for p, _ in pairs], np.int64)
            weights = np.array([w for _, w in pairs])
            blocks, first = np.unique(places // BLOCK, return_index=True)
            self.postings[term] = places, weights
            self.tops[term] = blocks, np.maximum.reduceat(weights, first)

    def nearest(self, terms: np.ndarray, weights: np.ndarray,
                k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine and the cosines; earlier examples win ties."""
        bounds = np.zeros(-(-len(self.ids) // BLOCK))
        present = [(t, w) for t, w in zip(terms.tolist(), weights.tolist()) if t in self.postings]
        for term, weight in present:
            blocks, tops = self.tops[term]
            bounds[blocks] += weight * tops
        # The most promising blocks set a mark; then only blocks that can reach it are read.
        first = bounds >= np.sort(bounds)[-8:].min(initial=np.inf)
        first &= bounds > 0
        places, cosines = self._best(present, first, k)
        if len(places) == k:
            rest = bounds >= cosines[-1] - 1e-9
        else:
            rest = bounds > 0
        return self._best(present, rest, k) if (rest & ~first).any() else (places, cosines)

    def _best(self, present: list[tuple[int, float]], blocks: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best examples within the marked blocks."""
        scores = np.zeros(len(self.ids))
        for term, weight in present:
            where, values = self.postings[term]
            read = blocks[where // BLOCK]
            scores[where[read]] += weight * values[read]
        places = np.flatnonzero(scores)
        cosines = scores[places].round(12)
        if len(places) > k:
            likely = cosines >= np.partition(cosines, -k)[-k]
            places, cosines = places[likely], cosines[likely]
        order = np.lexsort((places, -cosines))[:k]
        return places[order], cosines[order]

    def score(self, counts: dict[int, int]) -> tuple[float, list[int]]:
        """Share of toxic votes and the ids of the examples that voted."""
        if not counts:
            return self.empty_score, []
        places, cosines = self.nearest(*self.vector(counts))
        votes = 1 / (np.maximum(0.0, 1 - cosines) + DISTANCE_FLOOR)
        score = (votes @ self.labels[places] + PRIOR_WEIGHT * self.rate) / (votes.sum() + PRIOR_WEIGHT)
        return float(score), self.ids[places].tolist()


def _term_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Examples of either label that have each term, summed within a task."""
    reader, toxic, clean = TermReader(), Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label else clean).update(set(reader.counts(text)))
    terms = list(toxic.keys() | clean.keys())
    yield pd.DataFrame({"term": pd.Series(terms, dtype=object), "toxic": [toxic[t] for t in terms],
                        "clean": [clean[t] for t in terms]}).astype({"toxic": "int64", "clean": "int64"})


def _frequencies(vocabulary: dict[str, int]):
    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, found, rows = TermReader(vocabulary), Counter(), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                found.update(reader.counts(text).keys())
        yield pd.DataFrame([(-1, rows), *found.items()], columns=["term", "docs"])
    return frequencies


def fit(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """An index of labelled examples.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are ignored).  At
    most ``MAX_EXAMPLES`` of its rows are used.  Without examples every score
    is one half.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    texts = docs.select("doc_id", "text")
    examples = stored(texts.join(F.broadcast(chosen), "doc_id"), "examples")
    count, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not count:
        return ExampleIndex({}, np.empty(0), 0.5)
    # Chi-squared of the two-by-two table of label and presence.
    present = F.col("toxic") + F.col("clean")
    excess = F.col("toxic") * F.lit(float(count)) - present * F.lit(float(toxic))
    spread = present * (F.lit(float(count)) - present) * F.lit(max(1.0, float(toxic) * (count - toxic)))
    marked = stored(examples.mapInPandas(_term_labels, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((present >= MIN_SUPPORT) & (present < count))
              .select("term", (excess > 0).alias("marks_toxic"), (excess * excess * count / spread).alias("chi2"))
              .where(F.col("chi2") >= MIN_CHI2), "marked_terms")
    others = (marked.where(~F.col("marks_toxic") & (F.col("chi2") >= MIN_EFFECT * count))
              .orderBy(F.desc("chi2"), "term").limit(MAX_TERMS))
    ranked = marked.where("marks_toxic").union(others).orderBy(F.desc("chi2"), "term")
    vocabulary = {row["term"]: at for at, row in enumerate(ranked.collect())}
    found = dict(texts.mapInPandas(_frequencies(vocabulary), "term int, docs long")
                 .groupBy("term").agg(F.sum("docs")).collect())
    idf = np.array([np.log((found[-1] + 1) / (found.get(t, 0) + 1)) + 1 for t in range(len(vocabulary))])
    index = ExampleIndex(vocabulary, idf, toxic / count)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = TermReader(vocabulary)
        for batch in batches:
            counts = [reader.counts(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "terms": [list(c.keys()) for c in counts],
                                "counts": [list(c.values()) for c in counts]})

    rows = examples.mapInPandas(vectors, "doc_id long, label int, terms array<int>, counts array<int>")
    index.fill([(r["doc_id"], r["label"], dict(zip(r["terms"], r["counts"]))) for r in rows.collect()])
    return index


def toxicity_scores(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1), ``evidence`` (ids of the examples).

    Null, empty and unremarkable texts get the share of toxic examples among
    those without any of the terms.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = TermReader(index.vocabulary)
        for batch in batches:
            scored = [index.score(reader.counts(text)) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in scored],
                                "evidence": pd.Series([e for _, e in scored], dtype=object)})
    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, evidence array<long>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all ids, kept from training to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def documents_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the labels outside the held-out fifth."""
    docs = table(spark, base, "documents")
    index = fit(docs, table(spark, base, "labels").where(~held_out()))
    return toxicity_scores(docs, index).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
