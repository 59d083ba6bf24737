"""How quality filters overlap: what each removes at each place in each order.

Every document is judged once by all filters.  Per part of the corpus, the
numbers of documents that pass or fail each combination form a tensor with one
axis of two cells for each filter.  What a filter removes after others have run
is a contraction of that tensor: *pass* along the axes of the earlier filters,
*fail* along its own, and *all* along the rest.  No order of filters is ever
run over the documents.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.work import SPACE, stored, table
from nordpulse.operators.joins import broadcast_if_small

# What to take along the axis of a filter: the documents that pass, fail, or all.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("documents", "good", "toxic")


def text_failures() -> dict[str, Column]:
    """Whether ``text`` (not null) fails each text filter, by the filter's letter.

    A: under 100 words.  B: fewer than 80% of the words are distinct.  C: over
    10% of the characters are A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split("text", SPACE), "")
    n_words = F.size(words)
    return {"A": n_words < 100,
            "B": F.size(F.array_distinct(words)) * 100 < n_words * 80,
            "C": F.regexp_count("text", F.lit("[A-Z]")) * 100 > F.length("text") * 10,
            "D": F.col("text").rlike("[#$%&*|]")}


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, a boolean per filter (true: fails), ``good`` and ``toxic`` of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, which is the part; null
    texts and parts count as empty.  Filter E fails texts that a row with a
    smaller doc_id has too; rows without a doc_id come last.  ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; a document is good or toxic if any of
    its labels says 1.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"))
    failures = text_failures()
    rows = stored(texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                               *[fails.alias(name) for name, fails in failures.items()]), "judged")
    # The id is part of the join's key, so that a text with very many copies is spread out.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first")).select(
        F.col("digest").alias("same"), "first", F.lit(False).alias("later"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (rows.join(first, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
            .join(broadcast_if_small(marks), F.col("doc_id") == F.col("labelled"), "left")
            .select("part", *failures, F.coalesce("later", F.lit(True)).alias("E"),
                    *[F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("good", "toxic")]))


def contract(tensor: np.ndarray, takes: np.ndarray) -> np.ndarray:
    """Sums of ``tensor`` for each row of ``takes``.

    ``tensor`` has the measures along its first axis and two cells along each
    other one; ``takes`` has, for each sum and filter, the weights of the two.
    """
    axes = ascii_lowercase[:tensor.ndim - 1]
    operands = ",".join(f"y{axis}" for axis in axes)
    return np.einsum(f"z{axes},{operands}->zy", tensor, *np.moveaxis(takes, 1, 0))


def _steps(filters: str):
    """A function from a part's counts to the rows of all its orders and steps."""
    orders = list(permutations(range(len(filters))))
    steps = [(order, step, own) for order in orders for step, own in enumerate(order)]

    def takes(earlier, own, rest) -> np.ndarray:
        return np.array([[own if axis == mine else earlier if axis in order[:step] else rest
                          for axis in range(len(filters))] for order, step, mine in steps], dtype=np.int64)

    removes, keeps, fails = takes(PASS, FAIL, ALL), takes(PASS, PASS, ALL), takes(ALL, FAIL, ALL)
    only = takes(PASS, FAIL, PASS)
    own = np.array([mine for _, _, mine in steps])

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((len(MEASURES), 2 ** len(filters)), dtype=np.int64)
        tensor[:, counts["cell"]] = counts[list(MEASURES)].to_numpy().T
        tensor = tensor.reshape(-1, *[2] * len(filters))
        removed, good, toxic = contract(tensor, removes)
        over_all_orders = np.zeros(len(filters), dtype=np.int64)
        np.add.at(over_all_orders, own, removed)
        return pd.DataFrame({
            "part": counts["part"].iloc[0],
            "filter_order": ["".join(filters[i] for i in order) for order, _, _ in steps],
            "step": [step + 1 for _, step, _ in steps], "kept": contract(tensor, keeps)[0], "removed": removed,
            "redundant": contract(tensor, fails)[0] - removed, "unique_fails": contract(tensor, only)[0],
            "good_lost": good, "toxic_lost": toxic, "shapley": over_all_orders[own]})
    return audit


def filter_interactions(judged: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step.

    ``judged`` has ``part``, a boolean column for each one-letter filter (true:
    fails) and the booleans ``good`` and ``toxic``.  Counts of the part's
    documents: ``kept`` after the step, ``removed`` in it, ``redundant`` (fail
    its filter, but were removed earlier), ``unique_fails`` (fail its filter
    alone), ``good_lost`` and ``toxic_lost`` (removed in it); ``shapley`` is the
    sum of the filter's ``removed`` over all orders.  Without rows there are no
    parts, hence no result.
    """
    cell = sum((F.col(name).cast("int") * 2 ** place for place, name in enumerate(reversed(filters))), F.lit(0))
    counts = judged.groupBy("part", cell.alias("cell")).agg(
        F.count("*").alias("documents"), *[F.sum(F.col(m).cast("long")).alias(m) for m in MEASURES[1:]])
    return counts.groupBy("part").applyInPandas(
        _steps(filters), "part string, filter_order string, step int, kept long, removed long, redundant long, "
                         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def documents_filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """How the five filters interact over all ``documents``, per language."""
    return filter_interactions(judged_documents(table(spark, base, "documents"), table(spark, base, "labels")))
