"""From raw documents to token files: the stages of a training corpus.

Every stage takes ``(spark, docs, base)``: the documents that its predecessor
kept and the folder of the other tables.  ``run`` stores each stage's result
and goes on from there, so a run survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordpulse.llm.decontamination import benchmark_matches
from nordpulse.llm.mixing import mixed_documents
from nordpulse.llm.near_dedup import near_duplicate_groups
from nordpulse.llm.token_records import tokenized
from nordpulse.llm.toxicity import fit, toxicity_scores
from nordpulse.llm.work import stored, table
from nordpulse.operators.joins import broadcast_if_small

TOXIC_FROM = 0.5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``dropped``."""
    return docs.join(broadcast_if_small(stored(dropped.select("doc_id").distinct(), "dropped")),
                     "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scores = toxicity_scores(docs, fit(docs, table(spark, base, "labels")))
    return _without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs, percent=80).where(~F.col("kept")))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return _without(docs, benchmark_matches(docs, table(spark, base, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The index of the token files written from the documents."""
    return tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mix", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
