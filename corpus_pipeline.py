"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
the last one returns their packed pieces.  ``run`` stores every stage's result
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petroledger.llm import decontamination, exact_dedup, jaccard_join, jobs, packing, toxicity
from petroledger.llm.common import read_table, small, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labelled = jobs.labelled_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled))
    toxic = stored(scores.where(scores["score"] >= toxicity.THRESHOLD).select("doc_id"), "toxic")
    return docs.join(small(toxic), "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the remaining documents, one row per piece."""
    return packing.pack_documents(docs, jobs.default_tokenizer(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
