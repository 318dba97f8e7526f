"""Named corpus queries: ``(spark, data_dir) -> DataFrame`` over the stored tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.llm import (
    collocations,
    decontamination,
    exact_dedup,
    html_text,
    jaccard_join,
    language_id,
    length_packing,
    lm_scoring,
    packing,
    sharding,
    source_divergence,
    token_files,
    toxicity,
)
from petroledger.llm.common import crc_remainder, read_table
from petroledger.llm.tokenizer import read_tokenizer
from petroledger.session import ensure_checkpoint_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 8


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def default_tokenizer(file: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))


def _held_out(parts: int):
    return (crc_remainder(F.col("doc_id"), parts) == 1).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir)
    parser = language_id.fit_language_parser(docs.where(crc_remainder(F.col("doc_id"), 3) != 1))
    found = language_id.identify_languages(docs, parser)
    return found.select("doc_id", _held_out(3), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = decontamination.contamination(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    docs = _documents(spark, data_dir)
    scored = lm_scoring.score_texts(docs, docs.where(crc_remainder(F.col("doc_id"), 5) != 1))
    return scored.select("doc_id", _held_out(5), *[c for c in scored.columns if c != "doc_id"])


def labelled_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxicity label, without those held out for evaluation."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return docs.select("doc_id", "text").where(crc_remainder(F.col("doc_id"), 3) != 1).join(labels, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir)
    model = toxicity.fit_toxicity(labelled_toxicity(docs, read_table(spark, data_dir, "labels")))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select("doc_id", _held_out(3), "score", predicted)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's span and checksum."""
    docs = _documents(spark, data_dir)
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, default_tokenizer(), end_id=2)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        for batch in batches:
            ids = batch["ids"]
            values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            crc = [crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    stored_tokens = token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids")
    return stored_tokens.mapInArrow(checksums, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of eight shards, and where it would go with a ninth."""
    tree = sharding.shard_tree(SHARDS)
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.place(F.col("doc_id"), sharding.shard_tree(SHARDS + 1)).alias("grown_shard"),
    )
    placed = sharding.assign_shards(docs, tree)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicate documents that every document belongs to."""
    return jaccard_join.near_duplicate_classes(_documents(spark, data_dir))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of several equal documents stays, with every document's digest."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir), digest_all=True)


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return _with_checksums(packing.pack_documents(_documents(spark, data_dir), default_tokenizer(), end_id=1))


def best_fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into few sequences of at most 4096 tokens, cutting only longer ones."""
    pieces = length_packing.best_fit_pack(_documents(spark, data_dir), default_tokenizer(WORD_TOKENIZER_FILE), end_id=1)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations.collocations(_documents(spark, data_dir))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and their typical terms."""
    return source_divergence.source_divergence(_documents(spark, data_dir))
