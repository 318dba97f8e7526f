"""Token ids in Parquet files that can be read selectively.

Files hold documents in ascending id order.  Token lists are dictionary-encoded
(codes as narrow as the vocabulary allows), ids and lengths delta-encoded.  Row
groups and pages have set sizes and carry page indexes, so that a reader of a
few documents, or of the lengths alone, skips the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.llm.batches import text_chunks
from petroledger.llm.common import small, stored
from petroledger.llm.tokenizer import worker_encoder

FILE_TEXT_BYTES = 32 << 20
FILE_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first_token": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode whole texts, each followed by ``end_id``, and write them below ``path``.

    Columns: ``file_no`` (ascending with the ids), ``doc_id, first_token``
    (tokens before the document in its file), ``n_tokens, ids``.  Null texts
    count as empty and hold the end id only.  Repeated ids follow each other;
    null ids come first.  An empty table writes no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = -(-size // FILE_TEXT_BYTES) or 1
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = worker_encoder(tokenizer_json), 0
        file_no = TaskContext.get().partitionId()
        for ids, texts in text_chunks(batches):
            raw = [encoder.encode(t) + end for t in texts]
            ends = np.cumsum([0, *(len(r) // 4 for r in raw)])
            tokens = np.frombuffer(b"".join(raw), dtype="<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([file_no] * len(raw), pa.int32()),
                    ids,
                    pa.array(written + ends[:-1]),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens)),
                ],
                ["file_no", "doc_id", "first_token", "n_tokens", "ids"],
            )
            written += int(ends[-1])

    (
        docs.select("doc_id", "text")
        .repartitionByRange(files, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"file_no int, doc_id {id_type}, first_token long, n_tokens long, ids array<int>")
        .write.options(**FILE_FORMAT)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' columns and ``start``: the tokens of all documents before, over all files."""
    tokens = spark.read.parquet(path)
    sizes = stored(tokens.groupBy("file_no").agg(F.sum("n_tokens").alias("n")), "token-file-sizes")
    starts = sizes.selectExpr("file_no", "sum(n) over (order by file_no) - n as before")
    return tokens.join(small(stored(starts, "token-file-starts")), "file_no").withColumn(
        "start", F.col("before") + F.col("first_token")
    ).drop("before")
