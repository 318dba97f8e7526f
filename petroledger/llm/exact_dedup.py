"""Exact de-duplication by progressive refinement.

Rows are narrowed down by the length of the normalised text, then by a hash of
its first characters, and only rows that still share both with another row get
a full digest to be grouped by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroledger.llm.common import small, stored

PREFIX_CHARS = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest_all: bool = False,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after white space is removed.  The row with
    the most characters stays, then the one with the smallest id.  Null texts
    count as empty and are equal to each other.  Of fully repeated rows (same
    id, same text) each is reported as kept; a null id sorts after all others.
    ``text_sha256`` is null for rows that no other row resembles, unless
    ``digest_all`` asks for every digest.  An empty table gives no rows.
    """
    text = normalised(F.col(text_col))
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        text.alias("norm"),
    ).withColumn("norm_len", F.length("norm"))

    lengths = keyed.groupBy("norm_len").count().where("count > 1").select("norm_len")
    lengths = small(stored(lengths, "dedup-lengths"))
    head = F.xxhash64(F.substring("norm", 1, prefix_chars)).alias("head")
    heads = keyed.join(lengths, "norm_len", "left_semi").groupBy("norm_len", head).count().where("count > 1")
    heads = small(stored(heads.select("norm_len", "head", F.lit(True).alias("shared")), "dedup-heads"))

    wanted = F.lit(True) if digest_all else F.col("shared")
    rows = (
        keyed.withColumn("head", head)
        .join(heads, ["norm_len", "head"], "left")
        .select("id", "n_chars", "shared", F.when(wanted, F.sha2("norm", 256)).alias("text_sha256"))
    )
    rows = stored(rows, "dedup-digests")
    groups = (
        rows.where("shared")
        .groupBy("text_sha256")
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"))).alias("best"),
        )
        .where("group_size > 1")
        .select("text_sha256", "group_size", F.col("best.id").alias("keep_id"), F.lit(True).alias("grouped"))
    )
    grouped = F.col("grouped").isNotNull()
    return rows.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(grouped, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(grouped, F.col("id").eqNullSafe(F.col("keep_id"))).otherwise(F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged.

    Ids are expected to be unique; all rows of a dropped id go.
    """
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(id_col)
    return docs.join(small(stored(dropped, "dedup-dropped")), id_col, "left_anti").select(*docs.columns)
