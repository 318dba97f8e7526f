"""Shared column expressions and storage helpers of the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.session import ensure_checkpoint_dir

# Rows up to which a table may be broadcast; beyond it the planner shuffles.
BROADCAST_ROWS = 500_000
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread the files, also after an executor is
    lost.  Each call writes a folder of its own.  Spark removes the shuffle files
    of the write when it ends, instead of some time later.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def crc_remainder(key: Column, parts: int) -> Column:
    """Remainder of the CRC-32 of the key written as text; null keys count as empty."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts
