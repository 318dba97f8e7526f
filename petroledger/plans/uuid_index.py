"""Index of the UUIDs loaded so far, kept beside the tables of the nightly job.

The stored fact and control tables are read for it once.  Each later batch adds
its own UUIDs, so that checking new invoices reads one narrow table instead of
every fact line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.plans import sinks

FOLDER = "uuids"
# Batch name of the UUIDs that were stored before the index was built.
STORED = "__stored__"


def _rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("uuid string, batch_id string").parquet(path)


def loaded_uuids(
    spark: SparkSession,
    out_dir: str,
    stored: list[DataFrame],
    batches: list[DataFrame],
    committed: DataFrame | None,
    batch_id: str | None = None,
) -> DataFrame:
    """UUIDs that count as loaded; builds the index where there is none yet.

    ``stored`` are the tables of earlier loads and ``batches`` what this job had
    written before it kept an index (with ``batch_id``).  Only batches in
    ``committed`` count, and never ``batch_id`` itself, which is being run (again).
    Build the index anew, in another ``out_dir``, when something else adds to the
    stored tables.
    """
    path = f"{out_dir.rstrip('/')}/{FOLDER}"
    if not sinks._exists(spark, f"{path}/_SUCCESS"):
        every = [df.select("uuid", F.lit(STORED).alias("batch_id")) for df in stored]
        every += [df.select("uuid", "batch_id") for df in batches]
        rows = reduce(DataFrame.unionByName, every).distinct()
        rows.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    rows = _rows(spark, path)
    known = rows.filter(F.col("batch_id") == STORED)
    if committed is not None:
        known = known.unionByName(rows.filter(F.col("batch_id") != (batch_id or "")).join(committed, "batch_id", "left_semi"))
    return known.select("uuid")


def add_batch(uuids: DataFrame, out_dir: str, batch_id: str) -> None:
    """Add one batch's UUIDs; running the batch again replaces them."""
    sinks.append_batch(uuids.select("uuid"), f"{out_dir.rstrip('/')}/{FOLDER}", batch_id)
