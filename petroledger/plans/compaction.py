"""Fact tables rewritten with every invoice line once, and the control table repaired.

A store keeps each rewrite in a folder of its own.  A rewrite counts from the
moment its marker file exists, which is created last: a job that stops midway
leaves the earlier rewrite, and the tables it read, as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.functions.rules import SUM_DEC
from petroledger.operators.facts import latest_lines
from petroledger.operators.ingest import KIND_PURCHASE, KIND_SALE, STATUS_PROCESSED
from petroledger.operators.quality import repaired_control
from petroledger.plans import sinks

# Fact label, folder and business timestamp of each fact table.
FACT_TABLES = {KIND_SALE: ("sales", "issued_at"), KIND_PURCHASE: ("purchases", "received_at")}
_MARKERS = "_rewrites"


def _current(spark: SparkSession, store: str) -> str | None:
    markers = sinks._paths(spark, f"{store.rstrip('/')}/{_MARKERS}/*")
    return markers[-1].rpartition("/")[2] if markers else None


def _next_name(spark: SparkSession, store: str) -> str:
    """Folder name of a new rewrite; names sort in the order of the rewrites."""
    earlier = _current(spark, store)
    return f"{int(earlier.partition('-')[0]) + 1 if earlier else 1:08d}-{uuid.uuid4().hex}"


def read_facts(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """Sales and purchases of the latest complete rewrite, with the columns of the stored tables."""
    name = _current(spark, store)
    if name is None:
        raise FileNotFoundError(f"no complete rewrite in {store}")
    base = f"{store.rstrip('/')}/{name}"
    return tuple(spark.read.parquet(f"{base}/{folder}").drop(sinks.MONTH_COL) for folder, _ in FACT_TABLES.values())


def compact_facts(spark: SparkSession, sales: DataFrame, purchases: DataFrame, store: str) -> DataFrame:
    """Write both fact tables into ``store`` with each ``(uuid, line_no)`` once,
    as its latest-loaded row, and report per fact table and month.

    ``rows_read`` counts the stored rows of a month; the other figures are read
    back from what was written.  Months are spread over as many files as their
    size asks for.  Earlier rewrites stay in the store.
    """
    base, name = store.rstrip("/"), _next_name(spark, store)
    reports = []
    for (fact, (folder, timestamp)), rows in zip(FACT_TABLES.items(), (sales, purchases)):
        path = f"{base}/{name}/{folder}"
        once = sinks.with_month(latest_lines(rows), timestamp).hint("rebalance", sinks.MONTH_COL)
        once.write.partitionBy(sinks.MONTH_COL).parquet(path)
        month = F.trunc(timestamp, "month").alias("month")
        read = rows.groupBy(month).agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.schema(rows.schema).parquet(path)
        kept = written.groupBy(month).agg(
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_distinct("uuid").alias("invoices"),
            F.sum("litres").alias("litres"),
            F.sum("total").alias("amount"),
        )
        reports.append(read.join(kept, "month", "left").withColumn("fact", F.lit(fact)))
    sinks._touch(spark, f"{base}/{_MARKERS}/{name}")
    return reports[0].unionByName(reports[1]).select(
        "fact",
        "month",
        "rows_read",
        F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"),
        (F.col("rows_read") - F.coalesce("rows_kept", F.lit(0))).alias("rows_dropped"),
        F.coalesce("invoices", F.lit(0)).alias("invoices"),
        *[F.coalesce(c, F.lit(0)).cast(SUM_DEC).alias(c) for c in ("litres", "amount")],
    )


def repair_control(spark: SparkSession, control: DataFrame, sales: DataFrame, purchases: DataFrame, store: str) -> DataFrame:
    """Write a control table with one right row per invoice into ``store`` and
    return its rows with what was done to each.  ``read_control`` reads it."""
    base, name = store.rstrip("/"), _next_name(spark, store)
    repaired_control(control, sales, purchases).write.parquet(f"{base}/{name}/control")
    sinks._touch(spark, f"{base}/{_MARKERS}/{name}")
    return spark.read.parquet(f"{base}/{name}/control")


def read_control(spark: SparkSession, store: str) -> DataFrame:
    """Control rows of the latest complete repair, in the columns that the checks on stored tables use."""
    name = _current(spark, store)
    if name is None:
        raise FileNotFoundError(f"no complete rewrite in {store}")
    rows = spark.read.parquet(f"{store.rstrip('/')}/{name}/control")
    return rows.select(
        "uuid", "kind", "station_id", F.lit(STATUS_PROCESSED).alias("status"), "line_count", F.col("first_loaded").alias("loaded_at")
    )
