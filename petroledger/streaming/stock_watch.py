"""Live stock per series while invoices arrive, with an alert when it runs low.

Each micro-batch is loaded like any other invoice ingest.  The litres of its
accepted lines then move the stock on from the state that the previous
micro-batch left.  A micro-batch writes its state under its own number and
always starts from an earlier one, so one that is run again after a stop gives
the same state and counts nothing twice.  The state has one row per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petroledger.functions.rules import SUM_DEC
from petroledger.operators import ingest
from petroledger.operators.inventory import alert_level
from petroledger.operators.rollups import SERIES
from petroledger.plans import sinks
from petroledger.streaming.invoice_stream import process_micro_batch, start_batches

STATE = "stock"
ALERTS = "stock_alerts"
STATE_COLUMNS = [*SERIES, "stock", "new_lines", "last_arrival", "severity"]


def opening_state(current: DataFrame) -> DataFrame:
    """State before any arrival, from the balance (``closing``) of each series and its ``capacity``."""
    return current.select(
        *SERIES,
        F.col("closing").cast(SUM_DEC).alias("stock"),
        "capacity",
        F.lit(0).cast("bigint").alias("new_lines"),
        F.lit(None).cast("timestamp").alias("last_arrival"),
    )


def _latest_state(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """State of the latest micro-batch, or of the latest one before ``before``."""
    path = f"{out_dir.rstrip('/')}/{STATE}"
    numbers = [int(p.rpartition("=")[2]) for p in sinks._paths(spark, f"{path}/batch_id=*")]
    earlier = [n for n in numbers if before is None or n < before]
    return spark.read.parquet(f"{path}/batch_id={max(earlier)}") if earlier else None


def loaded_movements(batch: DataFrame) -> DataFrame:
    """Net litres, lines and latest arrival per series of the accepted lines of checked files."""
    lines = batch.filter(F.col("status") == ingest.STATUS_PROCESSED).select(
        "kind", "station_id", "modification_time", F.explode("accepted").alias("line")
    )
    litres = F.col("line.quantity")
    signed = F.when(F.col("kind") == ingest.KIND_PURCHASE, litres).otherwise(-litres)
    return lines.groupBy("station_id", F.col("line.product_id").alias("product_id")).agg(
        F.sum(signed).alias("net"), F.count(F.lit(1)).alias("lines"), F.max("modification_time").alias("arrival")
    )


def watch_micro_batch(
    spark: SparkSession,
    files: DataFrame,
    batch_id: int,
    folders: DataFrame,
    products: DataFrame,
    known: list[DataFrame],
    opening: DataFrame,
    out_dir: str,
) -> None:
    """Load one micro-batch, write the state after it and an alert for each
    series whose severity got worse.  Lines of other series leave the state alone."""
    base = out_dir.rstrip("/")
    batch = process_micro_batch(spark, files, batch_id, folders, products, known, base)
    before = _latest_state(spark, base, batch_id)
    moved = (opening if before is None else before).join(loaded_movements(batch), list(SERIES), "left")
    stock = (F.col("stock") + F.coalesce("net", F.lit(0))).cast(SUM_DEC)
    after = moved.select(
        *SERIES,
        stock.alias("stock"),
        "capacity",
        (F.col("new_lines") + F.coalesce("lines", F.lit(0))).alias("new_lines"),
        F.greatest("last_arrival", "arrival").alias("last_arrival"),
        F.col("stock").alias("_stock_before"),
    ).checkpoint(eager=True)
    severity, action, hours = alert_level(F.col("stock"), F.col("capacity"))
    hours_before = alert_level(F.col("_stock_before"), F.col("capacity"))[2]
    worse = hours.isNotNull() & (hours_before.isNull() | (hours < hours_before))
    alerts = after.filter(worse).select(
        *SERIES, "stock", "last_arrival", severity.alias("severity"), action.alias("action"), hours.alias("response_hours")
    )
    sinks.append_batch(alerts, f"{base}/{ALERTS}", str(batch_id))
    sinks.append_batch(after.drop("_stock_before"), f"{base}/{STATE}", str(batch_id))


def start_stock_watch(
    spark: SparkSession,
    arriving: DataFrame,
    folders: DataFrame,
    products: DataFrame,
    known: list[DataFrame],
    opening: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Watch the stock over a streaming DataFrame of invoice files.

    ``known`` holds UUIDs of earlier loads and ``opening`` the state to start
    from (``opening_state``); it is read only until a first state is stored.
    """

    def process(files: DataFrame, batch_id: int) -> None:
        watch_micro_batch(spark, files, batch_id, folders, products, known, opening, out_dir)

    return start_batches(arriving, process, checkpoint_dir, available_now, processing_time)


def current_state(spark: SparkSession, out_dir: str, opening: DataFrame) -> DataFrame:
    """Stock, lines loaded, latest arrival and alert severity of each watched series."""
    state = _latest_state(spark, out_dir)
    state = opening if state is None else state
    return state.withColumn("severity", alert_level(F.col("stock"), F.col("capacity"))[0]).select(*STATE_COLUMNS)
