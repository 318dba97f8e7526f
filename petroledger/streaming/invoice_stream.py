"""Incremental invoice ingest with Structured Streaming.

Each micro-batch of arriving files is checked exactly like a batch load, with
two differences: the holder of a UUID is the earlier file by arrival
(``modification_time``, then path), and the UUIDs loaded by earlier
micro-batches count as known.  Outputs are written per micro-batch into their
own ``batch_id`` partition, so a micro-batch that is replayed after a restart
replaces its own rows instead of adding to them; the stream checkpoint records
which files were consumed.  UUIDs are remembered forever through the control
table, so no watermark is used: a late invoice is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petroledger.operators import ingest
from petroledger.plans import sinks
from petroledger.session import ensure_checkpoint_dir

ARRIVAL_ORDER = ["modification_time", "path"]
FILE_SCHEMA = "path string, modification_time timestamp, size_bytes bigint, content binary"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
RESULT_COLUMNS = ["path", "kind", "station_id", "uuid", "status", "line_count"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _earlier_rows(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id").cast("bigint") != F.lit(batch_id))


def process_micro_batch(
    spark: SparkSession,
    files: DataFrame,
    batch_id: int,
    folders: DataFrame,
    products: DataFrame,
    stored: list[DataFrame],
    out_dir: str,
) -> DataFrame:
    """Check one micro-batch and write its facts, control rows, quarantine and results.

    Returns the checked files, stored in the checkpoint folder."""
    base = out_dir.rstrip("/")
    known_sources = list(stored)
    own_control = _earlier_rows(spark, f"{base}/control", batch_id)
    if own_control is not None:
        known_sources.append(own_control.select("uuid"))
    ensure_checkpoint_dir(spark)
    batch = ingest.evaluate_batch(files, folders, products, known_sources, ARRIVAL_ORDER).checkpoint(eager=True)
    tag = str(batch_id)
    stamp = F.current_timestamp()
    sinks.append_batch(ingest.sales_facts(batch).withColumn("loaded_at", stamp), f"{base}/sales", tag, "date")
    sinks.append_batch(ingest.purchase_facts(batch).withColumn("loaded_at", stamp), f"{base}/purchases", tag, "date")
    sinks.append_batch(ingest.quarantine(batch), f"{base}/quarantine", tag)
    sinks.append_batch(ingest.ingest_result(batch), f"{base}/results", tag)
    # Control rows last: they are what later micro-batches treat as loaded.
    sinks.append_batch(ingest.control_rows(batch), f"{base}/control", tag)
    return batch


def start_invoice_stream(
    spark: SparkSession,
    arriving: DataFrame,
    folders: DataFrame,
    products: DataFrame,
    stored: list[DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest over a streaming DataFrame of files (path,
    modification_time, size_bytes, content), e.g. ``read_inbox_stream``.
    ``stored`` holds the UUIDs of earlier loads, e.g. ``uuid_index.loaded_uuids``."""

    def process(files: DataFrame, batch_id: int) -> None:
        process_micro_batch(spark, files, batch_id, folders, products, stored, out_dir)

    return start_batches(arriving, process, checkpoint_dir, available_now, processing_time)


def start_batches(
    arriving: DataFrame, process, checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Run ``process(files, batch_id)`` on every micro-batch, resuming from the checkpoint."""
    writer = arriving.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_inbox_stream(spark: SparkSession, inbox_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the XML files of inbox folders (e.g. ``/data/cfdi/*/ventas/``) as they arrive."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.xml")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(inbox_glob).select(
        "path", F.col("modificationTime").alias("modification_time"), F.col("length").alias("size_bytes"), "content"
    )


def read_listing_stream(spark: SparkSession, listing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream file listings landed as Parquet (one row per invoice file)."""
    reader = spark.readStream.schema(FILE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(listing_dir)


def stream_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file read by the stream so far, with its status."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/results").select(*RESULT_COLUMNS)
