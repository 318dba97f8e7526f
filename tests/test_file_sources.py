"""Reading real inbox folders with Spark's binary file source, in batch and as a stream."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from petroledger.operators import ingest
from petroledger.sources import invoices
from petroledger.streaming import invoice_stream
from tests.conftest import data_dir


def _write_inbox(root, rows):
    """Write listing rows as files below ``root`` (paths keep their folders)."""
    written = []
    for r in rows:
        rel = r["path"].split("file:", 1)[1].lstrip("/")
        target = os.path.join(root, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r["content"]))
        written.append(target)
    return written


def _inbox(tmp):
    d = data_dir("odd")
    rows = pq.read_table(f"{d}/invoice_files.parquet").to_pylist()
    folders = pq.read_table(f"{d}/inbox_folders.parquet").to_pylist()
    _write_inbox(tmp, rows)
    return rows, folders


def _folders_df(spark, tmp, folders):
    local = [(f"{tmp}/{f['folder'].lstrip('/')}", f["kind"], f["station_id"]) for f in folders]
    return spark.createDataFrame(local, "folder string, kind string, station_id bigint"), local


def test_folder_read_is_flat_and_xml_only(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows, folders = _inbox(tmp)
    _, local = _folders_df(spark, tmp, folders)
    paths = [f[0] for f in local if os.path.isdir(f[0])]
    got = {r.path for r in invoices.read_invoice_folders(spark, paths).collect()}
    assert got, "no files read"
    assert all(p.endswith(".xml") for p in got)
    assert not any("/procesados/" in p for p in got)
    expected = {
        "file:" + os.path.join(tmp, r["path"].split("file:", 1)[1].lstrip("/"))
        for r in rows
        if r["path"].endswith(".xml") and r["size_bytes"] > 0 and "/procesados/" not in r["path"]
        and any(r["path"].split("file:", 1)[1].rsplit("/", 1)[0] + "/" == f["folder"] for f in folders)
    }
    assert got == expected


def test_stream_over_folders_restarts_without_reloading(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, out, ckpt = f"{tmp}/inbox", f"{tmp}/out", f"{tmp}/ckpt"
    d = data_dir("odd")
    rows = [r for r in pq.read_table(f"{d}/invoice_files.parquet").to_pylist() if r["size_bytes"] > 0]
    rows.sort(key=lambda r: (r["modification_time"], r["path"]))
    folders = pq.read_table(f"{d}/inbox_folders.parquet").to_pylist()
    folder_df, _ = _folders_df(spark, inbox, folders)
    products = spark.read.parquet(f"{d}/fuel_products.parquet")
    stored = [spark.read.parquet(f"{d}/{t}.parquet").select("uuid") for t in ("xml_control", "fuel_sales", "fuel_purchases")]
    half = len(rows) // 2
    for wave in (rows[:half], rows[half:]):
        _write_inbox(inbox, wave)
        stream = invoice_stream.read_inbox_stream(spark, f"{inbox}/data/cfdi/*/*/")
        invoice_stream.start_invoice_stream(spark, stream, folder_df, products, stored, out, ckpt).awaitTermination()
    got = invoice_stream.stream_results(spark, out)
    assert got.count() == got.select("path").distinct().count()
    listing = invoices.read_invoice_folders(spark, [f"{inbox}/data/cfdi/*/*/"])
    batch = ingest.ingest_result(ingest.evaluate_batch(listing, folder_df, products, stored, invoice_stream.ARRIVAL_ORDER))
    assert got.count() == batch.count()
    assert {r.status for r in got.collect()} <= {"procesado", "duplicado", "error"}
    assert got.filter(F.col("status") == "procesado").count() > 0


def test_landing_is_incremental(spark):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows, folders = _inbox(tmp)
    _, local = _folders_df(spark, tmp, folders)
    paths = [f[0] for f in local if os.path.isdir(f[0])]
    listing = f"{tmp}/listing"
    first = invoices.land_invoice_files(spark, paths, listing)
    assert first == invoices.read_invoice_folders(spark, paths).count()
    assert invoices.land_invoice_files(spark, paths, listing) == 0
    landed = spark.read.parquet(listing)
    assert landed.count() == first
    assert set(landed.columns) >= {"path", "modification_time", "size_bytes", "content"}
