"""Live stock over micro-batches of hand-made invoices (all made up for the test)."""

import datetime as dt
import tempfile
from decimal import Decimal

from petroledger.streaming import stock_watch
from tests.builders import d, tables
from tests.test_invoice_cases import cfdi

SALES, PURCHASES = "/inbox/ventas/", "/inbox/compras/"


def arrival(hour):
    return dt.datetime(2025, 1, 7, hour, tzinfo=dt.timezone.utc)


def invoice(uuid, hour, litres, folder=SALES, name=None, **options):
    content = cfdi(uuid=uuid, concepts=[("Gasolina Magna", str(litres), "1", "1")], **options)
    return f"file:{folder}{name or uuid}.xml", arrival(hour), len(content), bytearray(content)


def watch(spark, out, batches, first=0):
    _, _, _, products, _ = tables(spark)
    folders = spark.createDataFrame([(SALES, "venta", 1), (PURCHASES, "compra", 1)], "folder string, kind string, station_id bigint")
    known = [spark.createDataFrame([("OLD",)], "uuid string")]
    current = spark.createDataFrame(
        [(1, 1, d(300), d(1000)), (1, 2, d(5), d(0))], "station_id long, product_id long, closing decimal(28,4), capacity decimal(18,4)"
    )
    opening = stock_watch.opening_state(current)
    for number, files in enumerate(batches, first):
        listing = spark.createDataFrame(files, "path string, modification_time timestamp, size_bytes bigint, content binary")
        stock_watch.watch_micro_batch(spark, listing, number, folders, products, known, opening, out)
    return {r.product_id: tuple(r)[2:] for r in stock_watch.current_state(spark, out, opening).collect()}


def test_stock_follows_the_arrivals(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batches = [
        [invoice("a", 1, 140), invoice("OLD", 1, 99), invoice("bad", 1, 50, conceptos=False)],
        [invoice("a", 2, 140, name="copy"), invoice("b", 3, 70), invoice("c", 4, 10, PURCHASES, fecha="2024-06-01T00:00:00")],
        [invoice("e", 5, 101)],
    ]
    assert watch(spark, out, []) == {1: (Decimal(300), 0, None, None), 2: (Decimal(5), 0, None, None)}
    watch(spark, out, batches[:2])
    # Stopped before the stream noted it, the second micro-batch runs again.
    state = watch(spark, out, batches[1:], first=1)
    # 300 - 140 - 70 + 10 - 101
    assert state[1][:2] == (Decimal(-1), 4) and state[1][3] == "Error"
    assert state[2] == (Decimal(5), 0, None, None)
    alerts = [(r.stock, r.severity) for r in spark.read.parquet(f"{out}/{stock_watch.ALERTS}").orderBy("batch_id").collect()]
    assert alerts == [(Decimal(160), "Información"), (Decimal(100), "Advertencia"), (Decimal(-1), "Error")]
    assert {r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"no_conceptos"}
    # All at once gives the same state.
    assert watch(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), [sum(batches, [])]) == state
