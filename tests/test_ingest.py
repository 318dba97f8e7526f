"""Invoice ingest against an independent statement of its rules."""


import pyarrow.parquet as pq
import pytest

from petroledger import jobs
from tests.conftest import data_dir
from tests.ingest_expected import evaluate, shift


def _load(d):
    files = pq.read_table(f"{d}/invoice_files.parquet").to_pylist()
    folders = {r["folder"]: (r["kind"], r["station_id"]) for r in pq.read_table(f"{d}/inbox_folders.parquet").to_pylist()}
    products = {r["product_name"]: r["product_id"] for r in pq.read_table(f"{d}/fuel_products.parquet").to_pylist()}
    known = set()
    for t in ("xml_control", "fuel_sales", "fuel_purchases"):
        known |= {r["uuid"] for r in pq.read_table(f"{d}/{t}.parquet", columns=["uuid"]).to_pylist()}
    return files, folders, products, known


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = data_dir(request.param)
    files, folders, products, known = _load(d)
    return d, evaluate(files, folders, products, known), products


def test_status_and_reason(spark, case):
    d, batch, _ = case
    got = {r.path: (r.status, r.reason) for r in jobs.invoice_status(spark, d).collect()}
    exp = {b["path"]: (b["status"], b["reason"]) for b in batch}
    assert got == exp


def test_folder_ingest_rows(spark, case):
    d, batch, _ = case
    got = sorted(tuple(r) for r in jobs.invoice_folder_ingest(spark, d).collect())
    exp = sorted((b["path"], b["kind"], b["station_id"], b["h"]["uuid"] if b["h"] else None, b["status"], b["line_count"]) for b in batch)
    assert got == exp


def test_headers(spark, case):
    d, batch, _ = case
    got = {r.path: r for r in jobs.invoice_headers(spark, d).collect()}
    assert set(got) == {b["path"] for b in batch}
    for b in batch:
        g, h = got[b["path"]], b["h"]
        assert g.well_formed == (h is not None), b["path"]
        if h is None:
            assert g.uuid is None and g.version is None
            continue
        ns_ok = g.has_conceptos or g.uuid is not None or g.issuer_tax_id is not None or not h["has_conceptos"]
        assert ns_ok
        assert (g.version, g.uuid, g.issued_at, g.issuer_tax_id, g.issuer_name, g.receiver_tax_id, g.receiver_name, g.has_conceptos) == (
            h["version"], h["uuid"], h["issued_at"], h["issuer_tax_id"], h["issuer_name"], h["receiver_tax_id"], h["receiver_name"], h["has_conceptos"]
        ), b["path"]


def test_lines(spark, case):
    d, batch, _ = case
    got = sorted(tuple(r) for r in jobs.invoice_lines(spark, d).collect())
    exp = sorted(
        (b["path"], ln["position"], ln["description"], ln["quantity"], ln["unit_price"], ln["amount"], ln["number_ok"])
        for b in batch if b["h"] and b["h"]["has_conceptos"] for ln in b["h"]["lines"]
    )
    assert got == exp


def test_sales_facts(spark, case):
    d, batch, products = case
    got = sorted(tuple(r) for r in jobs.sales_facts(spark, d).collect())
    exp = []
    for b in batch:
        if b["status"] != "procesado" or b["kind"] != "venta":
            continue
        h = b["h"]
        for i, ln in enumerate(b["accepted"]):
            ts = h["issued_at"]
            exp.append((h["uuid"], i + 1, b["station_id"], products[ln["product"]], ts, ts.date(), ts.strftime("%H:%M:%S"),
                        shift(ts), ln["quantity"], ln["unit_price"], ln["amount"], ln["amount"], h["receiver_tax_id"], h["receiver_name"]))
    assert got == sorted(exp)


def test_purchase_facts_and_control(spark, case):
    d, batch, products = case
    got = sorted(tuple(r) for r in jobs.purchase_facts(spark, d).collect())
    exp = []
    for b in batch:
        if b["status"] == "procesado" and b["kind"] == "compra":
            h = b["h"]
            for i, ln in enumerate(b["accepted"]):
                exp.append((h["uuid"], i + 1, b["station_id"], products[ln["product"]], h["issued_at"], h["issued_at"].date(),
                            ln["quantity"], ln["unit_price"], ln["amount"], ln["amount"], h["issuer_tax_id"], h["issuer_name"]))
    assert got == sorted(exp)
    ctl = sorted(tuple(r) for r in jobs.invoice_control_rows(spark, d).collect())
    exp_ctl = sorted((b["h"]["uuid"], b["kind"], b["station_id"], b["path"].rsplit("/", 1)[1], "procesado", b["line_count"])
                     for b in batch if b["status"] == "procesado")
    assert ctl == exp_ctl


def test_stats_and_quarantine(spark, case):
    d, batch, _ = case
    stats = {r.folder: (r.processed, r.duplicates, r.errors, r.lines) for r in jobs.ingest_stats(spark, d).collect()}
    exp = {}
    for b in batch:
        p, du, e, n = exp.get(b["folder"], (0, 0, 0, 0))
        exp[b["folder"]] = (p + (b["status"] == "procesado"), du + (b["status"] == "duplicado"), e + (b["status"] == "error"), n + b["line_count"])
    assert stats == exp
    q = {r.path: (r.reason, bytes(r.content)) for r in jobs.invoice_quarantine(spark, d).collect()}
    assert q == {b["path"]: (b["reason"], bytes(b["content"])) for b in batch if b["status"] == "error"}
    rate = {r.folder: (r.files, r.errors) for r in jobs.ingest_error_rate(spark, d).collect()}
    assert rate[None] == (len(batch), sum(b["status"] == "error" for b in batch))


def test_line_validation(spark, case):
    d, batch, _ = case
    got = sorted(tuple(r) for r in jobs.line_validation(spark, d).collect())
    exp = sorted((b["path"], ln["position"], ln["product"], ln["reason"]) for b in batch if b["status"] == "procesado" for ln in b["h"]["lines"])
    assert got == exp


def test_classify_product_examples(spark):
    from pyspark.sql import functions as F

    from petroledger.functions.rules import classify_product

    rows = [(" magna ",), ("PREMIUM UBA",), ("gasoil",), ("PREMIUM 87",), ("DIESEL LOTE 1870",), ("DIESEL 92",),
            ("DIÉSEL",), ("Aceite",), ("",), (None,), (" premium ",)]
    df = spark.createDataFrame(rows, "d string").select(classify_product(F.col("d")).alias("p"))
    assert [r.p for r in df.collect()] == ["Regular", "Premium", "Diesel", "Regular", "Regular", "Premium",
                                          None, None, None, None, "Premium"]


def test_product_code_rule_is_opt_in(spark):
    from pyspark.sql import functions as F

    from petroledger.functions.rules import classify_product

    df = spark.createDataFrame([("Aceite", "15101515"), ("MAGNA", "15101516"), ("MAGNA", None)], "d string, c string")
    plain = [r.p for r in df.select(classify_product(F.col("d")).alias("p")).collect()]
    coded = [r.p for r in df.select(classify_product(F.col("d"), F.col("c")).alias("p")).collect()]
    assert plain == [None, "Regular", "Regular"]
    assert coded == ["Premium", "Diesel", "Regular"]
