"""Invoice ingest on hand-made files.

All invoices, tax ids, names and UUIDs here are made up for the test.
"""

import datetime as dt

from petroledger.operators import ingest
from tests.builders import tables

NS4 = "http://www.sat.gob.mx/cfdi/4"
NS3 = "http://www.sat.gob.mx/cfdi/3"
TFD = "http://www.sat.gob.mx/TimbreFiscalDigital"
FOLDER = "/inbox/ventas/"


def cfdi(uuid="U-1", version="4.0", ns=NS4, fecha="2025-01-06T06:00:00", concepts=None, issuer="Estación Uno",
         encoding="UTF-8", stamp=True, conceptos=True):
    concepts = concepts if concepts is not None else [("Gasolina Magna", "40.5", "22.00", "891.00")]
    lines = "".join(
        f'<cfdi:Concepto Descripcion="{d}" Cantidad="{q}" ValorUnitario="{u}" Importe="{a}"/>' for d, q, u, a in concepts
    )
    body = f"<cfdi:Conceptos>{lines}</cfdi:Conceptos>" if conceptos else ""
    comp = (f'<cfdi:Complemento><tfd:TimbreFiscalDigital xmlns:tfd="{TFD}" UUID="{uuid}"/></cfdi:Complemento>'
            if stamp else "")
    doc = (f'<?xml version="1.0" encoding="{encoding}"?>\n<cfdi:Comprobante xmlns:cfdi="{ns}" Version="{version}" '
           f'Fecha="{fecha}"><cfdi:Emisor Rfc="AAA010101AAA" Nombre="{issuer}"/>'
           f'<cfdi:Receptor Rfc="BBB020202BBB" Nombre="Flotilla"/>{body}{comp}</cfdi:Comprobante>')
    return doc.encode("latin-1" if encoding == "ISO-8859-1" else "utf-8")


def run(spark, files, known_uuids=()):
    rows = [(f"file:{FOLDER}{name}", dt.datetime(2025, 1, 7, tzinfo=dt.timezone.utc), len(c), bytearray(c)) for name, c in files]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, size_bytes bigint, content binary")
    folders = spark.createDataFrame([(FOLDER, "venta", 1)], "folder string, kind string, station_id bigint")
    _, _, _, products, _ = tables(spark)
    known = spark.createDataFrame([(u,) for u in known_uuids], "uuid string")
    batch = ingest.evaluate_batch(listing, folders, products, [known])
    return {r.path.rsplit("/", 1)[1]: r for r in batch.collect()}, batch


def test_one_sale_and_its_control_row(spark):
    got, batch = run(spark, [("a.xml", cfdi(concepts=[("Gasolina Magna", "40.5", "22.00", "891.00"), ("Aceite", "1", "120", "120")]))])
    assert (got["a.xml"].status, got["a.xml"].line_count) == ("procesado", 1)
    f = ingest.sales_facts(batch).collect()
    assert len(f) == 1
    assert (f[0].litres, str(f[0].total), f[0].shift, f[0].customer_tax_id) == (40.5, "891.0000", "Matutino", "BBB020202BBB")


def test_latin1_names_survive(spark):
    _, batch = run(spark, [("a.xml", cfdi(issuer="Peña", encoding="ISO-8859-1"))])
    assert batch.collect()[0].issuer_name == "Peña"


def test_each_failure_reason(spark):
    files = [
        ("trunc.xml", cfdi(uuid="T")[:120]),
        ("nostamp.xml", cfdi(stamp=False)),
        ("date.xml", cfdi(uuid="D", fecha="2025")),
        ("noconc.xml", cfdi(uuid="N", conceptos=False)),
        ("abc.xml", cfdi(uuid="X", concepts=[("Magna", "abc", "1", "1")])),
        ("ns.xml", cfdi(uuid="S", version="4.0", ns=NS3)),
        ("empty.xml", b""),
    ]
    got, _ = run(spark, files)
    assert {k: (v.status, v.reason) for k, v in got.items()} == {
        "trunc.xml": ("error", "malformed"),
        "nostamp.xml": ("error", "no_uuid"),
        "date.xml": ("error", "bad_date"),
        "noconc.xml": ("error", "no_conceptos"),
        "abc.xml": ("error", "bad_number"),
        "ns.xml": ("error", "no_uuid"),
        "empty.xml": ("error", "malformed"),
    }


def test_empty_or_non_fuel_lines_still_load(spark):
    got, _ = run(spark, [("e.xml", cfdi(uuid="E", concepts=[])), ("o.xml", cfdi(uuid="O", concepts=[("Aceite", "1", "1", "1")])),
                         ("z.xml", cfdi(uuid="Z", concepts=[("Magna", "0", "1", "1"), ("Magna", "-2", "1", "1")]))])
    assert {k: (v.status, v.line_count) for k, v in got.items()} == {
        "e.xml": ("procesado", 0), "o.xml": ("procesado", 0), "z.xml": ("procesado", 0)}


def test_duplicate_precedence(spark):
    files = [
        ("a.xml", cfdi(uuid="SAME")),
        ("b.xml", cfdi(uuid="SAME")),
        ("c.xml", cfdi(uuid="LATE", fecha="bad")),
        ("d.xml", cfdi(uuid="LATE")),
        ("e.xml", cfdi(uuid="OLD")),
    ]
    got, _ = run(spark, files, known_uuids=["OLD"])
    assert {k: v.status for k, v in got.items()} == {
        "a.xml": "procesado", "b.xml": "duplicado", "c.xml": "error", "d.xml": "procesado", "e.xml": "duplicado"}
    assert got["b.xml"].first_in_batch.endswith("a.xml")
    assert got["e.xml"].known_before and got["e.xml"].duplicate


def test_uuid_case_matters(spark):
    got, _ = run(spark, [("a.xml", cfdi(uuid="abc-1"))], known_uuids=["ABC-1"])
    assert got["a.xml"].status == "procesado"


def test_arrival_order_decides_the_holder_in_streams(spark):
    from petroledger.streaming.invoice_stream import ARRIVAL_ORDER

    early, late = dt.datetime(2025, 1, 7, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
    rows = [(f"file:{FOLDER}a.xml", late, 1, bytearray(cfdi(uuid="SAME"))),
            (f"file:{FOLDER}b.xml", early, 1, bytearray(cfdi(uuid="SAME")))]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp, size_bytes bigint, content binary")
    folders = spark.createDataFrame([(FOLDER, "venta", 1)], "folder string, kind string, station_id bigint")
    _, _, _, products, _ = tables(spark)
    none = spark.createDataFrame([], "uuid string")
    by_path = {r.path[-5:]: r.status for r in ingest.evaluate_batch(listing, folders, products, [none]).collect()}
    by_arrival = {r.path[-5:]: r.status for r in ingest.evaluate_batch(listing, folders, products, [none], ARRIVAL_ORDER).collect()}
    assert by_path == {"a.xml": "procesado", "b.xml": "duplicado"}
    assert by_arrival == {"a.xml": "duplicado", "b.xml": "procesado"}


def test_content_after_the_root_is_malformed(spark):
    whole = cfdi(uuid="W")
    files = [
        ("text.xml", whole + b"junk"),
        ("element.xml", whole + b"<extra/>"),
        ("second.xml", whole + whole.split(b"\n", 1)[1]),
        ("comment.xml", whole + b"\n<!-- exported <twice> -->\n"),
    ]
    got, _ = run(spark, files)
    assert {k: v.reason for k, v in got.items()} == {
        "text.xml": "malformed", "element.xml": "malformed", "second.xml": "malformed", "comment.xml": None}


def test_stamp_in_the_first_of_several_complements(spark):
    end = b"</cfdi:Comprobante>"
    files = [
        ("after.xml", cfdi(uuid="A", version="3.3", ns=NS3).replace(end, b'<cfdi:Complemento><x:Pagos xmlns:x="urn:x"/></cfdi:Complemento>' + end)),
        ("before.xml", cfdi(uuid="B", version="3.3", ns=NS3).replace(b"<cfdi:Complemento>", b"<cfdi:Complemento/><cfdi:Complemento>")),
    ]
    got, _ = run(spark, files)
    assert {k: (v.status, v.uuid, v.line_count) for k, v in got.items()} == {
        "after.xml": ("procesado", "A", 1), "before.xml": ("procesado", "B", 1)}


def test_elements_of_another_namespace_are_absent(spark):
    other = cfdi(uuid="F").replace(b"cfdi:Conceptos>", b"o:Conceptos>").replace(b" Version=", b' xmlns:o="urn:other" Version=')
    beside = cfdi(uuid="G").replace(b"<cfdi:Conceptos>", b'<o:Conceptos xmlns:o="urn:other"><o:Concepto/></o:Conceptos><cfdi:Conceptos>')
    default = cfdi(uuid="H").replace(b"xmlns:cfdi=", b"xmlns=").replace(b"cfdi:", b"")
    got, _ = run(spark, [("other.xml", other), ("beside.xml", beside), ("default.xml", default)])
    assert {k: (v.reason, v.line_count) for k, v in got.items()} == {
        "other.xml": ("no_conceptos", 0), "beside.xml": (None, 1), "default.xml": (None, 1)}


def test_namespace_is_read_from_the_root_tag(spark):
    comment = cfdi(uuid="C").replace(b"<cfdi:Comprobante", b'<!-- <cfdi:Comprobante xmlns:cfdi="urn:draft"> -->\n<cfdi:Comprobante', 1)
    got, _ = run(spark, [("comment.xml", comment)])
    assert (got["comment.xml"].status, got["comment.xml"].uuid) == ("procesado", "C")


def test_numbers_and_dates_with_a_line_break_are_rejected(spark):
    files = [
        ("number.xml", cfdi(uuid="N", concepts=[("Magna", "1&#10;", "1", "1")])),
        ("date.xml", cfdi(uuid="D", fecha="2025-01-06T06:00:00&#10;")),
    ]
    got, _ = run(spark, files)
    assert {k: v.reason for k, v in got.items()} == {"number.xml": "bad_number", "date.xml": "bad_date"}
