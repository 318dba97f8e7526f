"""Independent, single-process statement of the invoice-ingest rules.

Used only by the tests: it walks the same file listing with Python's standard
XML parser and states, per file, the status, reason, header fields, lines and
facts the Spark jobs must produce.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

NS4 = "http://www.sat.gob.mx/cfdi/4"
NS3 = "http://www.sat.gob.mx/cfdi/3"
TFD = "http://www.sat.gob.mx/TimbreFiscalDigital"
KEYWORDS = [("MAGNA", "Regular"), ("REGULAR", "Regular"), ("87", "Regular"), ("PREMIUM", "Premium"),
            ("92", "Premium"), ("93", "Premium"), ("DIESEL", "Diesel"), ("GASOIL", "Diesel")]
PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")


def classify(desc):
    if desc is None:
        return None
    d = desc.strip().upper()
    for k, p in KEYWORDS:
        if k in d:
            return p
    return None


def number(v):
    if v is None:
        return Decimal("0.0000")
    if not PLAIN.fullmatch(v):
        return None
    return Decimal(v).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def parse_date(v):
    if v is None or not DATE.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


def shift(ts):
    return "Matutino" if 6 <= ts.hour < 14 else ("Vespertino" if 14 <= ts.hour < 22 else "Nocturno")


def parse_file(content: bytes):
    """Header dict and list of line dicts, or None when not well-formed."""
    if not content:
        return None
    try:
        root = ET.fromstring(content)
    except (ET.ParseError, ValueError, LookupError):
        return None
    version = root.get("Version")
    ns = NS4 if version == "4.0" else NS3
    comp = root.find(f"{{{ns}}}Complemento")
    stamp = comp.find(f"{{{TFD}}}TimbreFiscalDigital") if comp is not None else None
    uuid = stamp.get("UUID") if stamp is not None else None
    em, rc = root.find(f"{{{ns}}}Emisor"), root.find(f"{{{ns}}}Receptor")
    conc = root.find(f"{{{ns}}}Conceptos")
    lines = []
    if conc is not None:
        for i, c in enumerate(conc.findall(f"{{{ns}}}Concepto")):
            q, u, a = number(c.get("Cantidad")), number(c.get("ValorUnitario")), number(c.get("Importe"))
            lines.append(dict(position=i + 1, description=c.get("Descripcion"), quantity=q, unit_price=u, amount=a,
                              number_ok=None not in (q, u, a), product=classify(c.get("Descripcion"))))
    return dict(version=version, uuid=uuid or None, issued_at=parse_date(root.get("Fecha")),
                issuer_tax_id=em.get("Rfc") if em is not None else None,
                issuer_name=em.get("Nombre") if em is not None else None,
                receiver_tax_id=rc.get("Rfc") if rc is not None else None,
                receiver_name=rc.get("Nombre") if rc is not None else None,
                has_conceptos=conc is not None, lines=lines)


def evaluate(files, folders, product_ids, known, order_key=lambda f: f["path"]):
    """files: dicts with path, content, modification_time; folders: folder -> (kind, station)."""
    batch = []
    for f in files:
        m = re.match(r"^file:(.*/)([^/]*)$", f["path"])
        if not m or m.group(1) not in folders or not f["path"].endswith(".xml"):
            continue
        kind, station = folders[m.group(1)]
        h = parse_file(bytes(f["content"]))
        rec = dict(f, folder=m.group(1), kind=kind, station_id=station, h=h)
        if h is not None:
            for ln in h["lines"]:
                reason = None
                if ln["product"] is None:
                    reason = "unclassified"
                elif ln["quantity"] is not None and ln["quantity"] <= 0:
                    reason = "bad_quantity"
                elif ln["product"] not in product_ids:
                    reason = "unknown_product"
                ln["reason"] = reason
            rec["valid"] = (h["issued_at"] is not None and h["has_conceptos"]
                            and all(ln["number_ok"] for ln in h["lines"]))
        batch.append(rec)
    held = {}
    for rec in sorted(batch, key=order_key):
        h = rec["h"]
        if h is None:
            rec["status"], rec["reason"] = "error", "malformed"
        elif h["uuid"] is None:
            rec["status"], rec["reason"] = "error", "no_uuid"
        elif h["uuid"] in known or h["uuid"] in held:
            rec["status"], rec["reason"] = "duplicado", "known_uuid"
            held.setdefault(h["uuid"], rec["path"])
        elif h["issued_at"] is None:
            rec["status"], rec["reason"] = "error", "bad_date"
        elif not h["has_conceptos"]:
            rec["status"], rec["reason"] = "error", "no_conceptos"
        elif not all(ln["number_ok"] for ln in h["lines"]):
            rec["status"], rec["reason"] = "error", "bad_number"
        else:
            rec["status"], rec["reason"] = "procesado", None
            held[h["uuid"]] = rec["path"]
        accepted = [ln for ln in (h["lines"] if h else []) if ln.get("reason") is None] if rec["status"] == "procesado" else []
        rec["accepted"] = accepted
        rec["line_count"] = len(accepted)
    return batch
