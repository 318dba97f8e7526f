"""Compare a Spark query with its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from petroledger.oracles import load_oracles
from petroledger.sources.tables import TABLE_NAMES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalised_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def oracle_rows(name: str, data_dir: str):
    sql = load_oracles()[name]
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark_df, name: str, data_dir: str, float_tol: float = 1e-6):
    cols, expected = oracle_rows(name, data_dir)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = normalised_rows([tuple(r) for r in spark_df.collect()])
    exp = normalised_rows(expected)
    assert len(got) == len(exp), f"{name}: {len(got)} rows vs oracle {len(exp)}"
    bad = []
    for g, e in zip(got, exp):
        if g != e:
            ok = len(g) == len(e) and all(
                a == b
                or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= float_tol * max(1.0, abs(b)))
                for a, b in zip(g, e)
            )
            if not ok:
                bad.append((g, e))
    assert not bad, f"{name}: {len(bad)} rows differ, first: {bad[:3]}"
