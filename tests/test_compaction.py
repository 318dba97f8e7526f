"""Fact tables rewritten once per line: report, laws, and stops midway."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from petroledger.operators import rollups
from petroledger.plans import compaction, sinks
from petroledger.sources.tables import Tables
from tests.builders import LOADED, purchase, sale, tables
from tests.conftest import data_dir

LATER = LOADED + dt.timedelta(days=1)


def _store():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_report_of_repeated_loads(spark):
    sales, bought = [], []
    sale(sales, "a", dt.datetime(2025, 1, 31, 23, 59), 10)
    sale(sales, "a", dt.datetime(2025, 1, 31, 23, 59), 10)
    sale(sales, "b", dt.datetime(2025, 1, 5), 7)
    sale(sales, "b", dt.datetime(2025, 2, 5), 8, loaded=LATER)  # reloaded into another month
    sale(sales, "B", dt.datetime(2025, 2, 6), 1)  # another invoice: case matters
    sale(sales, "c", dt.datetime(2025, 3, 1), 5)
    sale(sales, "c", dt.datetime(2025, 4, 1), 6, loaded=LATER)
    purchase(bought, "p", dt.datetime(2025, 1, 1), 3, cost=2)
    s, p, *_ = tables(spark, sales, bought)
    rows = {(r.fact, r.month.month): tuple(r)[2:] for r in compaction.compact_facts(spark, s, p, _store()).collect()}
    assert rows == {
        ("venta", 1): (3, 1, 2, 1, Decimal(10), Decimal(200)),
        ("venta", 2): (2, 2, 0, 2, Decimal(9), Decimal(180)),
        ("venta", 3): (1, 0, 1, 0, Decimal(0), Decimal(0)),
        ("venta", 4): (1, 1, 0, 1, Decimal(6), Decimal(120)),
        ("compra", 1): (1, 1, 0, 1, Decimal(3), Decimal(6)),
    }


def test_rewritten_facts_serve_the_rollups_and_outlive_a_stop(spark, monkeypatch):
    t, store = Tables(spark, data_dir("sf0.001")), _store()
    first = compaction.compact_facts(spark, t.sales, t.purchases, store).collect()
    sales, purchases = compaction.read_facts(spark, store)
    assert sales.columns == t.sales.columns and purchases.columns == t.purchases.columns
    wanted = {tuple(r) for r in rollups.daily_sales(t.sales).collect()}
    assert {tuple(r) for r in rollups.daily_sales(sales).collect()} == wanted

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "_touch", stop)
    with pytest.raises(RuntimeError):
        compaction.compact_facts(spark, t.sales.limit(5), t.purchases, store)
    monkeypatch.undo()
    sales, purchases = compaction.read_facts(spark, store)
    assert {tuple(r) for r in rollups.daily_sales(sales).collect()} == wanted
    # Run on its own result, the job drops nothing.
    again = {(r.fact, r.month): r for r in compaction.compact_facts(spark, sales, purchases, store).collect()}
    assert all(r.rows_dropped == 0 for r in again.values())
    for r in first:
        if r.rows_kept:
            same = again[r.fact, r.month]
            assert (same.rows_kept, same.invoices, same.litres, same.amount) == (r.rows_kept, r.invoices, r.litres, r.amount)
