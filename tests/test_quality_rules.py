"""Data-quality checks on hand-made rows (UUIDs are made up for the test)."""

import datetime as dt

from petroledger.operators import quality
from tests.builders import sale, tables

LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_control_reconciliation_outcomes(spark):
    s = []
    sale(s, "NOCTL", dt.datetime(2025, 1, 1, 8), 10)
    sale(s, "OK2", dt.datetime(2025, 1, 1, 8), 10, line_no=1)
    sale(s, "OK2", dt.datetime(2025, 1, 1, 8), 10, line_no=2)
    sale(s, "MIS", dt.datetime(2025, 1, 1, 8), 10)
    sale(s, "REP", dt.datetime(2025, 1, 1, 8), 10)
    sales, purchases, *_ = tables(spark, sales=s)
    control = spark.createDataFrame(
        [("OK2", 2), ("MIS", 3), ("REP", 1), ("REP", 1), ("ZERO", 0)], "uuid string, line_count bigint"
    )
    got = {r.uuid: (r.fact_lines, r.control_rows, r.control_lines, r.issue) for r in
           quality.control_reconciliation(control, sales, purchases).collect()}
    assert got == {
        "NOCTL": (1, 0, None, "missing_control"),
        "MIS": (1, 1, 3, "count_mismatch"),
        "REP": (1, 2, 1, "repeated_control"),
    }


def test_duplicate_lines_tell_copies_from_conflicts(spark):
    s = []
    later = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    sale(s, "COPY", dt.datetime(2025, 1, 1, 8), 10)
    sale(s, "COPY", dt.datetime(2025, 1, 1, 8), 10, loaded=later)
    sale(s, "DIFF", dt.datetime(2025, 1, 1, 8), 10)
    sale(s, "DIFF", dt.datetime(2025, 1, 1, 8), 12, loaded=later)
    sale(s, "NULLS", dt.datetime(2025, 1, 1, 8), 10, customer=(None, None))
    sale(s, "NULLS", dt.datetime(2025, 1, 1, 8), 10, customer=(None, None))
    sale(s, "ONCE", dt.datetime(2025, 1, 1, 8), 10)
    sales, purchases, *_ = tables(spark, sales=s)
    got = {r.uuid: (r.fact, r.copies, r.identical) for r in quality.duplicate_fact_lines(sales, purchases).collect()}
    assert got == {"COPY": ("venta", 2, True), "DIFF": ("venta", 2, False), "NULLS": ("venta", 2, True)}


def test_margin_without_purchases_is_null(spark):
    from petroledger.operators import facts, reports
    from tests.builders import purchase

    s, p = [], []
    sale(s, "S1", dt.datetime(2025, 1, 1, 8), 10, price=25, product=1)
    sale(s, "S2", dt.datetime(2025, 1, 1, 9), 10, price=30, product=2)
    purchase(p, "P1", dt.datetime(2025, 1, 1, 6), 100, cost=20, product=1)
    purchase(p, "P2", dt.datetime(2025, 1, 2, 6), 300, cost=24, product=1)
    sales, purchases, *_ = tables(spark, sales=s, purchases=p)
    got = {r.product_id: r for r in reports.gross_margin(facts.sale_lines(sales), facts.purchase_lines(purchases)).collect()}
    # Volume-weighted cost: (100 x 20 + 300 x 24) / 400 = 23; margin (250 - 230) / 250 = 8%.
    assert (str(got[1].unit_cost), str(got[1].cost_of_sold), got[1].margin_pct) == ("23.0000", "230.0000", 8.0)
    assert (got[2].unit_cost, got[2].cost_of_sold, got[2].margin_pct) == (None, None, None)


def test_customer_name_is_latest_non_null_with_tie_break(spark):
    from petroledger.operators import facts, reports

    s = []
    t0, t1 = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 8)
    sale(s, "A", t0, 10, customer=(" rfc1 ", "Old Name"))
    sale(s, "B", t1, 10, customer=("RFC1", "New Name"))
    sale(s, "C", t1, 10, customer=("RFC1", "Newer Name"))
    sale(s, "D", dt.datetime(2025, 1, 3, 8), 10, customer=("rfc1", None))
    sale(s, "E", t0, 10, customer=(None, "Nobody"))
    sales, *_ = tables(spark, sales=s)
    rows = reports.party_dimension(facts.flag_latest(sales), "customer_tax_id", "customer_name", "issued_at").collect()
    assert [(r.tax_key, r.name, r.invoices, str(r.litres)) for r in rows] == [("RFC1", "Newer Name", 4, "40.0000")]
