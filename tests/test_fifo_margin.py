"""First-in-first-out margins on hand-made deliveries and sales."""

import datetime as dt

import pytest

from petroledger.operators import margins
from tests.builders import d, purchase, sale, tables


def test_litres_cost_what_the_oldest_unsold_litres_did(spark):
    sales, purchases = [], []
    purchase(purchases, "p2", dt.datetime(2025, 1, 5, 9), 100, cost=12)
    purchase(purchases, "p1", dt.datetime(2025, 1, 5, 9), 50, cost=10)  # same instant: p1 comes first
    purchase(purchases, "p3", dt.datetime(2025, 3, 1, 8), 40, cost=20)
    purchase(purchases, "p3", dt.datetime(2025, 3, 1, 8), 40, cost=20)  # stored twice
    purchase(purchases, "p4", dt.datetime(2025, 3, 2, 8), -5, cost=99)
    sale(sales, "s1", dt.datetime(2025, 1, 2, 9), 60, price=20)  # sold before it was bought
    sale(sales, "s2", dt.datetime(2025, 2, 27, 9), 90, price=20)  # ends with p2
    sale(sales, "s3", dt.datetime(2025, 4, 1, 9), 30, price=20)
    sale(sales, "s4", dt.datetime(2025, 5, 1, 9), 30, price=20)  # 10 of 30 litres were bought
    sale(sales, "s5", dt.datetime(2025, 6, 1, 9), 5, price=20)
    sale(sales, "t1", dt.datetime(2025, 6, 1, 9), 5, price=20, product=2)  # never bought
    sold, bought, *_ = tables(spark, sales, purchases)
    got = {(r.product_id, r.month.month): r for r in margins.fifo_margin(sold, bought).collect()}
    want = {
        (1, 1): (60, 50 * 10 + 10 * 12),
        (1, 2): (90, 90 * 12),
        (1, 4): (30, 30 * 20),
        (1, 5): (10, 10 * 20),
        (1, 6): (0, 0),
        (2, 6): (0, 0),
    }
    assert {k: (r.litres_costed, r.cost) for k, r in got.items()} == {k: (d(n), pytest.approx(c)) for k, (n, c) in want.items()}
    assert got[1, 1].margin_pct == pytest.approx((1200 - 620) / 12)
    assert [got[k].margin_pct for k in ((1, 5), (1, 6), (2, 6))] == [None] * 3


def test_without_facts(spark):
    sold, bought, *_ = tables(spark)
    assert margins.fifo_margin(sold, bought).collect() == []
