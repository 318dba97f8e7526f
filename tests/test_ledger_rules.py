"""Ledger, rollup and alert rules on small hand-computed cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from petroledger.functions.rules import shift_of
from petroledger.operators import inventory as inv
from petroledger.operators import rollups
from petroledger.plans.sinks import merge_keyed
from tests.builders import d, purchase, sale, tables

DAY = dt.date(2025, 3, 3)


def at(day_offset, hour=8, minute=0):
    return dt.datetime.combine(DAY + dt.timedelta(days=day_offset), dt.time(hour, minute))


def test_shift_boundaries(spark):
    times = [(dt.datetime(2025, 1, 1, h, m),) for h, m in [(5, 59), (6, 0), (13, 59), (14, 0), (21, 59), (22, 0)]]
    got = [r.s for r in spark.createDataFrame(times, "t timestamp_ntz").select(shift_of(F.col("t")).alias("s")).collect()]
    assert got == ["Nocturno", "Matutino", "Matutino", "Vespertino", "Vespertino", "Nocturno"]


def test_daily_rollup_mean_is_unweighted(spark):
    rows = []
    sale(rows, "A", dt.datetime(2025, 1, 1, 7), 10, price=20)
    sale(rows, "B", dt.datetime(2025, 1, 1, 23), 30, price=24)
    sales, *_ = tables(spark, sales=rows)
    r = rollups.daily_sales(sales).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.litres, r.amount, r.avg_price, r.line_count) == (d(40), d(920), d(22), 2)
    assert (r.litres_morning, r.litres_evening, r.litres_night) == (d(10), d(0), d(30))


def test_latest_loaded_copy_wins(spark):
    rows = []
    sale(rows, "A", dt.datetime(2025, 1, 1, 7), 10, loaded=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    sale(rows, "A", dt.datetime(2025, 1, 1, 7), 12, loaded=dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))
    sale(rows, "A", dt.datetime(2025, 1, 1, 7), 12, loaded=dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))
    sales, *_ = tables(spark, sales=rows)
    assert [r.litres for r in rollups.daily_sales(sales).collect()] == [d(12)]


def test_weekly_rollup_monday_weeks(spark):
    rows = []
    for i, day in enumerate([dt.date(2025, 1, 1), dt.date(2025, 1, 5), dt.date(2025, 1, 6)]):
        purchase(rows, f"P{i}", dt.datetime.combine(day, dt.time(10)), 100)
    _, purchases, *_ = tables(spark, purchases=rows)
    got = sorted((r.week_start, r.week_end, r.line_count) for r in rollups.weekly_purchases(purchases).collect())
    assert got == [(dt.date(2024, 12, 30), dt.date(2025, 1, 5), 2), (dt.date(2025, 1, 6), dt.date(2025, 1, 12), 1)]
    # A mid-week bound is widened to the whole week.
    got = rollups.weekly_purchases(purchases, "2025-01-03", "2025-01-03").collect()
    assert [(r.week_start, r.line_count) for r in got] == [(dt.date(2024, 12, 30), 2)]


def _ledger_case(spark, snapshots=()):
    # Capacity 1,000; days: +500 -100, idle, -300, -1, -99, -50.
    s, p = [], []
    purchase(p, "P0", at(0, 6), 500)
    sale(s, "S0", at(0), 100)
    for i, litres in [(2, 300), (3, 1), (4, 99), (5, 50)]:
        sale(s, f"S{i}", at(i), litres)
    return tables(spark, sales=s, purchases=p, stations=[(1, "Uno", "AAA", d(1000), True, DAY)],
                  products=[(1, "Regular", True)], snapshots=snapshots)


def test_ledger_running_balance_and_status(spark):
    sales, purchases, stations, products, snaps = _ledger_case(spark)
    led = inv.inventory_ledger(sales, purchases, stations, products, snaps).orderBy("date").collect()
    assert [r.closing for r in led] == [d(400), d(400), d(100), d(99), d(0), d(-50)]
    assert [r.status for r in led] == ["Normal", "Normal", "Normal", "Alerta", "Alerta", "Critico"]
    assert [r.fill_pct for r in led] == [Decimal("40.00"), Decimal("40.00"), Decimal("10.00"), Decimal("9.90"), Decimal("0.00"), Decimal("-5.00")]
    assert all(a.closing == b.opening for a, b in zip(led, led[1:]))


def test_movement_days_keep_balances(spark):
    sales, purchases, stations, products, snaps = _ledger_case(spark)
    full = {r.date: r for r in inv.inventory_ledger(sales, purchases, stations, products, snaps).collect()}
    moved = inv.inventory_ledger(sales, purchases, stations, products, snaps, movement_days_only=True).collect()
    assert DAY + dt.timedelta(days=1) not in {r.date for r in moved}
    assert len(moved) == 5
    assert all(r.closing == full[r.date].closing and r.opening == full[r.date].opening for r in moved)


def test_opening_from_latest_snapshot_before_range(spark):
    snap = [(1, 1, DAY, d(0), d(500), d(100), d(400), d(40), "Normal", dt.datetime(2025, 1, 1))]
    sales, purchases, stations, products, snaps = _ledger_case(spark, snapshots=snap)
    led = inv.inventory_ledger(sales, purchases, stations, products, snaps, date_from=DAY + dt.timedelta(days=4)).orderBy("date").collect()
    assert led[0].opening == d(400)
    assert led[0].closing == d(400 - 99)


def test_reversed_range_is_empty(spark):
    sales, purchases, stations, products, snaps = _ledger_case(spark)
    led = inv.inventory_ledger(sales, purchases, stations, products, snaps, date_from="2025-03-10", date_to="2025-03-01")
    assert led.count() == 0


def test_null_capacity(spark):
    s = []
    sale(s, "A", at(0), 5)
    p = []
    purchase(p, "B", at(0), 10)
    sales, purchases, stations, products, snaps = tables(
        spark, sales=s, purchases=p, stations=[(1, "Uno", "AAA", None, True, DAY)], products=[(1, "Regular", True)]
    )
    led = inv.inventory_ledger(sales, purchases, stations, products, snaps).collect()
    assert [(r.closing, r.fill_pct, r.status) for r in led] == [(d(5), None, "Normal")]


def test_alert_ladder(spark):
    rows = [(1, 1, DAY + dt.timedelta(days=i), d(c), d(1000)) for i, c in enumerate([-10, 0, 100, 150, 200, 200.1])]
    ledger = spark.createDataFrame(rows, "station_id bigint, product_id bigint, date date, closing decimal(28,4), capacity decimal(18,4)")
    got = {r.date: (r.severity, r.action, r.response_hours) for r in inv.inventory_alerts(ledger).collect()}
    assert [got.get(DAY + dt.timedelta(days=i)) for i in range(6)] == [
        ("Error", "Alerta urgente", 0),
        ("Crítico", "Email + SMS", 4),
        ("Advertencia", "Email", 24),
        ("Información", "Log sistema", 48),
        ("Información", "Log sistema", 48),
        None,
    ]


def test_merge_keyed_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    new = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    once = merge_keyed(stored, new, ["k"])
    twice = merge_keyed(once, new, ["k"])
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 3), ("c", 4)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
