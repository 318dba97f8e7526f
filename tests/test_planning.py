"""Forecast accuracy, replenishment, station comparison and customer segments on hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from petroledger.operators import facts, inventory as inv, planning, rollups
from tests.builders import d, purchase, sale, tables
from tests.conftest import data_dir

FORECASTS = (
    "station_id bigint, product_id bigint, forecast_date date, made_on date, litres_predicted decimal(18,4), "
    "litres_low decimal(18,4), litres_high decimal(18,4), kind string, computed_at timestamp"
)


def day(month, n):
    return dt.date(2025, month, n)


def forecast(date, made_on, litres, band=None, kind="prediccion", hour=0):
    computed = dt.datetime(made_on.year, made_on.month, made_on.day, hour, tzinfo=dt.timezone.utc)
    low, high = band or (None, None)
    return 1, 1, date, made_on, d(litres), low and d(low), high and d(high), kind, computed


def test_accuracy_scores_the_latest_forecast_of_the_month_before(spark):
    sales = []
    for n, litres in ((1, 100), (2, 200), (4, 50)):
        sale(sales, f"u{n}", dt.datetime(2025, 6, n, 9), litres)
    stored = [
        forecast(day(6, 1), day(5, 28), 90, (80, 95)),
        forecast(day(6, 1), day(5, 30), 110, (105, 120)),  # the later run of May counts
        forecast(day(6, 1), day(5, 30), 110, (105, 120)),  # stored twice
        forecast(day(6, 1), day(6, 1), 100),  # repeated too late
        forecast(day(6, 2), day(5, 30), 230, (150, 250)),
        forecast(day(6, 3), day(5, 30), 70),  # a day without sales
        forecast(day(6, 4), day(4, 30), 50),  # made two months before
        forecast(day(6, 4), day(5, 30), 50, kind="historico"),
    ]
    daily = rollups.daily_sales(tables(spark, sales)[0])
    row = planning.forecast_accuracy_history(spark.createDataFrame(stored, FORECASTS), daily).collect()
    assert [tuple(r) for r in row] == [(1, 1, day(6, 1), 2, Decimal(300), Decimal(340), 20.0, 40 / 300 * 100, 50.0)]


def test_replenishment_projects_the_stock_forward(spark):
    sales, bought = [], []
    purchase(bought, "p", dt.datetime(2025, 5, 1, 8), 400)
    sale(sales, "s", dt.datetime(2025, 5, 10, 8), 100)
    current = inv.current_stock(*tables(spark, sales, bought))
    stored = [
        forecast(day(5, 10), day(5, 9), 999),  # the day is over
        forecast(day(5, 11), day(5, 10), 150),
        forecast(day(5, 12), day(5, 9), 500),
        forecast(day(5, 12), day(5, 10), 60, hour=1),  # leaves 90, below 10% of 1,000
        forecast(day(5, 13), day(5, 10), 90),  # leaves exactly 0
        forecast(day(5, 15), day(5, 10), "0.0001"),
        forecast(day(5, 16), day(5, 11), 999),  # not yet known
    ]
    plan = {r.product_id: tuple(r)[2:] for r in planning.replenishment_plan(current, spark.createDataFrame(stored, FORECASTS)).collect()}
    assert plan[1] == (day(5, 10), d(300), 4, d("300.0001"), day(5, 12), day(5, 15), d("200.0001"))
    assert plan[2] == (day(5, 10), d(0), 0, d(0), None, None, d(200))


def test_current_stock_is_the_last_ledger_day(spark):
    from petroledger.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.01"))
    args = (t.sales, t.purchases, t.stations, t.products, t.snapshots)
    ledger, current = inv.inventory_ledger(*args), inv.current_stock(*args)
    last = ledger.filter(ledger["date"] == current.first()["date"])
    columns = ["station_id", "product_id", "date", "closing", "fill_pct", "status"]
    assert {tuple(r) for r in current.select(*columns).collect()} == {tuple(r) for r in last.select(*columns).collect()}
    assert "sequence" not in current._jdf.queryExecution().optimizedPlan().toString()


def test_benchmark_ranks_ties_and_finds_last_year(spark):
    sales = []
    for n, (station, litres, price, year, month) in enumerate([
        (1, 100, 20, 2024, 2), (1, 100, 20, 2025, 2), (2, 100, 22, 2025, 2), (3, 50, 24, 2025, 2), (3, 70, 24, 2024, 1),
    ]):
        sale(sales, f"u{n}", dt.datetime(year, month, 28, 23), litres, price, station)
    rows = planning.station_benchmark(facts.sale_lines(tables(spark, sales)[0])).collect()
    got = {r.station_id: r for r in rows if r.month == day(2, 1)}
    assert {s: (r.litres_rank, r.share_pct, r.price, r.litres_year_before) for s, r in got.items()} == {
        1: (1, 40.0, 20.0, d(100)), 2: (1, 40.0, 22.0, None), 3: (3, 20.0, 24.0, None),
    }
    assert {r.chain_price for r in got.values()} == {5400 / 250}


CUSTOMERS = "customer_tax_id string, last_date date, invoices long, litres decimal(28,4)"
