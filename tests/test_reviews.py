"""Analytics report, low-stock spells, mispriced lines and control repair on hand-made rows."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from petroledger.operators import anomalies, facts, forecast, inventory as inv, quality, reports, rollups
from petroledger.plans import analytics, compaction
from petroledger.sources.tables import Tables
from tests.builders import LOADED, d, purchase, sale, tables
from tests.conftest import data_dir

CONTROL = (
    "uuid string, kind string, station_id bigint, file_name string, status string, line_count bigint, loaded_at timestamp"
)


def test_failed_fit_keeps_its_row_and_is_named(spark, monkeypatch):
    sales, start = [], dt.datetime(2025, 1, 1, 9)
    for n in range(70):
        sale(sales, f"a{n}", start + dt.timedelta(days=n), 2000 if n == 40 else 100 + n % 3)
        sale(sales, f"b{n}", start + dt.timedelta(days=n), 0, product=2)  # nothing to fit
    for n in range(5):
        sale(sales, f"c{n}", start + dt.timedelta(days=n), 10, product=3)
    s, _, stations, products, _ = tables(spark, sales)
    daily = rollups.daily_sales(s)
    eligible = anomalies.series_eligibility(daily, stations, products).filter("forecast_ok")
    fitted = forecast.fit_forecasts(daily, eligible)
    errors = fitted.filter("error is not null").collect()
    assert [(r.product_id, r.date, r.error) for r in errors] == [(2, None, "ValueError: series has no positive value")]
    report = analytics.analytics_report(daily, anomalies.volume_anomalies(daily, stations, products), fitted, stations, products)
    got = {r.product_id: r for r in report.collect()}
    last = dt.date(2025, 3, 11)
    assert tuple(got[1])[2:8] == (70, last, 0, 0, 1, 30) and got[1].forecast_litres > 0
    assert tuple(got[2])[2:] == (70, last, 0, 0, 0, 30, None)
    assert tuple(got[3])[2:] == (5, dt.date(2025, 1, 5), 0, 0, 0, 0, None)


def test_analytics_run_logs_each_model(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = analytics.run_analytics_refresh(spark, data_dir("sf0.001"), out)
    log = {r.process: (r.status, r.rows_written) for r in spark.read.parquet(f"{out}/run_log").collect()}
    failed = spark.read.parquet(f"{out}/forecast_errors").count()
    assert log["anomalies"] == ("exitoso", counts["anomalies"]) and log["alerts"] == ("exitoso", counts["alerts"])
    assert log["forecasts"] == ("warning" if failed else "exitoso", counts["forecasts"])


def test_spells_of_low_stock(spark):
    sales, bought = [], []
    purchase(bought, "p1", dt.datetime(2025, 1, 1), 500)
    sale(sales, "s1", dt.datetime(2025, 1, 2), 450)  # 50 of 1,000: low
    sale(sales, "s2", dt.datetime(2025, 1, 3), 60)  # below zero
    purchase(bought, "p2", dt.datetime(2025, 1, 4), 400)
    sale(sales, "s3", dt.datetime(2025, 1, 5), 380)  # low until the end
    purchase(bought, "p3", dt.datetime(2025, 1, 6), 1)
    acks = spark.createDataFrame(
        [(1, 1, dt.date(2025, 1, 3), dt.datetime(2025, 1, 9, 1)), (1, 1, dt.date(2025, 1, 2), dt.datetime(2025, 1, 4, 23)),
         (1, 1, dt.date(2025, 1, 4), dt.datetime(2025, 1, 4, 1))],
        "station_id long, product_id long, alert_date date, acknowledged_at timestamp_ntz",
    )
    rows = reports.stockout_spells(inv.inventory_ledger(*tables(spark, sales, bought)), acks).filter("product_id = 1")
    assert [tuple(r)[2:] for r in rows.orderBy("started").collect()] == [
        (dt.date(2025, 1, 2), dt.date(2025, 1, 3), 2, 1, Decimal(-10), False, dt.datetime(2025, 1, 4, 23), 2),
        (dt.date(2025, 1, 5), dt.date(2025, 1, 6), 2, 0, Decimal(10), True, None, None),
    ]


@pytest.mark.parametrize("usual, found", [(29, 1), (28, 0)])
def test_mispriced_lines_need_enough_lines(spark, usual, found):
    sales = []
    for n in range(usual):
        sale(sales, f"u{n}", dt.datetime(2025, 1, 1), 10, price=20 + n % 2)
    sale(sales, "odd", dt.datetime(2025, 1, 2), 10, price=200, customer=(None, None))
    rows = quality.mispriced_lines(facts.sale_lines(tables(spark, sales)[0])).collect()
    assert [(r.uuid, r.customer_tax_id, r.usual_price, r.excess) for r in rows] == [("odd", None, 20.5, 1795.0)][:found]


def test_control_repair_keeps_its_laws(spark):
    early, store = LOADED - dt.timedelta(days=9), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sales, bought = [], []
    for uuid in ("good", "lost", "twice", "wrong"):
        sale(sales, uuid, dt.datetime(2025, 1, 1), 1)
        sale(sales, uuid, dt.datetime(2025, 1, 1), 1, line_no=2)
    purchase(bought, "wrong", dt.datetime(2025, 1, 1), 1, station=7, loaded=early)
    rows = [(u, "venta", 1, "f", "procesado", n, LOADED) for u, n in (("good", 2), ("twice", 2), ("twice", 2), ("wrong", 2), ("none", 0))]
    control = spark.createDataFrame(rows, CONTROL)
    s, p, *_ = tables(spark, sales, bought)
    got = {r.uuid: tuple(r)[1:4] + (r.action,) for r in compaction.repair_control(spark, control, s, p, store).collect()}
    assert got == {
        "good": ("venta", 1, 2, "kept"), "lost": ("venta", 1, 2, "added"), "twice": ("venta", 1, 2, "merged"),
        "wrong": ("compra", 7, 2, "corrected"), "none": ("venta", 1, 0, "kept"),
    }
    t, real = Tables(spark, data_dir("sf0.001")), f"{store}/real"
    compaction.repair_control(spark, t.xml_control, t.sales, t.purchases, real)
    repaired = compaction.read_control(spark, real)
    assert quality.control_reconciliation(repaired, t.sales, t.purchases).count() == 0
    assert {r.action for r in quality.repaired_control(repaired, t.sales, t.purchases).collect()} == {"kept"}
