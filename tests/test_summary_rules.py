"""Executive summary bounds on hand-made rollups."""

import datetime as dt
from decimal import Decimal

from petroledger.operators import reports

AS_OF = dt.date(2025, 11, 15)


def test_thirty_day_bound_and_empty_series(spark):
    daily = spark.createDataFrame(
        [
            (1, 1, AS_OF - dt.timedelta(days=30), Decimal("10"), Decimal("200"), 2, Decimal("20")),
            (1, 1, AS_OF - dt.timedelta(days=31), Decimal("99"), Decimal("999"), 9, Decimal("30")),
            (1, 1, AS_OF - dt.timedelta(days=7), Decimal("5"), Decimal("110"), 1, Decimal("22")),
        ],
        "station_id bigint, product_id bigint, date date, litres decimal(28,4), amount decimal(28,4), line_count bigint, avg_price decimal(18,4)",
    )
    weekly = spark.createDataFrame(
        [(1, 1, dt.date(2025, 10, 13), Decimal("500"), Decimal("9000"))],
        "station_id bigint, product_id bigint, week_start date, litres decimal(28,4), cost decimal(28,4)",
    )
    totals = reports.trailing_totals(daily, weekly, AS_OF)
    series = spark.createDataFrame([(1, 1), (1, 2)], "station_id bigint, product_id bigint")
    current = spark.createDataFrame([(1, 1, Decimal("40"), "Normal")], "station_id bigint, product_id bigint, closing decimal(28,4), status string")
    stations = spark.createDataFrame([(1, "Uno")], "station_id bigint, station_name string")
    products = spark.createDataFrame([(1, "Regular"), (2, "Premium")], "product_id bigint, product_name string")
    got = {r.product_id: r for r in reports.executive_summary(series, totals, current, stations, products).collect()}
    a = got[1]
    assert (a.litres_sold_30d, a.amount_30d, a.transactions_30d) == (Decimal("15"), Decimal("310"), 3)
    # The week starting 2025-10-13 starts before as_of - 30 (2025-10-16), so it does not count.
    assert (a.litres_bought_30d, a.cost_30d) == (Decimal("0"), Decimal("0"))
    assert (a.current_stock, a.stock_status, a.avg_price_7d) == (Decimal("40"), "Normal", Decimal("22"))
    b = got[2]
    assert (b.litres_sold_30d, b.transactions_30d, b.current_stock, b.stock_status, b.avg_price_7d) == (
        Decimal("0"), 0, Decimal("0"), None, Decimal("0"))


def test_alert_response_is_measured_from_the_next_day(spark):
    day = dt.date(2025, 3, 3)
    alerts = spark.createDataFrame(
        [(1, 1, day, "Crítico", "Email + SMS", 4), (1, 2, day, "Advertencia", "Email", 24), (1, 3, day, "Error", "Alerta urgente", 0)],
        "station_id bigint, product_id bigint, date date, severity string, action string, response_hours int",
    )
    acks = spark.createDataFrame(
        [
            (1, 1, day, dt.datetime(2025, 3, 4, 3, 0)),
            (1, 1, day, dt.datetime(2025, 3, 4, 9, 0)),
            (1, 2, day, dt.datetime(2025, 3, 5, 6, 0)),
        ],
        "station_id bigint, product_id bigint, alert_date date, acknowledged_at timestamp_ntz",
    )
    got = {r.product_id: (r.hours_to_ack, r.met) for r in reports.alert_response_compliance(alerts, acks).collect()}
    assert got == {1: (3.0, True), 2: (30.0, False), 3: (None, None)}
    pending = reports.pending_alerts(alerts, acks).collect()
    assert [r.product_id for r in pending] == [3]
