"""Small hand-made tables for edge-case tests (values are invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

SALES_SCHEMA = (
    "uuid string, line_no int, station_id bigint, product_id bigint, issued_at timestamp_ntz, litres decimal(18,4), "
    "unit_price decimal(18,4), subtotal decimal(18,4), total decimal(18,4), customer_tax_id string, "
    "customer_name string, loaded_at timestamp"
)
PURCHASES_SCHEMA = (
    "uuid string, line_no int, station_id bigint, product_id bigint, received_at timestamp_ntz, litres decimal(18,4), "
    "unit_cost decimal(18,4), subtotal decimal(18,4), total decimal(18,4), supplier_tax_id string, "
    "supplier_name string, loaded_at timestamp"
)
STATIONS_SCHEMA = "station_id bigint, station_name string, tax_id string, capacity_litres decimal(18,4), active boolean, opened_on date"
PRODUCTS_SCHEMA = "product_id bigint, product_name string, active boolean"
SNAPSHOTS_SCHEMA = (
    "station_id bigint, product_id bigint, snapshot_date date, opening decimal(18,4), litres_in decimal(18,4), "
    "litres_out decimal(18,4), closing decimal(18,4), fill_pct decimal(18,4), status string, computed_at timestamp"
)
LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def sale(spark_rows, uuid, ts, litres, price=20, station=1, product=1, line_no=1, customer=("C1", "Cliente"), loaded=LOADED):
    spark_rows.append((uuid, line_no, station, product, ts, d(litres), d(price), d(litres * price), d(litres * price),
                       customer[0], customer[1], loaded))


def purchase(rows, uuid, ts, litres, cost=18, station=1, product=1, line_no=1, supplier=("S1", "Proveedor"), loaded=LOADED):
    rows.append((uuid, line_no, station, product, ts, d(litres), d(cost), d(litres * cost), d(litres * cost),
                 supplier[0], supplier[1], loaded))


def tables(spark, sales=(), purchases=(), stations=None, products=None, snapshots=()):
    stations = stations or [(1, "Uno", "AAA", d(1000), True, dt.date(2020, 1, 1))]
    products = products or [(1, "Regular", True), (2, "Premium", True), (3, "Diesel", True), (4, "Gas LP", False)]
    return (
        spark.createDataFrame(list(sales), SALES_SCHEMA),
        spark.createDataFrame(list(purchases), PURCHASES_SCHEMA),
        spark.createDataFrame(stations, STATIONS_SCHEMA),
        spark.createDataFrame(products, PRODUCTS_SCHEMA),
        spark.createDataFrame(list(snapshots), SNAPSHOTS_SCHEMA),
    )
