"""Laws that hold on the stored tables, whatever the data."""

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from petroledger import catalog, jobs
from tests.conftest import data_dir

FORECAST_QUERIES = {"demand_forecast", "forecast_vs_actual", "forecast_backtest"}


def test_shift_litres_add_up(spark):
    daily = jobs.daily_sales_rollup(spark, data_dir("odd"))
    bad = daily.filter(F.col("litres_morning") + F.col("litres_evening") + F.col("litres_night") != F.col("litres"))
    assert bad.count() == 0


def test_opening_equals_previous_closing(spark):
    led = jobs.inventory_ledger(spark, data_dir("sf0.01"))
    w = Window.partitionBy("station_id", "product_id").orderBy("date")
    prev = led.withColumn("prev", F.lag("closing").over(w)).filter(F.col("prev").isNotNull())
    assert prev.filter(F.col("prev") != F.col("opening")).count() == 0
    assert led.filter(F.col("closing") != F.col("opening") + F.col("litres_in") - F.col("litres_out")).count() == 0


def test_partitioning_does_not_change_results(spark):
    d = data_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.inventory_ledger(spark, d).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, jobs.inventory_ledger(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_reruns_are_stable(spark):
    d = data_dir("odd")
    a = sorted(map(tuple, jobs.volume_anomalies(spark, d).collect()))
    b = sorted(map(tuple, jobs.volume_anomalies(spark, d).collect()))
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windows_are_partitioned(spark):
    d = data_dir("sf0.001")
    seen = 0
    for name in catalog.NAMES:
        plan = _plan(catalog.QUERIES[name](spark, d))
        for line in plan.split("\n"):
            m = re.search(r"(?<![A-Za-z])Window \[.*\], \[(.*?)\], \[", line)
            if m:
                seen += 1
                assert m.group(1).strip(), (name, line)
    assert seen > 0


def test_date_filters_reach_the_scan(spark):
    d = data_dir("sf0.001")
    plan = _plan(jobs.late_arrival_dates(spark, d))
    assert "GreaterThanOrEqual(loaded_at" in plan
    plan = _plan(jobs.sales_today(spark, d))
    assert "issued_at" in plan.split("DataFilters:", 1)[1]
    plan = _plan(jobs.opening_balance(spark, d))
    assert "LessThan(snapshot_date" in plan


def test_session_time_zone_does_not_change_results(spark):
    d = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Mexico_City"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((
                sorted(map(tuple, jobs.alert_response_compliance(spark, d).select("station_id", "product_id", "date", "hours_to_ack").collect())),
                sorted(map(tuple, jobs.late_arrival_dates(spark, d).collect())),
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1]


def test_product_shares_add_up_and_heatmap_has_every_weekday(spark):
    d = data_dir("odd")
    mix = jobs.product_mix(spark, d)
    sums = mix.groupBy("station_id").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 1e-9 for r in sums)
    assert sorted(r.weekday for r in jobs.shift_heatmap(spark, d).collect()) == [1, 2, 3, 4, 5, 6, 7]
