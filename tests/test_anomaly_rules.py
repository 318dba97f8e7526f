"""Anomaly rules on small hand-computed series."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from petroledger.operators import anomalies
from tests.builders import d, tables

START = dt.date(2024, 1, 1)


def daily(spark, values, prices=None):
    prices = prices or [20] * len(values)
    rows = [(1, 1, START + dt.timedelta(days=i), d(v), d(p)) for i, (v, p) in enumerate(zip(values, prices))]
    return spark.createDataFrame(rows, "station_id bigint, product_id bigint, date date, litres decimal(28,4), avg_price decimal(18,4)")


def dims(spark):
    _, _, stations, products, _ = tables(spark)
    return stations, products


def test_volume_outlier_high(spark):
    vals = [100 + i % 5 for i in range(29)] + [200]
    got = anomalies.volume_anomalies(daily(spark, vals), *dims(spark)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.litres, r.mean, r.stddev, r.z_score, r.direction, r.severity) == (200.0, 105.2, 17.96, 5.2788, "alta", "extrema")


def test_volume_outlier_low(spark):
    vals = [100 + i % 5 for i in range(29)] + [4]
    r = anomalies.volume_anomalies(daily(spark, vals), *dims(spark)).collect()
    assert [(x.mean, x.stddev, x.z_score, x.direction, x.severity) for x in r] == [(98.67, 17.93, -5.2788, "baja", "extrema")]


def test_short_or_flat_series_not_scored(spark):
    assert anomalies.volume_anomalies(daily(spark, [100 + i % 5 for i in range(28)] + [200]), *dims(spark)).count() == 0
    assert anomalies.volume_anomalies(daily(spark, [100] * 40), *dims(spark)).count() == 0


def test_inactive_series_not_scored(spark):
    stations, products = dims(spark)
    vals = [100 + i % 5 for i in range(29)] + [200]
    off = stations.withColumn("active", F.lit(False))
    assert anomalies.volume_anomalies(daily(spark, vals), off, products).count() == 0


def test_severity_bands(spark):
    df = spark.createDataFrame([(2.0,), (3.0,), (3.01,), (4.0,), (4.01,)], "z double")
    assert [r.s for r in df.select(anomalies.severity(F.col("z")).alias("s")).collect()] == [
        "moderada", "moderada", "alta", "alta", "extrema"]


def test_price_anomaly(spark):
    df = daily(spark, [10] * 6, prices=[20, 20, 20, 20, 20, 26])
    got = anomalies.price_anomalies(df, *dims(spark)).collect()
    assert [(r.avg_price, r.expected_price, r.z_score) for r in got] == [(Decimal("26.0000"), 21.0, 2.04)]


def test_quartiles_interpolate(spark):
    df = daily(spark, [1, 2, 3, 4])
    r = anomalies.iqr_fences(df).collect()[0]
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence) == (1.75, 3.25, -0.5, 5.5)
