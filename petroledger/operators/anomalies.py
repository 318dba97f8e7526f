"""Series statistics, volume anomalies and price anomalies.

A series is the daily rollup of one station and product.  Statistics are
window aggregates over the whole series (partitioned by the series key), so
one shuffle brings each series together and every day sees its own series'
mean, deviation and exact quartiles without a join back.  A series holds one
row per calendar day, so each window partition is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petroledger.operators.rollups import SERIES

# Scoring needs at least this many days; forecasting needs FORECAST_MIN_DAYS.
ANOMALY_MIN_DAYS = 30
FORECAST_MIN_DAYS = 60
# Volume anomaly: |z| at or above Z_LIMIT and outside IQR_K x IQR fences.
Z_LIMIT = 2.0
IQR_K = 1.5
# Severity bands on |z|: above 4 extreme, above 3 high, otherwise moderate.
SEVERITY_EXTREME = (4.0, "extrema")
SEVERITY_HIGH = (3.0, "alta")
SEVERITY_MODERATE = "moderada"
# Price anomaly: strictly more than this many deviations from the series mean.
PRICE_SIGMAS = 2.0


def _whole_series() -> Window:
    return Window.partitionBy(*SERIES)


def daily_series(daily: DataFrame) -> DataFrame:
    """Daily sold litres per series as doubles; days without sales absent."""
    return daily.select(*SERIES, "date", F.col("litres").cast("double").alias("litres"))


def series_activity(daily: DataFrame, stations: DataFrame, products: DataFrame) -> DataFrame:
    """Daily rows tagged with whether both station and product are active."""
    st = stations.select("station_id", F.col("active").alias("station_active"))
    pr = products.select("product_id", F.col("active").alias("product_active"))
    return (
        daily.join(st, "station_id", "left")
        .join(pr, "product_id", "left")
        .withColumn("active", F.coalesce(F.col("station_active") & F.col("product_active"), F.lit(False)))
        .drop("station_active", "product_active")
    )


def series_stats(daily: DataFrame) -> DataFrame:
    """Days, mean and sample deviation of daily litres and mean price."""
    litres = F.col("litres").cast("double")
    price = F.col("avg_price").cast("double")
    return daily.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(litres).alias("litres_mean"),
        F.stddev_samp(litres).alias("litres_stddev"),
        F.avg(price).alias("price_mean"),
        F.stddev_samp(price).alias("price_stddev"),
    )


def iqr_fences(daily: DataFrame) -> DataFrame:
    """Exact quartiles of daily litres (linear interpolation) and 1.5 x IQR fences."""
    q = F.percentile(F.col("litres").cast("double"), F.array(F.lit(0.25), F.lit(0.75)))
    return (
        daily.groupBy(*SERIES)
        .agg(q.alias("q"))
        .select(
            *SERIES,
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("q3"),
            (F.col("q")[0] - F.lit(IQR_K) * (F.col("q")[1] - F.col("q")[0])).alias("lower_fence"),
            (F.col("q")[1] + F.lit(IQR_K) * (F.col("q")[1] - F.col("q")[0])).alias("upper_fence"),
        )
    )


def _z(value, mean, sd):
    return F.when(sd.isNotNull() & (sd != 0), (value - mean) / sd)


def series_zscore(daily: DataFrame) -> DataFrame:
    """Each day's litres and mean price standardised against its whole series."""
    w = _whole_series()
    litres = F.col("litres").cast("double")
    price = F.col("avg_price").cast("double")
    return daily.select(
        *SERIES,
        "date",
        _z(litres, F.avg(litres).over(w), F.stddev_samp(litres).over(w)).alias("litres_z"),
        _z(price, F.avg(price).over(w), F.stddev_samp(price).over(w)).alias("price_z"),
    )


def series_eligibility(daily: DataFrame, stations: DataFrame, products: DataFrame) -> DataFrame:
    """Per series: days, spread, activity and whether scoring and forecasting may run."""
    stats = daily.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"), F.stddev_samp(F.col("litres").cast("double")).alias("stddev")
    )
    tagged = series_activity(stats, stations, products)
    return tagged.select(
        *SERIES,
        "days",
        "stddev",
        "active",
        (F.col("active") & (F.col("days") >= ANOMALY_MIN_DAYS) & F.coalesce(F.col("stddev") > 0, F.lit(False))).alias("anomaly_ok"),
        (F.col("active") & (F.col("days") >= FORECAST_MIN_DAYS)).alias("forecast_ok"),
    )


def severity(abs_z) -> F.Column:
    return (
        F.when(abs_z > SEVERITY_EXTREME[0], F.lit(SEVERITY_EXTREME[1]))
        .when(abs_z > SEVERITY_HIGH[0], F.lit(SEVERITY_HIGH[1]))
        .otherwise(F.lit(SEVERITY_MODERATE))
    )


def active_daily(daily: DataFrame, stations: DataFrame, products: DataFrame) -> DataFrame:
    """Daily rows of series whose station and product are both active."""
    return series_activity(daily, stations, products).filter("active").drop("active")


def volume_anomalies(daily: DataFrame, stations: DataFrame, products: DataFrame) -> DataFrame:
    """Days failing both the z-score test and the IQR fence test of their series.

    Statistics cover every day of the series, the candidate included.  Only
    active series with at least 30 days and a positive deviation are scored.
    """
    w = _whole_series()
    litres = F.col("litres").cast("double")
    scored = active_daily(daily, stations, products).select(
        *SERIES,
        "date",
        litres.alias("y"),
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg(litres).over(w).alias("mean"),
        F.stddev_samp(litres).over(w).alias("sd"),
        F.percentile(litres, F.array(F.lit(0.25), F.lit(0.75))).over(w).alias("q"),
    )
    iqr = F.col("q")[1] - F.col("q")[0]
    z = (F.col("y") - F.col("mean")) / F.col("sd")
    flagged = (
        scored.filter((F.col("n") >= ANOMALY_MIN_DAYS) & (F.col("sd") > 0))
        .withColumn("z", z)
        .filter(
            (F.abs("z") >= Z_LIMIT)
            & ((F.col("y") < F.col("q")[0] - F.lit(IQR_K) * iqr) | (F.col("y") > F.col("q")[1] + F.lit(IQR_K) * iqr))
        )
    )
    return flagged.select(
        *SERIES,
        "date",
        F.round("y", 2).alias("litres"),
        F.round("mean", 2).alias("mean"),
        F.round("sd", 2).alias("stddev"),
        F.round("z", 4).alias("z_score"),
        F.when(F.col("z") > 0, F.lit("alta")).otherwise(F.lit("baja")).alias("direction"),
        severity(F.abs("z")).alias("severity"),
    )


def price_anomalies(daily: DataFrame, stations: DataFrame, products: DataFrame) -> DataFrame:
    """Days whose mean price lies strictly more than two deviations from the
    series mean, with names, highest unsigned score first."""
    w = _whole_series()
    price = F.col("avg_price").cast("double")
    scored = daily.select(
        *SERIES, "date", "avg_price", F.avg(price).over(w).alias("m"), F.stddev_samp(price).over(w).alias("s")
    )
    dev = F.abs(F.col("avg_price").cast("double") - F.col("m"))
    hits = scored.filter((F.col("s") > 0) & (dev > F.lit(PRICE_SIGMAS) * F.col("s")))
    return (
        hits.join(stations.select("station_id", "station_name"), "station_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            *SERIES,
            "station_name",
            "product_name",
            "date",
            "avg_price",
            F.round("m", 4).alias("expected_price"),
            F.round(dev / F.col("s"), 2).alias("z_score"),
        )
        .orderBy(F.desc("z_score"), *SERIES, "date")
    )


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Anomalies per series and severity, with per-product and overall totals."""

    def n(label):
        return F.count(F.when(F.col("severity") == label, 1))

    return (
        anomalies.rollup("product_id", "station_id")
        .agg(
            n(SEVERITY_MODERATE).alias("moderate"),
            n(SEVERITY_HIGH[1]).alias("high"),
            n(SEVERITY_EXTREME[1]).alias("extreme"),
            F.count(F.lit(1)).alias("total"),
        )
        .select("station_id", "product_id", "moderate", "high", "extreme", "total")
    )


def anomaly_overlay(daily: DataFrame, anomalies: DataFrame, stations: DataFrame, products: DataFrame) -> DataFrame:
    """Daily litres of each active series beside the anomaly flag and severity."""
    a = anomalies.select(*SERIES, "date", "severity", "z_score", F.lit(True).alias("hit"))
    return (
        active_daily(daily, stations, products)
        .join(a, [*SERIES, "date"], "left")
        .select(*SERIES, "date", "litres", F.coalesce("hit", F.lit(False)).alias("is_anomaly"), "severity", "z_score")
    )
