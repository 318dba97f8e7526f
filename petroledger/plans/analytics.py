"""Statistical outputs: anomalies, forecasts and alerts, and a report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.operators import anomalies, forecast, inventory as inv, rollups
from petroledger.operators.rollups import SERIES
from petroledger.plans import sinks
from petroledger.plans.refresh import current_facts, logged_step
from petroledger.session import ensure_checkpoint_dir
from petroledger.sources.tables import Tables

SERIES_DAY = [*SERIES, "date"]
# Failed series that a run-log message names; all of them are in ``forecast_errors``.
SERIES_NAMED = 20


def analytics_report(daily: DataFrame, found: DataFrame, fitted: DataFrame, stations: DataFrame, products: DataFrame) -> DataFrame:
    """One row per active series with sales: its days, anomalies by severity and forecast litres.

    ``found`` are the volume anomalies and ``fitted`` the rows of
    ``forecast.fit_forecasts``.  A series that is too short, or could not be
    fitted, keeps its row without a forecast.
    """
    days = anomalies.active_daily(daily, stations, products).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days"), F.max("date").alias("last_date")
    )
    labels = {"moderate": anomalies.SEVERITY_MODERATE, "high": anomalies.SEVERITY_HIGH[1], "extreme": anomalies.SEVERITY_EXTREME[1]}
    counts = found.groupBy(*SERIES).agg(*[F.count_if(F.col("severity") == label).alias(name) for name, label in labels.items()])
    ahead = fitted.filter(F.col("kind") == forecast.KIND_FORECAST).groupBy(*SERIES).agg(
        F.sum(F.col("predicted").cast("decimal(28,2)")).cast("double").alias("forecast_litres")
    )
    long_enough = F.col("days") >= anomalies.FORECAST_MIN_DAYS
    return (
        days.join(counts, list(SERIES), "left")
        .join(ahead, list(SERIES), "left")
        .select(
            *SERIES,
            "days",
            "last_date",
            *[F.coalesce(name, F.lit(0)).alias(name) for name in labels],
            F.when(long_enough, F.lit(forecast.HORIZON_DAYS)).otherwise(0).cast("bigint").alias("forecast_days"),
            "forecast_litres",
        )
    )


def run_analytics_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Rescore volume anomalies, refit forecasts and refresh stock alerts.

    ``anomalies`` replaces each rescored series whole, so a day that stopped
    being anomalous disappears; ``forecasts`` and ``alerts`` are upserted by
    series and date, and alerts of days that are no longer low go.  Series that
    could not be fitted keep their stored forecast; ``forecast_errors`` names
    them with the reason.  Each model leaves a row in the run log.  The daily
    rollup is computed once and reused.  Facts that nightly runs have loaded
    into ``out_dir`` are included.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    base = out_dir.rstrip("/")
    log = f"{base}/run_log"
    sales, purchases = current_facts(spark, t, base)
    daily = rollups.daily_sales(sales).checkpoint(eager=True)
    eligibility = anomalies.series_eligibility(daily, t.stations, t.products)

    with logged_step(spark, log, "anomalies") as n_anomalies:
        found = anomalies.volume_anomalies(daily, t.stations, t.products)
        scored = eligibility.filter("anomaly_ok")
        n_anomalies.append(sinks.replace_groups(spark, found, scored, f"{base}/anomalies", list(SERIES)))
    with logged_step(spark, log, "forecasts") as n_forecasts:
        fitted = forecast.fit_forecasts(daily, eligibility.filter("forecast_ok")).checkpoint(eager=True)
        good = fitted.filter(F.col("error").isNull()).drop("error")
        failed = fitted.filter(F.col("error").isNotNull()).select(*SERIES, "error")
        n_forecasts.append(sinks.upsert_table(spark, good, f"{base}/forecasts", SERIES_DAY, "date"))
        sinks.finish_switches(spark, f"{base}/forecast_errors")
        sinks.switch_in(spark, failed, f"{base}/forecast_errors", "static", [])
        named = failed.orderBy(*SERIES).limit(SERIES_NAMED).collect()
        if named:
            series = ", ".join(f"{r['station_id']}/{r['product_id']}" for r in named)
            n_forecasts.append(f"{failed.count()} series not fitted (station/product): {series}")
    with logged_step(spark, log, "alerts") as n_alerts:
        ledger = inv.inventory_ledger(sales, purchases, t.stations, t.products, t.snapshots)
        alerts = inv.inventory_alerts(ledger)
        n_alerts.append(sinks.upsert_table(spark, alerts, f"{base}/alerts", SERIES_DAY, "date", recomputed=F.lit(True)))
    return {"anomalies": n_anomalies[0], "forecasts": n_forecasts[0], "alerts": n_alerts[0]}
