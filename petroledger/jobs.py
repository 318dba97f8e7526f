"""Named jobs: each reads the tables of one data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds one
``<table>.parquet`` per stored table, plus keyword parameters with the
business defaults.  They compose the operators of ``petroledger.operators``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.functions.rules import div_half_up
from petroledger.operators import anomalies, facts, forecast, ingest, margins, planning, quality, reports, segments
from petroledger.operators import inventory as inv
from petroledger.operators import rollups
from petroledger.plans import analytics, compaction, dashboard, refresh
from petroledger.session import ensure_checkpoint_dir
from petroledger.sources import invoices
from petroledger.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2025, 11, 15)
DEFAULT_REFRESH_FROM = dt.date(2023, 1, 1)
DEFAULT_BACKFILL = (dt.date(2025, 11, 1), dt.date(2025, 12, 31))
DEFAULT_LATE_SINCE = dt.datetime(2025, 10, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- rollups


def daily_sales_rollup(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Per series and day: litres, amount, mean price, line count, litres per shift."""
    t = Tables(spark, data_dir)
    return rollups.daily_sales(t.sales, date_from, date_to)


def weekly_purchases_rollup(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Per series and Monday-Sunday week: litres, cost, mean cost, line count."""
    t = Tables(spark, data_dir)
    return rollups.weekly_purchases(t.purchases, date_from, date_to)


def daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres in and out per station, product and day."""
    t = Tables(spark, data_dir)
    return rollups.daily_movements(t.sales, t.purchases)


def activity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last business date over both fact tables."""
    t = Tables(spark, data_dir)
    return rollups.activity_bounds(t.sales, t.purchases)


# ---------------------------------------------------------------- ledger


def active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active station x active product pairs with capacity."""
    t = Tables(spark, data_dir)
    return inv.active_series(t.stations, t.products)


def calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the fact period for every active series."""
    t = Tables(spark, data_dir)
    lo, hi = inv.ledger_range(t.sales, t.purchases)
    return inv.calendar_grid(inv.active_series(t.stations, t.products), lo, hi).select("station_id", "product_id", "date")


def dense_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar grid with daily movements, zero when absent."""
    t = Tables(spark, data_dir)
    lo, hi = inv.ledger_range(t.sales, t.purchases)
    grid = inv.calendar_grid(inv.active_series(t.stations, t.products), lo, hi).select("station_id", "product_id", "date")
    moves = rollups.daily_movements(t.sales, t.purchases).filter((F.col("date") >= lo) & (F.col("date") <= hi))
    return inv.dense_movements(grid, moves)


def opening_balance(spark: SparkSession, data_dir: str, start_date=DEFAULT_REFRESH_FROM) -> DataFrame:
    """Stored closing balance in force just before ``start_date`` per active series."""
    t = Tables(spark, data_dir)
    return inv.opening_balance(t.snapshots, inv.active_series(t.stations, t.products), start_date)


def _ledger(spark, data_dir, **kw) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv.inventory_ledger(t.sales, t.purchases, t.stations, t.products, t.snapshots, **kw)


def inventory_ledger(spark: SparkSession, data_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Daily stock ledger of every active series over the whole fact period."""
    return inv.ledger_rows(_ledger(spark, data_dir, date_from=date_from, date_to=date_to))


def inventory_ledger_movement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock ledger restricted to days with movement."""
    return inv.ledger_rows(_ledger(spark, data_dir, movement_days_only=True))


def inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-level stock alerts over the ledger."""
    return inv.inventory_alerts(_ledger(spark, data_dir))


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored snapshot per station and product."""
    return inv.latest_snapshot(Tables(spark, data_dir).snapshots)


def _current_stock(t: Tables) -> DataFrame:
    return inv.current_stock(t.sales, t.purchases, t.stations, t.products, t.snapshots)


def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ledger stock, fill level and status with names."""
    t = Tables(spark, data_dir)
    return (
        _current_stock(t)
        .join(t.stations.select("station_id", "station_name"), "station_id")
        .join(t.products.select("product_id", "product_name"), "product_id")
        .select("station_id", "product_id", "station_name", "product_name", "date", "closing", "fill_pct", "status")
    )


def incremental_refresh(spark: SparkSession, data_dir: str, from_date=DEFAULT_REFRESH_FROM) -> DataFrame:
    """Ledger from ``from_date`` to the last fact date, seeded by the stored balance."""
    t = Tables(spark, data_dir)
    _, hi = inv.ledger_range(t.sales, t.purchases)
    return inv.ledger_rows(_ledger(spark, data_dir, date_from=from_date, date_to=hi))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshots whose closing differs from the ledger rebuilt from facts."""
    t = Tables(spark, data_dir)
    ledger = inv.inventory_ledger(t.sales, t.purchases, t.stations, t.products, None)
    return inv.snapshot_drift(ledger, t.snapshots)


# ---------------------------------------------------------------- anomalies


def _daily(spark, data_dir) -> DataFrame:
    return rollups.daily_sales(Tables(spark, data_dir).sales)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All daily sold-litre series in one scan, ordered by date."""
    return anomalies.daily_series(_daily(spark, data_dir)).orderBy("station_id", "product_id", "date")


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of daily litres and mean price per series."""
    return anomalies.series_stats(_daily(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of daily litres and 1.5 x IQR fences per series."""
    return anomalies.iqr_fences(_daily(spark, data_dir))


def series_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's litres and price standardised against its series."""
    return anomalies.series_zscore(_daily(spark, data_dir))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, spread and eligibility for scoring and forecasting per series."""
    t = Tables(spark, data_dir)
    return anomalies.series_eligibility(_daily(spark, data_dir), t.stations, t.products)


def _volume_anomalies(spark, data_dir) -> DataFrame:
    t = Tables(spark, data_dir)
    return anomalies.volume_anomalies(_daily(spark, data_dir), t.stations, t.products)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days failing both the z-score and the IQR fence test of their active series."""
    return _volume_anomalies(spark, data_dir)


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose mean price is more than two deviations from the series mean."""
    t = Tables(spark, data_dir)
    return anomalies.price_anomalies(_daily(spark, data_dir), t.stations, t.products)


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume anomalies per series and severity with product and overall totals."""
    return anomalies.anomaly_counts(_volume_anomalies(spark, data_dir))


def anomaly_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily litres of active series with the anomaly flag beside them."""
    t = Tables(spark, data_dir)
    daily = _daily(spark, data_dir)
    return anomalies.anomaly_overlay(daily, anomalies.volume_anomalies(daily, t.stations, t.products), t.stations, t.products)


# ---------------------------------------------------------------- reports


def _sale_lines(spark, data_dir) -> DataFrame:
    return facts.sale_lines(Tables(spark, data_dir).sales)


def _purchase_lines(spark, data_dir) -> DataFrame:
    return facts.purchase_lines(Tables(spark, data_dir).purchases)


def _weekly(spark, data_dir) -> DataFrame:
    return rollups.weekly_purchases(Tables(spark, data_dir).purchases)


def _trailing(spark, data_dir, as_of) -> DataFrame:
    t = Tables(spark, data_dir)
    start = F.date_sub(F.lit(as_of).cast("date"), 30)
    daily = rollups.daily_sales(t.sales, date_from=start)
    weekly = rollups.weekly_purchases(t.purchases, date_from=start)
    return reports.trailing_totals(daily, weekly, as_of)


def trailing_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """30-day sales and purchases and 7-day mean price per series as of a date."""
    return _trailing(spark, data_dir, as_of)


def executive_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per active series: 30-day totals, current stock and status, 7-day price."""
    t = Tables(spark, data_dir)
    totals = _trailing(spark, data_dir, as_of)
    return reports.executive_summary(
        inv.active_series(t.stations, t.products), totals, _current_stock(t), t.stations, t.products
    )


def sales_today(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales per station and product on one business day."""
    return reports.sales_on(rollups.daily_sales(Tables(spark, data_dir).sales, as_of, as_of), as_of)


def pending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock alerts nobody has acknowledged, worst first."""
    t = Tables(spark, data_dir)
    return reports.pending_alerts(inv.inventory_alerts(_ledger(spark, data_dir)), t.alert_acks)


def alert_response_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """First acknowledgement of each alert against its response time."""
    t = Tables(spark, data_dir)
    return reports.alert_response_compliance(inv.inventory_alerts(_ledger(spark, data_dir)), t.alert_acks)


def active_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unacknowledged alerts per severity."""
    return reports.active_alert_counts(pending_alerts(spark, data_dir))


def latest_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last run of each batch process."""
    return reports.latest_heartbeat(Tables(spark, data_dir).etl_runs)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures, warnings, crashes and durations per process."""
    return reports.run_history(Tables(spark, data_dir).etl_runs)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly litres and money sold against bought per product."""
    return reports.monthly_trend(_sale_lines(spark, data_dir), _purchase_lines(spark, data_dir))


def shift_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres sold by weekday and shift."""
    return reports.shift_heatmap(spark, _sale_lines(spark, data_dir))


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litre share and mean price per product, per station and chain-wide."""
    return reports.product_mix(_sale_lines(spark, data_dir))


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin per product at the volume-weighted purchase cost."""
    return reports.gross_margin(_sale_lines(spark, data_dir), _purchase_lines(spark, data_dir))


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean purchase cost beside weekly mean sale price per series."""
    return reports.price_spread(_weekly(spark, data_dir), _sale_lines(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar from the first fact date through the forecast horizon."""
    t = Tables(spark, data_dir)
    return reports.date_dimension(rollups.activity_bounds(t.sales, t.purchases))


def supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per supplier tax id: latest name, first and last delivery, invoices, litres."""
    rows = facts.flag_latest(Tables(spark, data_dir).purchases)
    dim = reports.party_dimension(rows, "supplier_tax_id", "supplier_name", "received_at")
    return dim.select(
        F.col("tax_key").alias("supplier_tax_id"),
        "name",
        F.col("first_date").alias("first_received"),
        F.col("last_date").alias("last_received"),
        "invoices",
        "litres",
    )


def customer_dimension(spark: SparkSession, data_dir: str, min_invoices: int = 10) -> DataFrame:
    """One row per customer tax id with a frequent-customer flag."""
    rows = facts.flag_latest(Tables(spark, data_dir).sales)
    dim = reports.party_dimension(rows, "customer_tax_id", "customer_name", "issued_at")
    return dim.select(
        F.col("tax_key").alias("customer_tax_id"),
        "name",
        "invoices",
        "litres",
        "amount",
        "first_date",
        "last_date",
        (F.col("invoices") >= min_invoices).alias("frequent"),
    )


def assign_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business date and shift of each stored sale line."""
    return _sale_lines(spark, data_dir).select("uuid", "line_no", "date", "shift")


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of six headline figures for the summary page."""
    t = Tables(spark, data_dir)
    sold = _sale_lines(spark, data_dir)
    bought = _purchase_lines(spark, data_dir)
    by_product = sold.groupBy("product_id").agg(F.sum("litres").alias("ls"), F.sum("total").alias("rev"))
    cost = bought.groupBy("product_id").agg(F.sum("total").alias("bt"), F.sum("litres").alias("bl"))
    priced = by_product.join(cost, "product_id", "left").select(
        "ls",
        "rev",
        F.when(F.col("bl") > 0, F.col("ls") * F.col("bt") / F.col("bl")).otherwise(F.lit(0)).alias("cos"),
    )
    totals = priced.agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(28,4)").alias("sales_amount"),
        F.coalesce(F.sum("ls"), F.lit(0)).cast("decimal(28,4)").alias("litres_sold"),
        F.sum("cos").alias("cos"),
    )
    margin = F.when(
        F.col("sales_amount") != 0,
        div_half_up((F.col("sales_amount") - F.col("cos")) * 100, F.col("sales_amount"), 2).cast("double"),
    )
    kpis = totals.select("sales_amount", "litres_sold", margin.alias("gross_margin_pct"))
    n_anomalies = _volume_anomalies(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    n_invoices = t.xml_control.agg(F.count_distinct("uuid")).scalar()
    # The ledger has one row per active series and day of the fact period.
    lo, hi = inv.ledger_range(t.sales, t.purchases)
    n_series = inv.active_series(t.stations, t.products).agg(F.count(F.lit(1))).scalar()
    n_snapshots = n_series * (F.date_diff(hi, lo) + 1)
    return kpis.select(
        "*",
        n_anomalies.alias("anomalies"),
        n_invoices.alias("invoices"),
        n_snapshots.alias("snapshots"),
    )


# ---------------------------------------------------------------- data quality


def duplicate_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines stored more than once, exact copies told from conflicting ones."""
    t = Tables(spark, data_dir)
    return quality.duplicate_fact_lines(t.sales, t.purchases)


def control_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose facts and control rows disagree."""
    t = Tables(spark, data_dir)
    return quality.control_reconciliation(t.xml_control, t.sales, t.purchases)


def late_arrival_dates(spark: SparkSession, data_dir: str, since=DEFAULT_LATE_SINCE) -> DataFrame:
    """Per series, the earliest business date touched by facts loaded since an instant."""
    t = Tables(spark, data_dir)
    return quality.late_arrival_dates(t.sales, t.purchases, since)


# ---------------------------------------------------------------- invoice ingest

def _batch(spark, data_dir, order=None) -> DataFrame:
    t = Tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    return ingest.evaluate_batch(
        t.invoice_files, t.inbox_folders, t.products, [t.xml_control, t.sales, t.purchases], order,
        materialize=lambda df: df.checkpoint(eager=True),
    )


def _headers(spark, data_dir) -> DataFrame:
    t = Tables(spark, data_dir)
    return invoices.invoice_headers(invoices.parse_invoices(invoices.manifest_scan(t.invoice_files, t.inbox_folders)))


def invoice_scan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Invoice files directly inside one folder (default: the busiest sales inbox)."""
    t = Tables(spark, data_dir)
    if folder is None:
        folder = invoices.busiest_folder(t.invoice_files, t.inbox_folders)
    return invoices.invoice_scan(t.invoice_files, folder)


def invoice_manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of all manifest folders, tagged with kind and station."""
    t = Tables(spark, data_dir)
    return invoices.manifest_scan(t.invoice_files, t.inbox_folders).select(
        "path", "folder", "kind", "station_id", "size_bytes"
    )


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed header of each scanned invoice."""
    return _headers(spark, data_dir).select(*invoices.HEADER_COLUMNS)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Concepto of each well-formed scanned invoice."""
    return ingest.invoice_lines(_headers(spark, data_dir), Tables(spark, data_dir).products)


def classify_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of each distinct line description."""
    return ingest.classify_descriptions(_headers(spark, data_dir))


def invoice_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, UUID and accepted-line count of every file in the manifest folders."""
    return ingest.ingest_result(_batch(spark, data_dir))


def invoice_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and first failing check per file."""
    return ingest.status_report(_batch(spark, data_dir))


def invoice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed files with reason and bytes."""
    return ingest.quarantine(_batch(spark, data_dir))


def invoice_control_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control row per processed file."""
    return ingest.control_rows(_batch(spark, data_dir))


def sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale facts of the processed sale invoices."""
    return ingest.sales_facts(_batch(spark, data_dir))


def purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase facts of the processed purchase invoices."""
    return ingest.purchase_facts(_batch(spark, data_dir))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed, duplicate and error files per folder."""
    return ingest.ingest_stats(_batch(spark, data_dir))


def ingest_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-file share per folder and overall against the 5% target."""
    return ingest.ingest_error_rate(_batch(spark, data_dir))


def invoice_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each invoice's UUID was loaded before or held by an earlier file."""
    return ingest.dedup_report(_batch(spark, data_dir))


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject reason of each line of a processed file."""
    return ingest.line_validation(_batch(spark, data_dir))


# ---------------------------------------------------------------- forecast


def _eligible(spark, data_dir, daily) -> DataFrame:
    t = Tables(spark, data_dir)
    return anomalies.series_eligibility(daily, t.stations, t.products).filter("forecast_ok")


def forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed days plus the 30 days after the last one, per forecastable series."""
    daily = _daily(spark, data_dir)
    return forecast.forecast_frame(daily, _eligible(spark, data_dir, daily))


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly, weekly and 30.5-day Fourier terms of every forecast-frame date."""
    return forecast.seasonal_features(forecast_frame(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted history and 30-day forecast with an 80% interval per series."""
    daily = _daily(spark, data_dir)
    return forecast.demand_forecast(daily, _eligible(spark, data_dir, daily))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed litres beside the fitted value, band and forecast days."""
    daily = _daily(spark, data_dir)
    return forecast.forecast_vs_actual(forecast.demand_forecast(daily, _eligible(spark, data_dir, daily)), daily)


# ---------------------------------------------------------------- refresh and upserts


def _refreshed_ledger(spark, data_dir, from_date=DEFAULT_REFRESH_FROM) -> DataFrame:
    t = Tables(spark, data_dir)
    _, hi = inv.ledger_range(t.sales, t.purchases)
    return inv.inventory_ledger(t.sales, t.purchases, t.stations, t.products, t.snapshots, date_from=from_date, date_to=hi)


def snapshot_upsert(spark: SparkSession, data_dir: str, from_date=DEFAULT_REFRESH_FROM) -> DataFrame:
    """Stored snapshots merged with the ledger recomputed from ``from_date``."""
    return refresh.snapshot_upsert(Tables(spark, data_dir).snapshots, _refreshed_ledger(spark, data_dir, from_date))


def upsert_actions(spark: SparkSession, data_dir: str, from_date=DEFAULT_REFRESH_FROM) -> DataFrame:
    """Inserted or updated, per key of the ledger upsert."""
    return refresh.snapshot_upsert_actions(Tables(spark, data_dir).snapshots, _refreshed_ledger(spark, data_dir, from_date))


def nightly_refresh(spark: SparkSession, data_dir: str, ingest: bool = True) -> DataFrame:
    """Rows produced by each step of the nightly job (ingest, rollups, ledger).

    The checked invoice batch is checkpointed once, so the later steps reuse it.
    """
    ensure_checkpoint_dir(spark)
    outputs = refresh.refresh_outputs(Tables(spark, data_dir), ingest, materialize=lambda df: df.checkpoint(eager=True))
    return refresh.step_counts(spark, outputs)


def _facts_with_inbox(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Stored facts and the accepted lines of the inbox, whose files are parsed once."""
    ensure_checkpoint_dir(t.spark)
    return refresh.with_new_facts(t, refresh.check_inbox(t, materialize=lambda df: df.checkpoint(eager=True)))


def date_range_backfill(
    spark: SparkSession,
    data_dir: str,
    date_from=DEFAULT_BACKFILL[0],
    date_to=DEFAULT_BACKFILL[1],
    movement_only: bool = False,
) -> DataFrame:
    """Stock ledger of a closed date range over stored and newly arrived facts.

    ``refresh.run_nightly_refresh`` writes the same range with its rollups."""
    t = Tables(spark, data_dir)
    steps = refresh.rollup_outputs(
        t, *_facts_with_inbox(t), date_from=date_from, date_to=date_to, movement_days_only=movement_only
    )
    return inv.ledger_rows(steps[refresh.STEP_INVENTORY])


def analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies and forecast of every active series over stored and newly arrived sales."""
    t = Tables(spark, data_dir)
    daily = rollups.daily_sales(_facts_with_inbox(t)[0]).checkpoint(eager=True)
    found = anomalies.volume_anomalies(daily, t.stations, t.products)
    fitted = forecast.fit_forecasts(daily, _eligible(spark, data_dir, daily))
    return analytics.analytics_report(daily, found, fitted, t.stations, t.products)


# ---------------------------------------------------------------- further views


def station_stock_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-wide stock per day against the station's total capacity."""
    return inv.station_stock_level(_ledger(spark, data_dir))


def supplier_weekly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly litres, cost and unit cost per supplier and product."""
    return reports.supplier_weekly_cost(_purchase_lines(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out forecast accuracy per series against a seasonal-naive forecast."""
    t = Tables(spark, data_dir)
    return forecast.forecast_backtest(_daily(spark, data_dir), t.stations, t.products)


# ---------------------------------------------------------------- planning and comparison


def forecast_accuracy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month, the error of the forecast stored a month earlier."""
    return planning.forecast_accuracy_history(Tables(spark, data_dir).stored_forecasts, _daily(spark, data_dir))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each active series runs low or dry by the stored forecast, and how much to order."""
    t = Tables(spark, data_dir)
    return planning.replenishment_plan(_current_stock(t), t.stored_forecasts)


def station_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, share, rank and price of each station against the chain."""
    return planning.station_benchmark(_sale_lines(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str, k: int = segments.SEGMENTS) -> DataFrame:
    """Customers grouped by how recently, how often and how much they buy."""
    return segments.customer_segments(customer_dimension(spark, data_dir), k)


def _new_store(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def fact_store_compaction(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rewrite both fact tables with every line once and report what each month kept.

    ``store`` keeps the rewritten tables; by default it is a new folder in the checkpoint folder.
    """
    t = Tables(spark, data_dir)
    return compaction.compact_facts(spark, t.sales, t.purchases, store or _new_store(spark, "facts"))


def fifo_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gross margin per station and product at first-in-first-out purchase cost."""
    t = Tables(spark, data_dir)
    return margins.fifo_margin(t.sales, t.purchases)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of low or negative stock, and when it was first acknowledged."""
    return reports.stockout_spells(_ledger(spark, data_dir), Tables(spark, data_dir).alert_acks)


def mispriced_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines billed far from the usual price of their station and product."""
    return quality.mispriced_lines(_sale_lines(spark, data_dir))


def control_table_repair(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write one right control row per stored invoice, and tell what was wrong with the old ones.

    ``store`` keeps the repaired table; by default it is a new folder in the checkpoint folder.
    """
    t = Tables(spark, data_dir)
    return compaction.repair_control(spark, t.xml_control, t.sales, t.purchases, store or _new_store(spark, "control"))


# The tables behind the dashboard's pages.
DASHBOARD_TABLES = {
    "headline_kpis": headline_kpis,
    "executive_summary": executive_summary,
    "monthly_trend": monthly_trend,
    "active_alert_counts": active_alert_counts,
    "daily_sales_rollup": daily_sales_rollup,
    "shift_heatmap": shift_heatmap,
    "product_mix": product_mix,
    "inventory_ledger": inventory_ledger,
    "current_inventory": current_inventory,
    "gross_margin": gross_margin,
    "price_spread": price_spread,
    "pending_alerts": pending_alerts,
    "run_history": run_history,
    "forecast_vs_actual": forecast_vs_actual,
    "anomaly_counts": anomaly_counts,
    "anomaly_overlay": anomaly_overlay,
    "date_dimension": date_dimension,
}


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild every dashboard table from one state of the stored tables, and report their rows.

    ``out_dir`` keeps the tables; by default it is a new folder in the checkpoint folder.
    """
    written = dashboard.run_dashboard_refresh(spark, data_dir, out_dir or _new_store(spark, "dashboard"), DASHBOARD_TABLES)
    return spark.createDataFrame(written, "name string, rows bigint")
