"""Index of the named jobs, for tools that run them by name."""

from __future__ import annotations

from petroledger import jobs

NAMES = [
    "daily_sales_rollup",
    "weekly_purchases_rollup",
    "daily_movements",
    "activity_bounds",
    "active_series",
    "calendar_grid",
    "dense_movements",
    "opening_balance",
    "inventory_ledger",
    "inventory_ledger_movement_days",
    "inventory_alerts",
    "latest_inventory",
    "current_inventory",
    "incremental_refresh",
    "snapshot_drift",
    "daily_series",
    "series_stats",
    "iqr_fences",
    "series_zscore",
    "series_eligibility",
    "volume_anomalies",
    "price_anomalies",
    "anomaly_counts",
    "anomaly_overlay",
    "trailing_totals",
    "executive_summary",
    "sales_today",
    "pending_alerts",
    "alert_response_compliance",
    "active_alert_counts",
    "latest_heartbeat",
    "run_history",
    "monthly_trend",
    "shift_heatmap",
    "product_mix",
    "gross_margin",
    "price_spread",
    "date_dimension",
    "supplier_dimension",
    "customer_dimension",
    "assign_shift",
    "headline_kpis",
    "duplicate_fact_lines",
    "control_reconciliation",
    "late_arrival_dates",
    "invoice_scan",
    "invoice_manifest_scan",
    "invoice_headers",
    "invoice_lines",
    "classify_product",
    "invoice_folder_ingest",
    "invoice_status",
    "invoice_quarantine",
    "invoice_control_rows",
    "sales_facts",
    "purchase_facts",
    "ingest_stats",
    "ingest_error_rate",
    "invoice_dedup",
    "line_validation",
    "forecast_frame",
    "seasonal_features",
    "demand_forecast",
    "forecast_vs_actual",
    "snapshot_upsert",
    "upsert_actions",
    "nightly_refresh",
    "station_stock_level",
    "supplier_weekly_cost",
    "forecast_backtest",
    "analytics_refresh",
    "control_table_repair",
    "customer_segments",
    "dashboard_refresh",
    "date_range_backfill",
    "fact_store_compaction",
    "fifo_margin",
    "forecast_accuracy_history",
    "mispriced_invoice_lines",
    "replenishment_plan",
    "station_benchmark",
    "stockout_spells",
]

QUERIES = {name: getattr(jobs, name) for name in NAMES}
