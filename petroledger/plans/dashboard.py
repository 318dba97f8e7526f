"""One run that rebuilds every table behind the dashboard."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.operators.facts import latest_lines, mark_once
from petroledger.plans import sinks
from petroledger.plans.refresh import logged_step
from petroledger.sources.tables import read_table, table_path

FACTS = ("fuel_sales", "fuel_purchases")
SOURCES = (*FACTS, "fuel_stations", "fuel_products", "stock_snapshots", "alert_acks", "xml_control", "etl_runs")
DATES, FORECAST = "date_dimension", "forecast_vs_actual"


def hold_sources(spark: SparkSession, data_dir: str, held_dir: str, log: str) -> None:
    """Copy the stored tables once, each fact line as its latest-loaded row only, and marked so.

    A table that cannot be read is logged and left out.
    """
    for name in SOURCES:
        try:
            with logged_step(spark, log, f"hold {name}") as rows:
                table = read_table(spark, data_dir, name)
                (mark_once(latest_lines(table)) if name in FACTS else table).write.parquet(table_path(held_dir, name))
                rows.append(read_table(spark, held_dir, name).count())
        except Exception:  # logged with its message; the tables built from it will report the failure
            continue


def days_without_date(spark: SparkSession, base: str) -> int:
    """Days of the stored forecast that the stored date table lacks."""
    dates = spark.read.parquet(f"{base}/{DATES}").select("date")
    return spark.read.parquet(f"{base}/{FORECAST}").select("date").distinct().join(dates, "date", "left_anti").count()


def run_dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str, tables: dict[str, Callable[[SparkSession, str], DataFrame]]
) -> list[tuple[str, int | None]]:
    """Write each of ``tables`` under its name into ``out_dir``; returns (name, rows written).

    All are computed from one copy of the stored tables, so loads that arrive
    meanwhile change none of them; repeated fact lines are dropped once, in the
    copy, which is removed at the end.  A table that fails keeps its earlier
    content and gets None; the others are built all the same.  ``run_log`` gets a
    row per table, with a warning if the date table misses a day of the forecast.
    """
    base = out_dir.rstrip("/")
    log = f"{base}/run_log"
    held = f"{base}/held-{uuid.uuid4().hex}"
    written: dict[str, int | None] = dict.fromkeys(tables)
    try:
        hold_sources(spark, data_dir, held, log)
        # The date table comes last, to be checked against the new forecast.
        for name in sorted(tables, key=lambda n: n == DATES):
            try:
                with logged_step(spark, log, name) as rows:
                    path = f"{base}/{name}"
                    sinks.finish_switches(spark, path)
                    sinks.switch_in(spark, tables[name](spark, held), path, "static", [])
                    rows.append(spark.read.parquet(path).count())
                    if name == DATES and written.get(FORECAST) is not None and (missing := days_without_date(spark, base)):
                        rows.append(f"{missing} forecast days are missing from {DATES}")
                written[name] = rows[0]
            except Exception:  # logged with its message; the next table does not depend on this one
                continue
    finally:
        sinks._remove_own(spark, held)
    return list(written.items())
