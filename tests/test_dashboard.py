"""The dashboard run: same rows as the single queries, failures kept apart, repeatable."""

import datetime as dt

from petroledger import jobs
from petroledger.operators import facts
from petroledger.plans import dashboard
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_tables_equal_their_queries_and_a_second_run_repeats_nothing(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path)
    names = ["pending_alerts", "shift_heatmap", "headline_kpis", "run_history", "gross_margin"]
    tables = {n: jobs.DASHBOARD_TABLES[n] for n in names}
    first = dashboard.run_dashboard_refresh(spark, d, out, tables)
    assert dashboard.run_dashboard_refresh(spark, d, out, tables) == first
    for name, rows in first:
        stored = spark.read.parquet(f"{out}/{name}")
        assert stored.count() == rows
        assert _rows(stored) == _rows(tables[name](spark, d)), name
    assert not list(tmp_path.glob("held-*"))


def test_a_failing_table_keeps_its_content_and_stops_no_other(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path)

    def days(*numbers):
        return lambda spark, _: spark.createDataFrame([(dt.date(2025, 1, n),) for n in numbers], "date date")

    def broken(spark, _):
        return spark.range(3).selectExpr("raise_error('no such station')")

    tables = {"date_dimension": days(1, 2), "stock": days(5), "forecast_vs_actual": days(1, 2, 3)}
    assert dashboard.run_dashboard_refresh(spark, d, out, tables) == [("date_dimension", 2), ("stock", 1), ("forecast_vs_actual", 3)]
    tables["stock"] = broken
    assert dict(dashboard.run_dashboard_refresh(spark, d, out, tables)) == {"date_dimension": 2, "stock": None, "forecast_vs_actual": 3}
    assert spark.read.parquet(f"{out}/stock").count() == 1
    log = spark.read.parquet(f"{out}/run_log").filter("process not like 'hold %'").orderBy("started_at").collect()
    assert [r.status for r in log if r.process == "stock"] == ["exitoso", "error"]
    assert "no such station" in [r.message for r in log if r.process == "stock"][1]
    assert [(r.status, r.message) for r in log if r.process == "date_dimension"] == [
        ("warning", "1 forecast days are missing from date_dimension")
    ] * 2


def test_repeated_lines_are_dropped_once_for_all_tables(spark, tmp_path):
    d, held = data_dir("sf0.001"), f"{tmp_path}/held"
    dashboard.hold_sources(spark, d, held, f"{tmp_path}/log")
    for name in dashboard.FACTS:
        stored = spark.read.parquet(f"{held}/{name}.parquet")
        assert _rows(stored) == _rows(facts.latest_lines(spark.read.parquet(f"{d}/{name}.parquet")))
        again = facts.latest_lines(stored.select("uuid", "line_no", "loaded_at", "litres"))
        assert "Exchange" not in again._jdf.queryExecution().executedPlan().toString()
    rollup = jobs.daily_sales_rollup(spark, held)
    assert rollup._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert _rows(rollup) == _rows(jobs.daily_sales_rollup(spark, d))
