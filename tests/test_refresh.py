"""Writes: the nightly job, keyed upserts, re-runs and incremental ranges."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from petroledger import jobs
from petroledger.plans import refresh, sinks
from tests.conftest import data_dir

LEDGER_COLS = ["station_id", "product_id", "date", "opening", "litres_in", "litres_out", "closing", "fill_pct", "status"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_nightly_refresh_writes_and_reruns(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = dict(refresh.run_nightly_refresh(spark, d, out, batch_id="b1"))
    expected = {r.step: r.rows for r in jobs.nightly_refresh(spark, d).collect()}
    assert counts == expected
    inv1 = _rows(spark.read.parquet(f"{out}/inventory"), LEDGER_COLS)
    facts1 = spark.read.parquet(f"{out}/sales").count()
    # Replaying the same batch replaces its own rows; the upserts change nothing.
    refresh.run_nightly_refresh(spark, d, out, batch_id="b1")
    assert _rows(spark.read.parquet(f"{out}/inventory"), LEDGER_COLS) == inv1
    assert spark.read.parquet(f"{out}/sales").count() == facts1
    assert spark.read.parquet(f"{out}/run_log").count() == 8
    ctl = spark.read.parquet(f"{out}/control")
    assert ctl.count() == jobs.invoice_control_rows(spark, d).count()


def test_upsert_touches_only_new_months(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    schema = "k string, date date, v int"
    first = spark.createDataFrame([("a", dt.date(2025, 1, 5), 1), ("b", dt.date(2025, 2, 5), 2)], schema)
    sinks.upsert_table(spark, first, out, ["k", "date"], "date")
    new = spark.createDataFrame([("b", dt.date(2025, 2, 5), 3), ("c", dt.date(2025, 2, 6), 4)], schema)
    for _ in range(2):
        sinks.upsert_table(spark, new, out, ["k", "date"], "date")
        got = sorted((r.k, r.v) for r in spark.read.parquet(out).collect())
        assert got == [("a", 1), ("b", 3), ("c", 4)]


def test_adjacent_incremental_runs_equal_one(spark):
    d = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one, two = f"{base}/one", f"{base}/two"
    refresh.run_incremental_refresh(spark, d, one, "2023-01-01")
    full = _rows(spark.read.parquet(f"{one}/inventory"), LEDGER_COLS)
    assert full == _rows(jobs.incremental_refresh(spark, d), LEDGER_COLS)
    # Run from a later start seeded by the rows the first run stored.
    refresh.run_incremental_refresh(spark, d, two, "2023-01-01")
    stored = spark.read.parquet(f"{two}/inventory").select(
        "station_id", "product_id", F.col("date").alias("snapshot_date"), "opening", "litres_in", "litres_out",
        "closing", "fill_pct", "status", F.current_timestamp().alias("computed_at"))
    from petroledger.operators import inventory as inv
    from petroledger.sources.tables import Tables

    t = Tables(spark, d)
    _, hi = inv.ledger_range(t.sales, t.purchases)
    later = inv.ledger_rows(inv.inventory_ledger(t.sales, t.purchases, t.stations, t.products, stored, date_from="2024-06-01", date_to=hi))
    merged = {r[:3]: r for r in full}
    for r in _rows(later, LEDGER_COLS):
        merged[r[:3]] = r
    assert sorted(merged.values()) == full


def test_analytics_refresh_replaces_rescored_series(spark):
    from petroledger.plans.analytics import run_analytics_refresh

    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A stale anomaly on a day of a scored series, as an earlier run could have left it.
    eligible = jobs.series_eligibility(spark, d).filter("anomaly_ok").select("station_id", "product_id").first()
    stale = spark.createDataFrame(
        [(eligible[0], eligible[1], dt.date(1999, 1, 1), 1.0, 1.0, 1.0, 9.0, "alta", "extrema")],
        "station_id bigint, product_id bigint, date date, litres double, mean double, stddev double, z_score double, "
        "direction string, severity string",
    ).withColumn("computed_at", F.current_timestamp())
    stale.write.parquet(f"{out}/anomalies")
    counts = run_analytics_refresh(spark, d, out)
    stored = spark.read.parquet(f"{out}/anomalies")
    assert stored.filter(F.col("date") == dt.date(1999, 1, 1)).count() == 0
    assert stored.count() == counts["anomalies"] == jobs.volume_anomalies(spark, d).count()
    assert spark.read.parquet(f"{out}/alerts").count() == jobs.inventory_alerts(spark, d).count()
    assert counts["forecasts"] == jobs.demand_forecast(spark, d).count()
    if counts["forecasts"]:
        assert spark.read.parquet(f"{out}/forecasts").count() == counts["forecasts"]
    run_analytics_refresh(spark, d, out)
    assert spark.read.parquet(f"{out}/anomalies").count() == counts["anomalies"]


def test_second_night_treats_loaded_files_as_known(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.run_nightly_refresh(spark, d, out, batch_id="n1")
    refresh.run_nightly_refresh(spark, d, out, batch_id="n2")
    status = spark.read.parquet(f"{out}/status")
    first = {r.path: r.status for r in status.filter(F.col("batch_id").cast("string") == "n1").collect()}
    second = {r.path: r.status for r in status.filter(F.col("batch_id").cast("string") == "n2").collect()}
    assert set(first) == set(second)
    for path, st in first.items():
        if st == "procesado":
            assert second[path] == "duplicado", path
    sales = spark.read.parquet(f"{out}/sales")
    assert sales.filter(F.col("batch_id").cast("string") == "n2").count() == 0
    # The rollups and ledger of the second night count the first night's facts once.
    assert spark.read.parquet(f"{out}/control").filter(F.col("batch_id").cast("string") == "n2").count() == 0


def test_second_night_rollups_keep_first_night_facts(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.run_nightly_refresh(spark, d, out, batch_id="n1")
    first = _rows(spark.read.parquet(f"{out}/daily_sales"), ["station_id", "product_id", "date", "litres", "line_count"])
    refresh.run_nightly_refresh(spark, d, out, batch_id="n2")
    second = _rows(spark.read.parquet(f"{out}/daily_sales"), ["station_id", "product_id", "date", "litres", "line_count"])
    assert first == second
