"""Write jobs over loaded facts, interrupted nights, and invoice encodings."""

import tempfile

import pytest
from pyspark.sql import functions as F

from petroledger.operators import ingest, reports
from petroledger.plans import refresh, sinks
from petroledger.sources import invoices
from petroledger.sources.tables import Tables
from tests.conftest import data_dir


def _litres(spark, out):
    return spark.read.parquet(f"{out}/inventory").agg(F.sum("litres_out")).first()[0]


def test_incremental_run_keeps_facts_of_the_night(spark):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.run_nightly_refresh(spark, d, out, batch_id="007")
    before = _litres(spark, out)
    refresh.run_incremental_refresh(spark, d, out, "2025-10-01")
    assert _litres(spark, out) == before
    # Run again, the numeric-looking batch still leaves out its own rows.
    refresh.run_nightly_refresh(spark, d, out, batch_id="007")
    assert _litres(spark, out) == before


def test_interrupted_night_is_loaded_by_the_next(spark, monkeypatch):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    append = sinks.append_batch

    def fail_at_control(df, path, *args):
        if path.endswith("/control"):
            raise RuntimeError("stopped")
        append(df, path, *args)

    monkeypatch.setattr(sinks, "append_batch", fail_at_control)
    with pytest.raises(RuntimeError):
        refresh.run_nightly_refresh(spark, d, out, batch_id="first")
    log = spark.read.parquet(f"{out}/run_log").collect()
    assert [(r.process, r.status, r.message) for r in log] == [("ingest", "error", "stopped")]
    monkeypatch.undo()
    refresh.run_nightly_refresh(spark, d, out, batch_id="second")
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.run_nightly_refresh(spark, d, whole, batch_id="only")
    assert _litres(spark, out) == _litres(spark, whole)
    assert spark.read.parquet(f"{out}/control").count() == spark.read.parquet(f"{whole}/control").count()


@pytest.mark.parametrize("encoding, codec", [
    ("windows-1252", "cp1252"), ("ISO-8859-15", "iso8859-15"), ("UTF-16", "utf-16"), ("ISO-8859-1", "latin-1"),
])
def test_declared_encodings(spark, encoding, codec):
    # Made up for the test: a long declaration and characters that tell the encodings apart.
    text = f"<?xml version='1.0'{' ' * 300}encoding='{encoding}'?><a>ñ" + ("€" if encoding != "ISO-8859-1" else "é") + "</a>"
    row = spark.createDataFrame([(bytearray(text.encode(codec)),)], "content binary")
    decoded, ok = invoices.decode_content(F.col("content"))
    assert tuple(row.select(decoded, ok).first()) == (text, True)


def test_repeated_product_name_takes_the_smallest_id(spark):
    products = spark.createDataFrame([(7, "Regular"), (3, "Regular"), (9, "Other")], "product_id long, product_name string")
    assert spark.range(1).select(ingest.product_ids(products)).first()[0] == {"Regular": 3}


def test_margin_is_rounded_once(spark):
    sold = spark.createDataFrame([(1, "100000000.0000", "1.0000")], "product_id long, total string, litres string")
    bought = spark.createDataFrame([(1, "415000.0004", "1.0000")], "product_id long, total string, litres string")
    typed = [d.select("product_id", *[F.col(c).cast("decimal(18,4)").alias(c) for c in ("total", "litres")]) for d in (sold, bought)]
    assert reports.gross_margin(*typed).first().margin_pct == 99.58


def test_folder_of_any_storage_scheme(spark):
    paths = ["file:/in/a/x.xml", "file:///in/a/x.xml", "hdfs://name:8020/in/a/x.xml"]
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select(invoices.parent_folder(F.col("path"))).collect()
    assert {r[0] for r in rows} == {"/in/a/"}


def test_upsert_removes_recomputed_days_without_rows(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"

    def rows(*days):
        return spark.createDataFrame([(d, i) for i, d in enumerate(days)], "d string, v int").select(F.to_date("d").alias("date"), "v")

    sinks.upsert_table(spark, rows("2025-01-01", "2025-01-02", "2025-02-01", "2025-03-01"), path, ["date"], "date")
    # 2 January and the whole of February have no facts any more.
    later = F.col("date").between("2025-01-02", "2025-02-28")
    sinks.upsert_table(spark, rows("2025-01-03"), path, ["date"], "date", recomputed=later)
    assert sorted(str(r.date) for r in spark.read.parquet(path).collect()) == ["2025-01-01", "2025-01-03", "2025-03-01"]


def test_ranged_night_changes_only_its_range(spark):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.run_nightly_refresh(spark, d, out, batch_id="all")
    keys = ["station_id", "product_id", "date", "closing"]
    before = {tuple(r) for r in spark.read.parquet(f"{out}/inventory").select(*keys).collect()}
    counts = dict(refresh.run_nightly_refresh(
        spark, d, out, ingest_files=False, date_from="2025-06-02", date_to="2025-06-08", movement_days_only=True))
    table = spark.read.parquet(f"{out}/inventory")
    assert {tuple(r) for r in table.select(*keys).collect()} == before
    latest = table.agg(F.max("computed_at")).first()[0]
    daily = spark.read.parquet(f"{out}/daily_sales")
    newest = daily.filter(F.col("computed_at") > F.lit(daily.agg(F.min("computed_at")).first()[0]))
    assert latest is not None
    assert 0 < newest.count() == counts["daily_sales"]
    assert newest.filter(~F.col("date").between("2025-06-02", "2025-06-08")).count() == 0


def _table(spark, *days):
    return spark.createDataFrame([(d, i) for i, d in enumerate(days)], "d string, v int").select(F.to_date("d").alias("date"), "v")


def test_upsert_empties_a_range_without_any_new_row(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    sinks.upsert_table(spark, _table(spark, "2025-01-01", "2025-02-01"), path, ["date"], "date")
    sinks.upsert_table(spark, _table(spark), path, ["date"], "date", recomputed=F.col("date") >= "2025-02-01")
    assert [str(r.date) for r in spark.read.parquet(path).collect()] == ["2025-01-01"]


def test_stopped_table_switch_is_finished_by_the_next_write(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    sinks.upsert_table(spark, _table(spark, "2025-01-01", "2025-02-01"), path, ["date"], "date")

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "_overwrite_from", stop)
    with pytest.raises(RuntimeError):
        sinks.upsert_table(spark, _table(spark, "2025-01-02"), path, ["date"], "date")
    monkeypatch.undo()
    for _ in range(2):
        sinks.upsert_table(spark, _table(spark, "2025-03-01"), path, ["date"], "date")
        got = sorted(str(r.date) for r in spark.read.parquet(path).collect())
        assert got == ["2025-01-01", "2025-01-02", "2025-02-01", "2025-03-01"]


def test_failed_ingest_is_logged_and_the_rest_can_go_on(spark, monkeypatch):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stop(*args, **kwargs):
        raise RuntimeError("inbox unreadable")

    monkeypatch.setattr(ingest, "evaluate_batch", stop)
    with pytest.raises(RuntimeError):
        refresh.run_nightly_refresh(spark, d, out)
    assert [(r.process, r.status, r.message) for r in spark.read.parquet(f"{out}/run_log").collect()] == [
        ("ingest", "error", "inbox unreadable")
    ]
    counts = refresh.run_nightly_refresh(spark, d, out, continue_on_error=True)
    assert [step for step, _ in counts] == ["daily_sales", "weekly_purchases", "inventory"]
    log = spark.read.parquet(f"{out}/run_log")
    assert log.count() == 5 and log.filter("status = 'error'").count() == 2


def test_uuid_index_gives_the_same_rows_without_reading_facts(spark):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, d)
    by_tables = refresh.check_inbox(t)
    for batch_id in ("one", "one", "two"):
        known = refresh.known_uuids(spark, t, out, batch_id)
        files = known._jdf.queryExecution().optimizedPlan().toString() + "".join(known.inputFiles())
        assert "fuel_sales" not in files and "fuel_purchases" not in files
        checked = refresh.check_inbox(t, [known])
        counts = {r.status: r["count"] for r in checked.groupBy("status").count().collect()}
        if batch_id == "one":
            assert {tuple(r) for r in ingest.ingest_result(checked).collect()} == {
                tuple(r) for r in ingest.ingest_result(by_tables).collect()
            }
            refresh._write_batch(checked.checkpoint(), out, batch_id)
        else:  # the first batch's invoices are known by now
            assert "procesado" not in counts


def test_alerts_of_days_that_are_no_longer_low_go(spark):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.run_nightly_refresh(spark, d, out, batch_id="b")
    alerts = spark.read.parquet(f"{out}/alerts")
    before = alerts.drop("computed_at").collect()
    # Made up for the test: an alert on a day whose balance is not low.
    extra = alerts.limit(1).drop("month", "computed_at").withColumn("station_id", F.lit(-1).cast("bigint"))
    sinks.upsert_table(spark, extra, f"{out}/alerts", refresh.LEDGER_KEYS, "date")
    refresh.run_nightly_refresh(spark, d, out, ingest_files=False)
    assert sorted(map(str, spark.read.parquet(f"{out}/alerts").drop("computed_at").collect())) == sorted(map(str, before))
