"""Nightly and incremental refresh: ingest, rollups and ledger, with upserts.

``refresh_outputs`` describes every step as DataFrames (nothing is written);
``run_nightly_refresh`` and ``run_incremental_refresh`` write them into a
folder of stored tables.  Steps that read facts see the stored facts plus the
lines loaded by the ingest step of the same run.  Every step, failed ones
included, leaves a row in the run log.
"""

from __future__ import annotations

import datetime as dt
import socket
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.functions.rules import SUM_DEC
from petroledger.operators import ingest, inventory as inv, rollups
from petroledger.plans import sinks, uuid_index
from petroledger.session import ensure_checkpoint_dir
from petroledger.sources.tables import Tables

STEP_INGEST = "ingest"
STEP_DAILY = "daily_sales"
STEP_WEEKLY = "weekly_purchases"
STEP_INVENTORY = "inventory"

SNAPSHOT_KEYS = ["station_id", "product_id", "snapshot_date"]
LEDGER_KEYS = ["station_id", "product_id", "date"]
WEEKLY_KEYS = ["station_id", "product_id", "week_start"]


def stored_as_ledger(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots in the ledger's column layout."""
    return snapshots.select(
        "station_id",
        "product_id",
        F.col("snapshot_date").alias("date"),
        F.col("opening").cast(SUM_DEC),
        F.col("litres_in").cast(SUM_DEC),
        F.col("litres_out").cast(SUM_DEC),
        F.col("closing").cast(SUM_DEC),
        F.col("fill_pct").cast("decimal(18,2)"),
        "status",
    )


def snapshot_upsert(snapshots: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Stored snapshots merged with freshly computed ledger rows by series and date."""
    return sinks.merge_keyed(stored_as_ledger(snapshots), inv.ledger_rows(new_ledger), LEDGER_KEYS)


def snapshot_upsert_actions(snapshots: DataFrame, new_ledger: DataFrame) -> DataFrame:
    return sinks.upsert_actions(stored_as_ledger(snapshots), inv.ledger_rows(new_ledger), LEDGER_KEYS)


SALE_COLUMNS = [
    "uuid", "line_no", "station_id", "product_id", "issued_at", "litres", "unit_price", "subtotal", "total",
    "customer_tax_id", "customer_name", "loaded_at",
]
PURCHASE_COLUMNS = [
    "uuid", "line_no", "station_id", "product_id", "received_at", "litres", "unit_cost", "subtotal", "total",
    "supplier_tax_id", "supplier_name", "loaded_at",
]


def _stamped(df: DataFrame, columns: list[str]) -> DataFrame:
    if "loaded_at" not in df.columns:
        df = df.withColumn("loaded_at", F.current_timestamp())
    return df.select(*columns)


def _all_facts(stored: DataFrame, extra: list[DataFrame], columns: list[str]) -> DataFrame:
    out = stored.select(*columns)
    for df in extra:
        out = out.unionByName(_stamped(df, columns))
    return out


def check_inbox(t: Tables, known: list[DataFrame] | None = None, materialize=None) -> DataFrame:
    """The inbox's files, parsed and checked against the ``known`` UUIDs (default: the stored tables')."""
    if known is None:
        known = [t.xml_control.select("uuid"), t.sales.select("uuid"), t.purchases.select("uuid")]
    batch = ingest.evaluate_batch(t.invoice_files, t.inbox_folders, t.products, known, materialize=materialize)
    return batch if materialize is None else materialize(batch)


def rollup_outputs(
    t: Tables,
    sales: DataFrame,
    purchases: DataFrame,
    date_from=None,
    date_to=None,
    balances: DataFrame | None = None,
    movement_days_only: bool = False,
) -> dict[str, DataFrame]:
    """Rollups and ledger over the given facts, in run order.

    The ledger opens from ``balances`` (default: the stored snapshots).
    """
    return {
        STEP_DAILY: rollups.daily_sales(sales, date_from, date_to),
        STEP_WEEKLY: rollups.weekly_purchases(purchases, date_from, date_to),
        STEP_INVENTORY: inv.inventory_ledger(
            sales, purchases, t.stations, t.products, t.snapshots if balances is None else balances,
            date_from=date_from, date_to=date_to, movement_days_only=movement_days_only,
        ),
    }


def with_new_facts(
    t: Tables, batch: DataFrame | None, sales: list[DataFrame] = (), purchases: list[DataFrame] = ()
) -> tuple[DataFrame, DataFrame]:
    """Stored facts, the given ones of earlier runs, and the accepted lines of ``batch``."""
    new_sales, new_purchases = ([], []) if batch is None else ([ingest.sales_facts(batch)], [ingest.purchase_facts(batch)])
    return (
        _all_facts(t.sales, [*sales, *new_sales], SALE_COLUMNS),
        _all_facts(t.purchases, [*purchases, *new_purchases], PURCHASE_COLUMNS),
    )


def refresh_outputs(t: Tables, ingest_files: bool = True, materialize=None, **ranges) -> dict[str, DataFrame]:
    """Every step of the refresh as a DataFrame, in run order.

    ``materialize`` (e.g. a checkpoint) is applied to the parsed files and to the
    checked batch, so every later step reuses one copy instead of parsing the
    files again.  ``ranges`` are those of ``rollup_outputs``.
    """
    batch = check_inbox(t, materialize=materialize) if ingest_files else None
    steps = rollup_outputs(t, *with_new_facts(t, batch), **ranges)
    return steps if batch is None else {STEP_INGEST: batch, **steps}


def step_counts(spark: SparkSession, outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per step with the number of rows it produced (files read for ingest)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), "rows") for step, df in outputs.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _batches(spark: SparkSession, path: str) -> DataFrame | None:
    """A table of batches with ``batch_id`` as text, also where it looks like a number."""
    if not sinks._exists(spark, path):
        return None
    fields = [f"`{f.name}` {'string' if f.name == 'batch_id' else f.dataType.simpleString()}" for f in spark.read.parquet(path).schema]
    return spark.read.schema(", ".join(fields)).parquet(path)


def loaded_facts(spark: SparkSession, out_dir: str, batch_id: str | None = None) -> tuple[list[DataFrame], list[DataFrame], list[DataFrame]]:
    """(UUID columns, sales, purchases) written by earlier nightly runs.

    A batch counts once its control rows, which are written last, are there;
    facts of an interrupted batch are ignored, so running the night again loads
    its files.  ``batch_id`` leaves out the batch that is being run again.
    """
    base = out_dir.rstrip("/")
    control = _batches(spark, f"{base}/control")
    if control is None:
        return [], [], []
    if batch_id is not None:
        control = control.filter(F.col("batch_id") != batch_id)
    committed = control.select("batch_id").distinct()
    facts = [
        [] if rows is None else [rows.join(committed, "batch_id", "left_semi")]
        for rows in (_batches(spark, f"{base}/{name}") for name in ("sales", "purchases"))
    ]
    return [rows.select("uuid") for rows in (control, *facts[0], *facts[1])], *facts


def current_facts(spark: SparkSession, t: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """All sales and purchases: the stored ones and those that nightly runs have loaded."""
    _, sales, purchases = loaded_facts(spark, out_dir)
    return _all_facts(t.sales, sales, SALE_COLUMNS), _all_facts(t.purchases, purchases, PURCHASE_COLUMNS)


def maintained_balances(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Closing balances by series and ``snapshot_date``: the maintained ledger's
    where it has the day, else those of the stored snapshots."""
    columns = ["station_id", "product_id", "snapshot_date", "closing"]
    snapshots = t.snapshots.select(*columns)
    path = f"{out_dir.rstrip('/')}/inventory"
    if not sinks._exists(spark, path):
        return snapshots
    ledger = spark.read.parquet(path).withColumnRenamed("date", "snapshot_date").select(*columns)
    return sinks.merge_keyed(snapshots, ledger, SNAPSHOT_KEYS)


RUN_LOG = (
    "run_id bigint, process string, node string, started_at timestamp_ntz, ended_at timestamp_ntz, seconds bigint, "
    "status string, rows_written bigint, message string"
)


@contextmanager
def logged_step(spark: SparkSession, path: str, step: str):
    """Append a run-log row when the step ends, with its error if it fails.

    The step puts its row count into the list it is given, and a warning behind
    it if there is one.
    """
    started, rows, status, message = dt.datetime.now(), [], "exitoso", None
    try:
        yield rows
        if len(rows) > 1:
            status, message = "warning", rows[1][:2000]
    except Exception as error:
        status, message = "error", str(error)[:2000]
        raise
    finally:
        ended = dt.datetime.now()
        entry = (
            int(started.timestamp() * 1_000_000), step, socket.gethostname(), started, ended,
            round((ended - started).total_seconds()), status, rows[0] if rows else None, message,
        )
        spark.createDataFrame([entry], RUN_LOG).write.mode("append").parquet(path)


def _in_range(column: str, date_from, date_to) -> Column:
    """Whether a stored row's date lies in the range; a missing bound leaves it open."""
    inside = F.lit(True)
    if date_from is not None:
        inside = inside & (F.col(column) >= F.lit(date_from).cast("date"))
    if date_to is not None:
        inside = inside & (F.col(column) <= F.lit(date_to).cast("date"))
    return inside


def _upsert_rollup(spark: SparkSession, step: str, df: DataFrame, base: str, date_from=None, date_to=None) -> int:
    """Replace the recomputed days or weeks of a rollup table, those without facts by now included."""
    if step == STEP_DAILY:
        return sinks.upsert_table(
            spark, df, f"{base}/daily_sales", LEDGER_KEYS, "date", recomputed=_in_range("date", date_from, date_to)
        )
    weeks = _in_range("week_start", *rollups.week_bounds(date_from, date_to))
    return sinks.upsert_table(spark, df, f"{base}/weekly_purchases", WEEKLY_KEYS, "week_start", recomputed=weeks)


def run_nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    ingest_files: bool = True,
    batch_id: str | None = None,
    date_from=None,
    date_to=None,
    movement_days_only: bool = False,
    continue_on_error: bool = False,
) -> list[tuple[str, int]]:
    """Run the nightly job, writing into ``out_dir``:

    ``sales`` and ``purchases`` (new facts, per month and batch), ``control``,
    ``quarantine`` and ``status`` (per batch), then upserts of ``daily_sales``,
    ``weekly_purchases`` and ``inventory``, and one ``run_log`` row per step.
    An error in one file never fails the job.  A failing step stops it, unless
    ``continue_on_error`` is set: then the later steps run all the same, over
    the facts that are there.  Returns the rows of each step that succeeded.

    With ``date_from`` or ``date_to`` (both included) only the rollups and
    ledger rows of that range change; with ``movement_days_only`` idle days get
    no new ledger row.
    """
    t = Tables(spark, data_dir)
    batch_id = batch_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = out_dir.rstrip("/")
    _, sales, purchases = loaded_facts(spark, base, batch_id)
    ensure_checkpoint_dir(spark)
    counts: list[tuple[str, int]] = []

    def run(step: str, work) -> None:
        try:
            with logged_step(spark, f"{base}/run_log", step) as rows:
                rows.append(work())
            counts.append((step, rows[0]))
        except Exception:
            if not continue_on_error:
                raise

    batch = None

    def load() -> int:
        nonlocal batch
        # The checked batch is written once to the checkpoint folder: the writes
        # and the later steps reuse it, and a lost executor does not re-parse
        # the files.
        checked = check_inbox(t, [known_uuids(spark, t, base, batch_id)], lambda df: df.checkpoint(eager=True))
        _write_batch(checked, base, batch_id)
        batch = checked
        return checked.count()

    if ingest_files:
        run(STEP_INGEST, load)
    steps = rollup_outputs(
        t, *with_new_facts(t, batch, sales, purchases), date_from=date_from, date_to=date_to,
        balances=None if date_from is None else maintained_balances(spark, t, base), movement_days_only=movement_days_only,
    )
    for step, df in steps.items():
        run(step, lambda: _write_step(spark, step, df, base, date_from, date_to, movement_days_only))
    return counts


def known_uuids(spark: SparkSession, t: Tables, base: str, batch_id: str | None = None) -> DataFrame:
    """UUIDs of the stored tables and of committed batches other than ``batch_id``, from the index."""
    tables = [rows for name in ("control", "sales", "purchases") if (rows := _batches(spark, f"{base}/{name}")) is not None]
    control = _batches(spark, f"{base}/control")
    committed = None if control is None else control.select("batch_id").distinct()
    return uuid_index.loaded_uuids(spark, base, [t.xml_control, t.sales, t.purchases], tables, committed, batch_id)


def _write_batch(batch: DataFrame, base: str, batch_id: str) -> None:
    stamp = F.current_timestamp()
    control = ingest.control_rows(batch)
    sinks.append_batch(ingest.sales_facts(batch).withColumn("loaded_at", stamp), f"{base}/sales", batch_id, "date")
    sinks.append_batch(ingest.purchase_facts(batch).withColumn("loaded_at", stamp), f"{base}/purchases", batch_id, "date")
    sinks.append_batch(ingest.quarantine(batch), f"{base}/quarantine", batch_id)
    sinks.append_batch(ingest.status_report(batch), f"{base}/status", batch_id)
    uuid_index.add_batch(control, base, batch_id)
    # Last: these rows commit the batch.
    sinks.append_batch(control, f"{base}/control", batch_id)


def _write_step(spark: SparkSession, step: str, df: DataFrame, base: str, date_from, date_to, movement_days_only: bool) -> int:
    if step in (STEP_DAILY, STEP_WEEKLY):
        return _upsert_rollup(spark, step, df, base, date_from, date_to)
    # With movement days only, the other days were not looked at and keep their alerts.
    recomputed = None if movement_days_only else _in_range("date", date_from, date_to)
    return _upsert_ledger(spark, df, base, recomputed)


def _upsert_ledger(spark: SparkSession, ledger: DataFrame, base: str, recomputed: Column | None) -> int:
    """Store ledger rows and their alerts; alerts of ``recomputed`` days that are no longer low go."""
    ledger = ledger.checkpoint(eager=True)
    sinks.upsert_table(spark, inv.inventory_alerts(ledger), f"{base}/alerts", LEDGER_KEYS, "date", recomputed=recomputed)
    return sinks.upsert_table(spark, inv.ledger_rows(ledger), f"{base}/inventory", LEDGER_KEYS, "date")


def run_incremental_refresh(spark: SparkSession, data_dir: str, out_dir: str, from_date) -> int:
    """Recompute from ``from_date`` onward and upsert: daily sales for whole
    days, weekly purchases widened to whole weeks, ledger rows through the last
    fact date.  Facts are the stored ones and those that nightly runs have
    loaded; the seed is the maintained ledger's balance before ``from_date``."""
    t = Tables(spark, data_dir)
    base = out_dir.rstrip("/")
    sales, purchases = current_facts(spark, t, base)
    _upsert_rollup(spark, STEP_DAILY, rollups.daily_sales(sales, from_date), base, from_date)
    _upsert_rollup(spark, STEP_WEEKLY, rollups.weekly_purchases(purchases, from_date), base, from_date)
    _, hi = inv.ledger_range(sales, purchases)
    stored = f"{base}/inventory"
    if sinks._exists(spark, stored):
        # Recompute through the last stored date too, so no later stored day
        # keeps a balance that the new facts have changed.
        last_stored = spark.read.parquet(stored).agg(F.max("date")).first()[0]
        if last_stored is not None:
            hi = F.greatest(hi, F.lit(last_stored))
    balances = maintained_balances(spark, t, base)
    ledger = inv.inventory_ledger(sales, purchases, t.stations, t.products, balances, date_from=from_date, date_to=hi)
    return _upsert_ledger(spark, ledger, base, _in_range("date", from_date, None))
