"""Daily stock ledger: calendar grid, movements, opening balance and status.

The ledger is computed as a running sum per series (one station and product):
facts are first aggregated to one row per series and day, so the window only
ever sees a bounded calendar per series.  The grid, the daily movements and the
window share one hash partitioning on the series key, so the window adds no
shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroledger.functions.rules import DEC, SUM_DEC, fill_pct, ledger_status
from petroledger.operators.facts import latest_lines
from petroledger.operators.rollups import SERIES, _as_date, activity_bounds, daily_movements

# Stock alert ladder on the unrounded fill level (percent of capacity):
# (severity, action, response hours).  Negative stock is an error whatever the
# capacity; the other levels need a known capacity.
ALERT_ERROR = ("Error", "Alerta urgente", 0)
ALERT_CRITICAL = ("Crítico", "Email + SMS", 4)  # fill in [0, 10)
ALERT_WARNING = ("Advertencia", "Email", 24)  # fill in [10, 15)
ALERT_INFO = ("Información", "Log sistema", 48)  # fill in [15, 20]

LEDGER_COLUMNS = ["station_id", "product_id", "date", "opening", "litres_in", "litres_out", "closing", "fill_pct", "status"]


def active_series(stations: DataFrame, products: DataFrame) -> DataFrame:
    """Every active station paired with every active product, with capacity.

    The active product ids travel as one array value of a scalar subquery, so
    pairing is a per-station explode, not a join.
    """
    ids = products.filter(F.col("active")).agg(F.array_sort(F.collect_set("product_id"))).scalar()
    return stations.filter(F.col("active")).select(
        "station_id",
        F.explode(ids).alias("product_id"),
        F.coalesce(F.col("capacity_litres"), F.lit(0)).cast(DEC).alias("capacity"),
    )


def ledger_range(sales: DataFrame, purchases: DataFrame, date_from=None, date_to=None) -> tuple[Column, Column]:
    """Start and end of the ledger: given bounds, else the activity bounds.

    The activity bounds are two scalars; they are computed once (one small job
    that reads the two date columns) and used as literals, so every later
    filter on them is a constant that reaches the Parquet scans.
    """
    lo, hi = _as_date(date_from), _as_date(date_to)
    if lo is None or hi is None:
        first, last = activity_bounds(sales, purchases).first()
        lo = F.lit(first) if lo is None else lo
        hi = F.lit(last) if hi is None else hi
    return lo, hi


def _days(lo: Column, hi: Column) -> Column:
    """Inclusive day sequence; empty for a reversed range."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def calendar_grid(series: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """One row per series and day from ``lo`` to ``hi``."""
    return series.select(*series.columns, F.explode(_days(lo, hi)).alias("date"))


def dense_movements(grid: DataFrame, movements: DataFrame, partitions: int | None = None) -> DataFrame:
    """Grid left-joined to daily movements, zero where a day has none.

    Both sides are hash-partitioned on the series key; the join and any later
    window over the series reuse that partitioning.
    """
    parts = [partitions] if partitions else []
    g = grid.repartition(*parts, *SERIES)
    m = movements.repartition(*parts, *SERIES)
    return g.join(m, [*SERIES, "date"], "left").select(
        *grid.columns,
        F.coalesce(F.col("litres_in"), F.lit(0)).cast(SUM_DEC).alias("litres_in"),
        F.coalesce(F.col("litres_out"), F.lit(0)).cast(SUM_DEC).alias("litres_out"),
    )


def opening_balance(snapshots: DataFrame, series: DataFrame, start) -> DataFrame:
    """Closing balance of each series' latest snapshot strictly before ``start``.

    One row per series of ``series``; ``opening`` is 0 and ``snapshot_date``
    NULL when the series has no earlier snapshot.
    """
    start = _as_date(start)
    latest = (
        snapshots.filter(F.col("snapshot_date") < start)
        .groupBy(*SERIES)
        .agg(F.max_by(F.struct("snapshot_date", "closing"), "snapshot_date").alias("s"))
    )
    return series.select(*SERIES).join(latest, list(SERIES), "left").select(
        *SERIES,
        F.col("s.snapshot_date").alias("snapshot_date"),
        F.coalesce(F.col("s.closing"), F.lit(0)).cast(DEC).alias("opening"),
    )


def inventory_ledger(
    sales: DataFrame,
    purchases: DataFrame,
    stations: DataFrame,
    products: DataFrame,
    snapshots: DataFrame | None,
    date_from=None,
    date_to=None,
    movement_days_only: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Daily opening, in, out and closing balance per active series.

    The range defaults to the first and last business date over both fact
    tables (all stations).  The first day's opening is the closing of the
    latest stored snapshot before the range (0 without one, or when
    ``snapshots`` is None); each later opening is the previous closing.
    ``movement_days_only`` drops idle days after the running sum, so balances
    on the kept days are unchanged.
    """
    series = active_series(stations, products)
    lo, hi = ledger_range(sales, purchases, date_from, date_to)
    grid = calendar_grid(series, lo, hi)
    if date_from is None and date_to is None:
        # The whole fact period: every line counts, no range pre-filter.
        moves = daily_movements(sales, purchases)
    else:
        moves = daily_movements(sales, purchases, lo, hi)
    dense = dense_movements(grid, moves, partitions)
    if snapshots is not None:
        seed = opening_balance(snapshots, series, lo).select(*SERIES, F.col("opening").alias("seed"))
        dense = dense.join(seed, list(SERIES), "left")
    else:
        dense = dense.withColumn("seed", F.lit(None).cast(DEC))
    running = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = (F.col("litres_in") - F.col("litres_out")).cast("decimal(29,4)")
    ledger = dense.withColumn(
        "closing", (F.coalesce(F.col("seed"), F.lit(0)) + F.sum(net).over(running)).cast(SUM_DEC)
    ).withColumn("opening", (F.col("closing") - F.col("litres_in") + F.col("litres_out")).cast(SUM_DEC))
    ledger = ledger.select(
        *SERIES,
        "date",
        "opening",
        "litres_in",
        "litres_out",
        "closing",
        fill_pct(F.col("closing"), F.col("capacity")).alias("fill_pct"),
        ledger_status(F.col("closing"), F.col("capacity")).alias("status"),
        "capacity",
    )
    if movement_days_only:
        ledger = ledger.filter((F.col("litres_in") + F.col("litres_out")) > 0)
    return ledger


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """The public ledger columns (drops the carried capacity)."""
    return ledger.select(*LEDGER_COLUMNS)


def alert_level(closing: Column, capacity: Column) -> tuple[Column, Column, Column]:
    """Severity, action and response hours of a balance; NULL when no alert is due.

    Comparisons are done multiplicatively, so no rounding enters."""
    known = capacity > 0
    ladder = [
        (closing < 0, ALERT_ERROR),
        (known & (closing * 10 < capacity), ALERT_CRITICAL),
        (known & (closing * 100 < capacity * 15), ALERT_WARNING),
        (known & (closing * 5 <= capacity), ALERT_INFO),
    ]

    def pick(i):
        expr = None
        for cond, spec in ladder:
            v = F.lit(spec[i])
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        return expr

    return pick(0), pick(1), pick(2).cast("int")


def inventory_alerts(ledger: DataFrame) -> DataFrame:
    """Five-level alert per ledger day at or below 20% fill or with negative stock."""
    severity, action, hours = alert_level(F.col("closing"), F.col("capacity"))
    return ledger.select(
        *SERIES, "date", severity.alias("severity"), action.alias("action"), hours.alias("response_hours")
    ).filter(F.col("severity").isNotNull())


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Newest stored snapshot per station and product."""
    return (
        snapshots.groupBy(*SERIES)
        .agg(F.max_by(F.struct("snapshot_date", "closing", "fill_pct", "status"), "snapshot_date").alias("s"))
        .select(*SERIES, "s.snapshot_date", "s.closing", "s.fill_pct", "s.status")
    )


def current_stock(
    sales: DataFrame, purchases: DataFrame, stations: DataFrame, products: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """The last ledger day of every active series: ``date, closing, fill_pct, status, capacity``.

    The balance is the opening balance plus all litres in less all litres out,
    one sum per series, so the days between are never built.
    """
    series = active_series(stations, products)
    lo, hi = ledger_range(sales, purchases)
    columns = ["uuid", "line_no", "loaded_at", *SERIES, "litres"]
    net = "decimal(29,4)"
    moved = (
        latest_lines(purchases.select(*columns))
        .select(*SERIES, F.col("litres").cast(net).alias("net"))
        .unionByName(latest_lines(sales.select(*columns)).select(*SERIES, (-F.col("litres")).cast(net).alias("net")))
        .groupBy(*SERIES)
        .agg(F.sum("net").alias("net"))
    )
    closing = (F.col("opening") + F.coalesce("net", F.lit(0))).cast(SUM_DEC)
    return (
        series.join(opening_balance(snapshots, series, lo), list(SERIES))
        .join(moved, list(SERIES), "left")
        .select(*SERIES, hi.alias("date"), closing.alias("closing"), "capacity")
        .withColumn("fill_pct", fill_pct(F.col("closing"), F.col("capacity")))
        .withColumn("status", ledger_status(F.col("closing"), F.col("capacity")))
    )


def snapshot_drift(ledger_from_facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stored snapshots whose closing differs from a ledger rebuilt from facts."""
    stored = snapshots.select(*SERIES, F.col("snapshot_date").alias("date"), F.col("closing").alias("stored_closing"))
    led = ledger_from_facts.select(*SERIES, "date", F.col("closing").alias("ledger_closing"))
    return (
        stored.join(led, [*SERIES, "date"], "inner")
        .filter(F.col("stored_closing") != F.col("ledger_closing"))
        .dropDuplicates([*SERIES, "date"])
        .select(
            *SERIES,
            "date",
            F.col("stored_closing").cast(DEC),
            F.col("ledger_closing").cast(SUM_DEC),
            (F.col("ledger_closing") - F.col("stored_closing")).cast("decimal(29,4)").alias("difference"),
        )
    )


def station_stock_level(ledger: DataFrame) -> DataFrame:
    """Per active station and ledger day: stock over all its products against
    the station's total capacity, and how many products are below zero."""
    per_day = ledger.groupBy("station_id", "date").agg(
        F.sum("closing").cast(SUM_DEC).alias("closing"),
        F.max("capacity").alias("capacity"),
        F.count(F.when(F.col("closing") < 0, 1)).alias("negative_products"),
    )
    return per_day.select(
        "station_id", "date", "closing", "capacity", fill_pct(F.col("closing"), F.col("capacity")).alias("fill_pct"),
        "negative_products",
    )
