"""Reporting tables for the dashboard pages: summary, stock, sales, fuel mix,
profitability, alerts and operations.

Each report aggregates the facts or rollups it needs once; where several
measures come from different tables they are unioned into one shape and
aggregated together instead of joined, so there is one shuffle per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petroledger.functions.rules import (
    DEC,
    SHIFT_EVENING,
    SHIFT_MORNING,
    SHIFT_NIGHT,
    STATUS_NORMAL,
    SUM_DEC,
    div_half_up,
    mean_half_up,
    strip_unicode,
)
from petroledger.operators.rollups import SERIES, _as_date

# Share of failed invoice files tolerated by the ingest target, in percent.
INGEST_ERROR_TARGET_PCT = 5.0
# Days after the last fact date covered by the forecast horizon.
FORECAST_HORIZON_DAYS = 30


def _zero(col: str, dtype: str = SUM_DEC) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def trailing_totals(daily: DataFrame, weekly: DataFrame, as_of) -> DataFrame:
    """Per series: sales of the 31 days from ``as_of - 30`` on (no upper bound),
    purchases of weeks starting from ``as_of - 30`` and the mean daily price
    from ``as_of - 7`` on."""
    as_of = _as_date(as_of)
    d30, d7 = F.date_sub(as_of, 30), F.date_sub(as_of, 7)
    null = F.lit(None)
    sales = daily.filter(F.col("date") >= d30).select(
        *SERIES,
        F.col("litres").alias("l30"),
        F.col("amount").alias("a30"),
        F.col("line_count").alias("n30"),
        F.when(F.col("date") >= d7, F.col("avg_price")).alias("p7"),
        F.when(F.col("date") >= d7, F.lit(1)).alias("c7"),
        null.cast(SUM_DEC).alias("b30"),
        null.cast(SUM_DEC).alias("k30"),
    )
    buys = weekly.filter(F.col("week_start") >= d30).select(
        *SERIES,
        null.cast(SUM_DEC).alias("l30"),
        null.cast(SUM_DEC).alias("a30"),
        null.cast("bigint").alias("n30"),
        null.cast(DEC).alias("p7"),
        null.cast("int").alias("c7"),
        F.col("litres").alias("b30"),
        F.col("cost").alias("k30"),
    )
    return (
        sales.unionByName(buys)
        .groupBy(*SERIES)
        .agg(
            _zero("l30").alias("litres_30d"),
            _zero("a30").alias("amount_30d"),
            F.coalesce(F.sum("n30"), F.lit(0)).cast("bigint").alias("lines_30d"),
            _zero("b30").alias("bought_30d"),
            _zero("k30").alias("cost_30d"),
            F.when(F.sum("c7") > 0, mean_half_up(F.sum("p7"), F.sum("c7"))).alias("price_7d"),
        )
    )


def executive_summary(series: DataFrame, totals: DataFrame, current: DataFrame, stations: DataFrame, products: DataFrame) -> DataFrame:
    """One row per active series: 30-day sales and purchases, current stock and
    status, 7-day mean price, with names.  Missing numbers become 0."""
    return (
        series.select(*SERIES)
        .join(totals, list(SERIES), "left")
        .join(current.select(*SERIES, "closing", "status"), list(SERIES), "left")
        .join(stations.select("station_id", "station_name"), "station_id", "left")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            *SERIES,
            "station_name",
            "product_name",
            F.coalesce("litres_30d", F.lit(0)).cast(SUM_DEC).alias("litres_sold_30d"),
            F.coalesce("amount_30d", F.lit(0)).cast(SUM_DEC).alias("amount_30d"),
            F.coalesce("lines_30d", F.lit(0)).cast("bigint").alias("transactions_30d"),
            F.coalesce("bought_30d", F.lit(0)).cast(SUM_DEC).alias("litres_bought_30d"),
            F.coalesce("cost_30d", F.lit(0)).cast(SUM_DEC).alias("cost_30d"),
            F.coalesce("closing", F.lit(0)).cast(SUM_DEC).alias("current_stock"),
            F.col("status").alias("stock_status"),
            F.coalesce("price_7d", F.lit(0)).cast(DEC).alias("avg_price_7d"),
        )
    )


def sales_on(daily: DataFrame, as_of) -> DataFrame:
    """Sales per station and product on one business day."""
    return daily.filter(F.col("date") == _as_date(as_of)).select(*SERIES, "litres", "amount", "line_count", "avg_price")


def _acks_by_alert(acks: DataFrame) -> DataFrame:
    return acks.groupBy(*SERIES, F.col("alert_date").alias("date")).agg(F.min("acknowledged_at").alias("first_ack"))


def pending_alerts(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """Alerts with no acknowledgement for the same series and day, worst first."""
    keys = acks.select(*SERIES, F.col("alert_date").alias("date"))
    return alerts.join(keys, [*SERIES, "date"], "left_anti").orderBy(F.asc("response_hours"), F.desc("date"), *SERIES)


def alert_response_compliance(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """First acknowledgement of each alert and whether it met the response time.

    An alert is raised at the start of the day after its ledger date."""
    raised = F.date_add("date", 1).cast("timestamp_ntz")
    # Wall-clock difference of two local times, independent of the session zone.
    hours = F.timestamp_diff("MICROSECOND", raised, F.col("first_ack")).cast("double") / 3.6e9
    return (
        alerts.join(_acks_by_alert(acks), [*SERIES, "date"], "left")
        .withColumn("hours_to_ack", hours)
        .select(
            *SERIES,
            "date",
            "severity",
            "response_hours",
            "first_ack",
            "hours_to_ack",
            (F.col("hours_to_ack") <= F.col("response_hours")).alias("met"),
        )
    )


def active_alert_counts(pending: DataFrame) -> DataFrame:
    """Unacknowledged alerts and distinct stations per severity."""
    return pending.groupBy("severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("station_id").alias("stations")
    )


def latest_heartbeat(runs: DataFrame) -> DataFrame:
    """Last run of each process: latest start, ties by the larger run id."""
    pick = F.max_by(F.struct("run_id", "started_at", "ended_at", "status"), F.struct("started_at", "run_id"))
    return runs.groupBy("process").agg(pick.alias("r")).select("process", "r.run_id", "r.started_at", "r.ended_at", "r.status")


def run_history(runs: DataFrame) -> DataFrame:
    """Runs, failures, warnings, crashed runs and durations per process."""
    return runs.groupBy("process").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "error", 1)).alias("errors"),
        F.count(F.when(F.col("status") == "warning", 1)).alias("warnings"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("unfinished"),
        F.avg(F.col("seconds").cast("double")).alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.max("started_at").alias("last_started"),
    )


def monthly_trend(sale_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Litres and money sold against bought per product and calendar month."""
    null = F.lit(None).cast(DEC)
    s = sale_lines.select(
        "product_id", F.trunc("date", "month").alias("month"), F.col("litres").alias("ls"), F.col("total").alias("as_"),
        null.alias("lb"), null.alias("cb"),
    )
    p = purchase_lines.select(
        "product_id", F.trunc("date", "month").alias("month"), null.alias("ls"), null.alias("as_"),
        F.col("litres").alias("lb"), F.col("total").alias("cb"),
    )
    return (
        s.unionByName(p)
        .groupBy("product_id", "month")
        .agg(
            _zero("ls").alias("litres_sold"),
            _zero("as_").alias("amount_sold"),
            _zero("lb").alias("litres_bought"),
            _zero("cb").alias("cost_bought"),
        )
    )


def iso_weekday(date: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(date) + 1).cast("int")


def shift_heatmap(spark: SparkSession, sale_lines: DataFrame) -> DataFrame:
    """Litres sold per weekday and shift; all seven weekdays present."""

    def by_shift(label):
        return F.when(F.col("shift") == label, F.col("litres"))

    sums = sale_lines.select(
        iso_weekday(F.col("date")).alias("weekday"),
        by_shift(SHIFT_MORNING).alias("m"),
        by_shift(SHIFT_EVENING).alias("e"),
        by_shift(SHIFT_NIGHT).alias("n"),
    )
    week = spark.range(1, 8).select(
        F.col("id").cast("int").alias("weekday"), *[F.lit(None).cast(DEC).alias(c) for c in ("m", "e", "n")]
    )
    return (
        sums.unionByName(week)
        .groupBy("weekday")
        .agg(_zero("m").alias("litres_morning"), _zero("e").alias("litres_evening"), _zero("n").alias("litres_night"))
    )


def product_mix(sale_lines: DataFrame) -> DataFrame:
    """Litres share and volume-weighted price per product, per station and chain-wide."""
    per_station = sale_lines.groupBy(*SERIES).agg(F.sum("litres").alias("litres"), F.sum("total").alias("amount"))
    chain = per_station.groupBy("product_id").agg(F.sum("litres").alias("litres"), F.sum("amount").alias("amount"))
    both = per_station.unionByName(chain.withColumn("station_id", F.lit(None).cast("bigint")))
    total = F.sum("litres").over(Window.partitionBy("station_id"))
    return both.select(
        *SERIES,
        F.col("litres").cast(SUM_DEC).alias("litres"),
        (F.try_divide(F.col("litres").cast("double"), total.cast("double")) * 100).alias("share"),
        F.when(F.col("litres") > 0, div_half_up(F.col("amount"), F.col("litres"), 4)).alias("avg_price"),
    )


def _purchase_unit_cost(purchase_lines: DataFrame) -> DataFrame:
    return purchase_lines.groupBy("product_id").agg(F.sum("total").alias("bought_total"), F.sum("litres").alias("bought_litres"))


def gross_margin(sale_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Margin per product: revenue less litres sold at the volume-weighted
    purchase cost (rounded to 4), over revenue."""
    sold = sale_lines.groupBy("product_id").agg(
        F.sum("total").cast(SUM_DEC).alias("revenue"), F.sum("litres").cast(SUM_DEC).alias("litres_sold")
    )
    cost = _purchase_unit_cost(purchase_lines).select(
        "product_id",
        F.when(F.col("bought_litres") > 0, div_half_up(F.col("bought_total"), F.col("bought_litres"), 4)).alias("unit_cost"),
    )
    j = sold.join(cost, "product_id", "left").withColumn(
        "cost_of_sold", (F.col("litres_sold") * F.col("unit_cost")).cast("decimal(38,4)")
    )
    margin = F.when(
        (F.col("revenue") != 0) & F.col("cost_of_sold").isNotNull(),
        div_half_up((F.col("revenue") - F.col("cost_of_sold")) * 100, F.col("revenue"), 2).cast("double"),
    )
    return j.select("product_id", "revenue", "litres_sold", "unit_cost", "cost_of_sold", margin.alias("margin_pct"))


def price_spread(weekly: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """Weekly mean purchase cost beside weekly mean sale price per series."""
    sold = sale_lines.groupBy(*SERIES, F.trunc("date", "week").alias("week_start")).agg(
        mean_half_up(F.sum("unit_price"), F.count(F.lit(1))).alias("avg_price")
    )
    return weekly.select(*SERIES, "week_start", "avg_cost").join(sold, [*SERIES, "week_start"], "inner").select(
        *SERIES, "week_start", "avg_cost", "avg_price", (F.col("avg_price") - F.col("avg_cost")).cast("decimal(19,4)").alias("spread")
    )


def date_dimension(bounds: DataFrame, horizon_days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """Calendar from the first fact date to the last plus the forecast horizon."""
    days = bounds.select(F.explode(F.sequence("first_date", F.date_add("last_date", horizon_days))).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        iso_weekday(d).alias("weekday"),
        F.weekofyear(d).alias("iso_week"),
        F.trunc(d, "week").alias("week_start"),
        F.trunc(d, "month").alias("month_start"),
        F.quarter(d).alias("quarter"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def _party_key(col: str) -> Column:
    return F.upper(strip_unicode(F.col(col)))


def party_dimension(lines: DataFrame, tax_col: str, name_col: str, ts_col: str) -> DataFrame:
    """One row per trading party by normalised tax id.

    ``lines`` holds every stored row with an ``_latest`` flag marking the
    latest-loaded row of each line; counts and names use every row, sums use
    latest rows only.  All measures are hash aggregates, so a hot party (a
    generic customer with a large share of lines) is reduced map-side; the
    distinct invoice count is planned on (party, uuid), spreading the hot
    party over many tasks.  The latest name is picked in two steps: the latest
    timestamp per party (a hash aggregate), then a tie-break among the few
    rows at that timestamp.
    """
    keyed = lines.filter(F.col(tax_col).isNotNull()).withColumn("tax_key", _party_key(tax_col))
    measures = keyed.groupBy("tax_key").agg(
        F.count_distinct("uuid").alias("invoices"),
        F.sum(F.when(F.col("_latest"), F.col("litres"))).cast(SUM_DEC).alias("litres"),
        F.sum(F.when(F.col("_latest"), F.col("total"))).cast(SUM_DEC).alias("amount"),
        F.to_date(F.min(ts_col)).alias("first_date"),
        F.to_date(F.max(ts_col)).alias("last_date"),
    )
    named = keyed.filter(F.col(name_col).isNotNull())
    newest = named.groupBy("tax_key").agg(F.max(ts_col).alias("_ts"))
    at_newest = named.join(newest, (named["tax_key"] == newest["tax_key"]) & (named[ts_col] == newest["_ts"]), "left_semi")
    names = at_newest.groupBy("tax_key").agg(
        F.max_by(F.col(name_col), F.struct("uuid", "line_no", "loaded_at", name_col)).alias("name")
    )
    return measures.join(names, "tax_key", "left").select(
        "tax_key", "name", "invoices", "litres", "amount", "first_date", "last_date"
    )


def supplier_weekly_cost(purchase_lines: DataFrame) -> DataFrame:
    """Per supplier tax id (trimmed, upper-cased), product and Monday week:
    litres, cost, volume-weighted unit cost and deliveries (invoices)."""
    lines = purchase_lines.filter(F.col("supplier_tax_id").isNotNull())
    g = lines.groupBy(_party_key("supplier_tax_id").alias("supplier_tax_id"), "product_id", F.trunc("date", "week").alias("week_start")).agg(
        F.sum("litres").cast(SUM_DEC).alias("litres"),
        F.sum("total").cast(SUM_DEC).alias("cost"),
        F.count_distinct("uuid").alias("deliveries"),
    )
    return g.select(
        "supplier_tax_id", "product_id", "week_start", "litres", "cost",
        F.when(F.col("litres") > 0, div_half_up(F.col("cost"), F.col("litres"), 4)).alias("unit_cost"),
        "deliveries",
    )


def stockout_spells(ledger: DataFrame, acks: DataFrame) -> DataFrame:
    """One row per series and longest unbroken run of days with low or negative stock.

    ``ongoing`` marks runs that last until the ledger's end.  ``days_unnoticed``
    counts from the first day to the first acknowledgement of any alert of the run.
    """
    last = ledger.agg(F.max("date")).first()[0]
    low = ledger.filter(F.col("status") != STATUS_NORMAL).select(*SERIES, "date", "closing")
    # Days of one run share their distance from a plain day count.
    run = F.date_sub("date", F.row_number().over(Window.partitionBy(*SERIES).orderBy("date")))
    spells = low.withColumn("_run", run).groupBy(*SERIES, "_run").agg(
        F.min("date").alias("started"),
        F.max("date").alias("ended"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("closing") < 0).alias("empty_days"),
        F.min("closing").alias("lowest"),
    )
    noticed = (
        low.withColumn("_run", run)
        .join(_acks_by_alert(acks), [*SERIES, "date"])
        .groupBy(*SERIES, "_run")
        .agg(F.min("first_ack").alias("first_ack"))
    )
    return spells.join(noticed, [*SERIES, "_run"], "left").select(
        *SERIES,
        "started",
        "ended",
        "days",
        "empty_days",
        "lowest",
        (F.col("ended") == F.lit(last)).alias("ongoing"),
        "first_ack",
        F.date_diff(F.to_date("first_ack"), "started").cast("bigint").alias("days_unnoticed"),
    )
