"""Daily sales and weekly purchase rollups, and daily stock movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroledger.functions.rules import (
    SHIFT_EVENING,
    SHIFT_MORNING,
    SHIFT_NIGHT,
    SUM_DEC,
    mean_half_up,
)
from petroledger.functions.rules import shift_of
from petroledger.operators.facts import latest_lines_in_range

SERIES = ("station_id", "product_id")


def _as_date(value) -> Column | None:
    if value is None:
        return None
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def _shift_litres(shift: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("shift") == shift, F.col("litres"))), F.lit(0)).cast(SUM_DEC)


def daily_sales(sales: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Per station, product and business day: litres, amount, mean unit price,
    line count and litres per shift.  Days without sales have no row."""
    cols = sales.select("uuid", "line_no", "loaded_at", "station_id", "product_id", "issued_at", "litres", "unit_price", "total")
    lines = latest_lines_in_range(cols, lambda df: F.to_date(df["issued_at"]), _as_date(date_from), _as_date(date_to))
    lines = lines.withColumn("date", F.to_date("issued_at")).withColumn("shift", shift_of(F.col("issued_at")))
    return lines.groupBy(*SERIES, "date").agg(
        F.sum("litres").cast(SUM_DEC).alias("litres"),
        F.sum("total").cast(SUM_DEC).alias("amount"),
        mean_half_up(F.sum("unit_price"), F.count(F.lit(1))).alias("avg_price"),
        F.count(F.lit(1)).alias("line_count"),
        _shift_litres(SHIFT_MORNING).alias("litres_morning"),
        _shift_litres(SHIFT_EVENING).alias("litres_evening"),
        _shift_litres(SHIFT_NIGHT).alias("litres_night"),
    )


def week_bounds(date_from=None, date_to=None):
    """Widen optional bounds to whole Monday-Sunday weeks."""
    lo, hi = _as_date(date_from), _as_date(date_to)
    if lo is not None:
        lo = F.trunc(lo, "week")
    if hi is not None:
        hi = F.date_add(F.trunc(hi, "week"), 6)
    return lo, hi


def weekly_purchases(purchases: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Per station, product and Monday-Sunday week: litres, cost, mean unit
    cost and line count.  Bounds are widened to whole weeks, so a week is never
    written from part of its days."""
    cols = purchases.select("uuid", "line_no", "loaded_at", "station_id", "product_id", "received_at", "litres", "unit_cost", "total")
    lo, hi = week_bounds(date_from, date_to)
    lines = latest_lines_in_range(cols, lambda df: F.to_date(df["received_at"]), lo, hi).withColumn("date", F.to_date("received_at"))
    return (
        lines.withColumn("week_start", F.trunc("date", "week"))
        .groupBy(*SERIES, "week_start")
        .agg(
            F.sum("litres").cast(SUM_DEC).alias("litres"),
            F.sum("total").cast(SUM_DEC).alias("cost"),
            mean_half_up(F.sum("unit_cost"), F.count(F.lit(1))).alias("avg_cost"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .select(*SERIES, "week_start", F.date_add("week_start", 6).alias("week_end"), "litres", "cost", "avg_cost", "line_count")
    )


def daily_movements(sales: DataFrame, purchases: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Litres received and sold per station, product and day (all stations).

    Both fact tables are unioned into one shape and aggregated once, so the
    shuffle carries partial sums instead of fact rows.  With bounds, only lines
    whose latest row is dated in range are de-duplicated.
    """
    lo, hi = _as_date(date_from), _as_date(date_to)
    bought = purchases.select("uuid", "line_no", "loaded_at", "station_id", "product_id", "received_at", "litres")
    sold = sales.select("uuid", "line_no", "loaded_at", "station_id", "product_id", "issued_at", "litres")
    ins = latest_lines_in_range(bought, lambda df: F.to_date(df["received_at"]), lo, hi).select(
        *SERIES, F.to_date("received_at").alias("date"), F.col("litres").alias("litres_in"),
        F.lit(None).cast("decimal(18,4)").alias("litres_out"),
    )
    outs = latest_lines_in_range(sold, lambda df: F.to_date(df["issued_at"]), lo, hi).select(
        *SERIES, F.to_date("issued_at").alias("date"), F.lit(None).cast("decimal(18,4)").alias("litres_in"),
        F.col("litres").alias("litres_out"),
    )
    return (
        ins.unionByName(outs)
        .groupBy(*SERIES, "date")
        .agg(
            F.coalesce(F.sum("litres_in"), F.lit(0)).cast(SUM_DEC).alias("litres_in"),
            F.coalesce(F.sum("litres_out"), F.lit(0)).cast(SUM_DEC).alias("litres_out"),
        )
    )


def activity_bounds(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row: first and last business date over both fact tables.

    Fails the job when both tables are empty.  Min and max are taken per table
    first, so each scan reads one column and returns one row.
    """
    s = sales.agg(F.min("issued_at").alias("lo"), F.max("issued_at").alias("hi"))
    p = purchases.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi"))
    both = s.unionByName(p).agg(F.to_date(F.min("lo")).alias("first_date"), F.to_date(F.max("hi")).alias("last_date"))
    return both.select(
        F.when(F.col("first_date").isNull(), F.raise_error(F.lit("no sale or purchase facts: the ledger range is undefined")).cast("date"))
        .otherwise(F.col("first_date"))
        .alias("first_date"),
        F.col("last_date"),
    )
