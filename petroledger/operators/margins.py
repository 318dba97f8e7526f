"""Margins at what the litres sold had cost to buy, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petroledger.operators.facts import purchase_lines, sale_lines
from petroledger.operators.rollups import SERIES

_LITRES = "decimal(28,4)"


def _sum(column: str, name: str):
    return F.sum(column).cast(_LITRES).alias(name)


def fifo_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Monthly margin per station and product; the n-th litre sold costs what the n-th litre bought did.

    The litres sold in a month are one unbroken stretch of all litres sold, so its
    cost is the cost of everything bought up to the stretch's end, less that up to
    its start.  Sale lines therefore need no order, only monthly sums.  The delivery
    that a month ends in is found among daily sums first and then among that day's
    deliveries, so no task holds all lines of a station.

    Litres sold beyond those bought have no cost; the month then has no margin.
    """
    sold = (
        sale_lines(sales)
        .filter("litres > 0")
        .groupBy(*SERIES, F.trunc("date", "month").alias("month"))
        .agg(_sum("litres", "litres"), _sum("total", "revenue"))
    )
    by_month = Window.partitionBy(*SERIES).orderBy("month")
    sold = sold.withColumn("until", F.sum("litres").over(by_month).cast(_LITRES))

    bought = purchase_lines(purchases).filter("litres > 0")
    days = bought.groupBy(*SERIES, "date").agg(_sum("litres", "day_litres"), _sum("total", "day_cost"))
    by_day = Window.partitionBy(*SERIES).orderBy("date")
    days = days.select(
        *SERIES,
        F.sum("day_litres").over(by_day).cast(_LITRES).alias("until"),
        F.struct(
            "date",
            (F.sum("day_litres").over(by_day) - F.col("day_litres")).cast(_LITRES).alias("litres_before"),
            (F.sum("day_cost").over(by_day) - F.col("day_cost")).cast(_LITRES).alias("cost_before"),
        ).alias("day"),
        "day_litres",
        "day_cost",
    )
    # The first day by whose end as many litres had been bought as were sold by the month's end.
    series = Window.partitionBy(*SERIES)
    onward = series.orderBy("until", F.col("day").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    ends = (
        sold.unionByName(days, allowMissingColumns=True)
        .withColumn("day", F.first("day", ignorenulls=True).over(onward))
        .withColumn("all_litres", F.coalesce(F.sum("day_litres").over(series), F.lit(0)).cast(_LITRES))
        .withColumn("all_cost", F.coalesce(F.sum("day_cost").over(series), F.lit(0)).cast(_LITRES))
        .filter("month is not null")
        .select(*SERIES, "month", "litres", "revenue", "until", "all_litres", "all_cost", "day.*")
    )

    within_day = Window.partitionBy(*SERIES, "date").orderBy("received_at", "uuid", "line_no")
    deliveries = bought.select(
        *SERIES,
        "date",
        F.col("litres").alias("line_litres"),
        F.col("total").alias("line_cost"),
        F.sum("litres").over(within_day).alias("line_until"),
        (F.sum("total").over(within_day) - F.col("total")).alias("line_cost_before"),
    )
    into_day = F.col("until") - F.col("litres_before")
    into_line = into_day - (F.col("line_until") - F.col("line_litres"))
    reached = (
        ends.filter("date is not null")
        .select(*SERIES, "month", "date", "until", "litres_before", "cost_before")
        .join(deliveries, [*SERIES, "date"])
        .filter((into_line > 0) & (into_day <= F.col("line_until")))
        .select(
            *SERIES,
            "month",
            (F.col("cost_before") + F.col("line_cost_before")).cast(_LITRES).alias("whole"),
            (into_line.cast("double") * F.col("line_cost").cast("double") / F.col("line_litres").cast("double")).alias("part"),
        )
    )
    # Whole deliveries are subtracted as decimals, so long histories lose no precision.
    no_litres = F.lit(0).cast(_LITRES)
    costed = F.least("until", "all_litres")
    whole, part = F.coalesce("whole", "all_cost"), F.coalesce("part", F.lit(0.0))
    months = ends.join(reached, [*SERIES, "month"], "left").select(
        *SERIES,
        "month",
        "litres",
        "revenue",
        (costed - F.lag(costed, 1).over(by_month)).alias("later_litres"),
        costed.alias("first_litres"),
        (whole - F.coalesce(F.lag(whole, 1).over(by_month), no_litres)).cast("double").alias("whole"),
        (part - F.coalesce(F.lag(part, 1).over(by_month), F.lit(0.0))).alias("part"),
    )
    costed, revenue = F.coalesce("later_litres", "first_litres").cast(_LITRES), F.col("revenue").cast("double")
    return (
        months.select(*SERIES, "month", "litres", "revenue", costed.alias("litres_costed"), (F.col("whole") + F.col("part")).alias("cost"))
        .withColumn("cost", F.when(F.col("litres_costed") == 0, 0.0).otherwise(F.col("cost")))
        .withColumn(
            "margin_pct",
            F.when((F.col("litres_costed") == F.col("litres")) & (F.col("revenue") != 0), (revenue - F.col("cost")) / revenue * 100),
        )
    )
