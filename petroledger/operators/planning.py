"""Planning on stored forecasts, and comparison of the stations.

Stored forecasts keep every run, so each use first chooses which run speaks for
a day: the latest one among those made early enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroledger.functions.rules import LOW_STOCK_DIVISOR, SUM_DEC
from petroledger.operators.forecast import KIND_FORECAST
from petroledger.operators.rollups import SERIES

# Stock to order up to, as a share of the capacity.
REORDER_LEVEL = "0.2"


def latest_forecast(forecasts: DataFrame, made_in_time: Column) -> DataFrame:
    """One forecast per series and day: the latest computed among those ``made_in_time``.

    Fitted history is left out and repeated rows count once.
    """
    newest = Window.partitionBy(*SERIES, "forecast_date").orderBy(F.desc("computed_at"))
    return (
        forecasts.filter((F.col("kind") == KIND_FORECAST) & made_in_time)
        .withColumn("_rank", F.row_number().over(newest))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def forecast_accuracy_history(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Error of the forecast made in the month before, per series and month.

    Days without sales are not scored.  ``inside_pct`` counts only days whose
    interval is stored; measures without any such day, or without litres, are NULL.
    """
    month_before = F.add_months(F.trunc("forecast_date", "month"), -1)
    chosen = latest_forecast(forecasts, F.trunc("made_on", "month") == month_before)
    scored = chosen.withColumnRenamed("forecast_date", "date").join(daily.select(*SERIES, "date", "litres"), [*SERIES, "date"])
    error = F.abs(F.col("litres_predicted") - F.col("litres"))
    banded = F.col("litres_low").isNotNull() & F.col("litres_high").isNotNull()
    inside = banded & F.col("litres").between(F.col("litres_low"), F.col("litres_high"))
    sums = scored.groupBy(*SERIES, F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("litres").cast(SUM_DEC).alias("litres"),
        F.sum("litres_predicted").cast(SUM_DEC).alias("predicted"),
        F.sum(error).cast("double").alias("_error"),
        F.count_if(inside).alias("_inside"),
        F.count_if(banded).alias("_banded"),
    )
    return sums.select(
        *SERIES,
        "month",
        "days",
        "litres",
        "predicted",
        (F.col("_error") / F.col("days")).alias("mean_abs_error"),
        (F.try_divide("_error", F.col("litres").cast("double")) * 100).alias("error_pct"),
        (F.try_divide("_inside", "_banded") * 100).alias("inside_pct"),
    )


def replenishment_plan(current: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Days on which each series falls low or runs dry, and the litres to order.

    ``current`` has the stock of each series as of its ``date``.  The stock is
    projected forward by the forecasts known on that date; deliveries under way
    are ignored.  Series without a forecast keep their row.
    """
    stock = current.select(*SERIES, F.col("date").alias("as_of"), F.col("closing").alias("stock"), "capacity")
    known = forecasts.join(stock, list(SERIES)).filter(F.col("forecast_date") > F.col("as_of"))
    so_far = Window.partitionBy(*SERIES).orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    projected = latest_forecast(known, F.col("made_on") <= F.col("as_of")).withColumn(
        "left", F.col("stock") - F.sum("litres_predicted").over(so_far)
    )
    low = (F.col("capacity") > 0) & (F.col("left") * LOW_STOCK_DIVISOR < F.col("capacity"))
    ahead = projected.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("days_covered"),
        F.sum("litres_predicted").cast(SUM_DEC).alias("demand"),
        F.min(F.when(low, F.col("forecast_date"))).alias("low_on"),
        F.min(F.when(F.col("left") < 0, F.col("forecast_date"))).alias("runs_out_on"),
    )
    plan = stock.join(ahead, list(SERIES), "left").na.fill(0, ["days_covered"])
    plan = plan.withColumn("demand", F.coalesce("demand", F.lit(0)).cast(SUM_DEC))
    missing = F.col("capacity") * F.lit(REORDER_LEVEL).cast("decimal(2,1)") - (F.col("stock") - F.col("demand"))
    to_order = F.when(F.col("capacity") > 0, F.greatest(F.round(missing, 4), F.lit(0).cast(SUM_DEC)))
    return plan.select(
        *SERIES, "as_of", "stock", "days_covered", "demand", "low_on", "runs_out_on", to_order.cast(SUM_DEC).alias("litres_to_order")
    )


def station_benchmark(sale_lines: DataFrame) -> DataFrame:
    """Each station's month against all stations selling the same product.

    Lines are summed per series and month before anything is compared, so a
    comparison sees one row per station.  Stations with equal litres share a rank.
    """
    monthly = sale_lines.groupBy(*SERIES, F.trunc("date", "month").alias("month")).agg(
        F.sum("litres").cast(SUM_DEC).alias("litres"), F.sum("total").cast(SUM_DEC).alias("amount")
    )
    year_before = monthly.select(
        *SERIES, F.add_months("month", 12).alias("month"), F.col("litres").alias("litres_year_before")
    )
    chain = Window.partitionBy("product_id", "month")
    litres, amount = F.col("litres").cast("double"), F.col("amount").cast("double")
    chain_litres = F.sum("litres").over(chain).cast("double")
    compared = monthly.select(
        *SERIES,
        "month",
        "litres",
        "amount",
        (F.try_divide(litres, chain_litres) * 100).alias("share_pct"),
        F.rank().over(chain.orderBy(F.desc("litres"))).cast("bigint").alias("litres_rank"),
        F.try_divide(amount, litres).alias("price"),
        F.try_divide(F.sum("amount").over(chain).cast("double"), chain_litres).alias("chain_price"),
    )
    return compared.join(year_before, [*SERIES, "month"], "left")
