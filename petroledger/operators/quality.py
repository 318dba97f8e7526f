"""Data-quality checks over the stored facts and control rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroledger.operators.facts import latest_lines
from petroledger.operators.rollups import SERIES

KIND_SALE = "venta"
KIND_PURCHASE = "compra"


def _duplicates(facts: DataFrame, kind: str) -> DataFrame:
    """Repeated line keys of one fact table.

    Keys that repeat are found first with a hash aggregate over the key
    columns only; whole rows are compared just for those keys, so the
    sort-based struct comparison never sees the (much larger) rest.
    """
    repeated = facts.groupBy("uuid", "line_no").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    rows = facts.join(repeated.select("uuid", "line_no"), ["uuid", "line_no"], "left_semi")
    payload = F.struct(*[F.col(c) for c in facts.columns if c != "loaded_at"])
    return (
        rows.groupBy("uuid", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(payload).alias("lo"),
            F.max(payload).alias("hi"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .select(
            F.lit(kind).alias("fact"),
            "uuid",
            "line_no",
            "copies",
            F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
            "first_loaded",
            "last_loaded",
        )
    )


def duplicate_fact_lines(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Fact lines stored more than once, telling exact copies from conflicting ones.

    A line's copies are identical when the smallest and largest rows (over all
    columns but ``loaded_at``) are equal, NULLs equal to NULLs.
    """
    return _duplicates(sales, KIND_SALE).unionByName(_duplicates(purchases, KIND_PURCHASE))


def control_reconciliation(control: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Invoices whose facts and control rows disagree.

    Facts and control rows are unioned into one shape keyed by UUID and
    aggregated once.
    """
    null_int = F.lit(None).cast("int")
    null_long = F.lit(None).cast("bigint")
    facts = (
        sales.select("uuid", "line_no")
        .unionByName(purchases.select("uuid", "line_no"))
        .select("uuid", "line_no", null_int.alias("ctl"), null_long.alias("lc"))
    )
    ctl = control.select("uuid", null_int.alias("line_no"), F.lit(1).alias("ctl"), F.col("line_count").alias("lc"))
    agg = facts.unionByName(ctl).groupBy("uuid").agg(
        F.count_distinct("line_no").alias("fact_lines"),
        F.coalesce(F.sum("ctl"), F.lit(0)).cast("bigint").alias("control_rows"),
        F.max("lc").alias("control_lines"),
    )
    issue = (
        F.when(F.col("control_rows") == 0, F.lit("missing_control"))
        .when(F.col("control_rows") > 1, F.lit("repeated_control"))
        .when(F.col("control_lines") != F.col("fact_lines"), F.lit("count_mismatch"))
    )
    return agg.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def late_arrival_dates(sales: DataFrame, purchases: DataFrame, since) -> DataFrame:
    """Per series, the earliest business date touched by lines loaded since an instant.

    Filtering on ``loaded_at`` before de-duplication is exact: a line whose
    latest row is at or after ``since`` keeps that row, and a line whose latest
    row is earlier has no row left.  The filter reaches the Parquet scan.
    """
    since_ts = F.lit(since).cast("timestamp")
    # The calendar date of the instant, in UTC, whatever the session zone.
    cut = F.to_date(F.to_utc_timestamp(since_ts, F.current_timezone()))
    s = latest_lines(
        sales.filter(F.col("loaded_at") >= since_ts).select("uuid", "line_no", "loaded_at", *SERIES, "issued_at")
    ).select(*SERIES, F.to_date("issued_at").alias("date"))
    p = latest_lines(
        purchases.filter(F.col("loaded_at") >= since_ts).select("uuid", "line_no", "loaded_at", *SERIES, "received_at")
    ).select(*SERIES, F.to_date("received_at").alias("date"))
    return (
        s.unionByName(p)
        .groupBy(*SERIES)
        .agg(
            F.min("date").alias("recompute_from"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("date") < cut, 1)).alias("late_lines"),
        )
    )


# A price is out of line when it lies this many deviations from the mean and
# outside the quartile fences; a series needs so many lines to tell.
PRICE_DEVIATIONS = 2.0
PRICE_FENCE = 1.5
PRICE_MIN_LINES = 30


def mispriced_lines(sale_lines: DataFrame) -> DataFrame:
    """Sale lines billed far from the usual price of their station and product.

    The usual price is the median over all lines, and ``excess`` the money
    billed above it.  Statistics are one aggregate per series, so the lines of a
    busy station are never gathered.
    """
    price = F.col("unit_price").cast("double")
    stats = sale_lines.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(price).alias("mean"),
        F.stddev_samp(price).alias("sd"),
        F.percentile(price, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    ).filter((F.col("n") >= PRICE_MIN_LINES) & (F.col("sd") > 0))
    fence = PRICE_FENCE * (F.col("q")[2] - F.col("q")[0])
    far = F.abs(price - F.col("mean")) >= PRICE_DEVIATIONS * F.col("sd")
    outside = (price < F.col("q")[0] - fence) | (price > F.col("q")[2] + fence)
    return sale_lines.join(stats, list(SERIES)).filter(far & outside).select(
        "uuid",
        "line_no",
        *SERIES,
        "issued_at",
        "customer_tax_id",
        "litres",
        "unit_price",
        F.col("q")[1].alias("usual_price"),
        ((price - F.col("mean")) / F.col("sd")).alias("z_score"),
        (F.col("total").cast("double") - F.col("litres").cast("double") * F.col("q")[1]).alias("excess"),
    )


def repaired_control(control: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """One right control row per UUID of the three tables, and what was done to get it.

    Kind and station are those of the earliest-loaded fact line, or of the
    earliest control row of an invoice without lines.  ``action`` is ``added``,
    ``merged`` (several rows), ``corrected`` or ``kept``.
    """
    parts = [
        rows.select("uuid", "line_no", F.lit(kind).alias("kind"), "station_id", "loaded_at", F.lit(None).cast("bigint").alias("stored_count"))
        for rows, kind in ((sales, KIND_SALE), (purchases, KIND_PURCHASE))
    ]
    stored = control.select(
        "uuid", F.lit(None).cast("int").alias("line_no"), "kind", "station_id", "loaded_at",
        F.col("line_count").cast("bigint").alias("stored_count"),
    )
    is_fact = F.col("line_no").isNotNull()
    origin = F.struct("loaded_at", "kind", "station_id")
    merged = parts[0].unionByName(parts[1]).unionByName(stored).groupBy("uuid").agg(
        F.count_distinct("line_no").alias("line_count"),
        F.min("loaded_at").alias("first_loaded"),
        F.min(F.when(is_fact, origin)).alias("fact"),
        F.min(F.when(~is_fact, origin)).alias("row"),
        F.count_if(~is_fact).alias("rows"),
        F.max("stored_count").alias("stored_count"),
    )
    right = merged.withColumn("held", F.coalesce("fact", "row"))
    same = (
        (F.col("row.kind") == F.col("held.kind"))
        & (F.col("row.station_id") == F.col("held.station_id"))
        & (F.col("stored_count") == F.col("line_count"))
    )
    action = (
        F.when(F.col("rows") == 0, "added").when(F.col("rows") > 1, "merged").when(same, "kept").otherwise("corrected")
    )
    return right.select("uuid", "held.kind", "held.station_id", "line_count", "first_loaded", action.alias("action"))
