"""Fact lines as the analytics see them.

Stored fact tables may hold a line more than once: an identical copy, or a
reload with a later ``loaded_at``.  Every analytic counts each
``(uuid, line_no)`` once, as its latest-loaded row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petroledger.functions.rules import shift_of

LINE_KEY = ("uuid", "line_no")
# Column metadata of a table that holds each line once; Parquet files keep it.
ONCE = "each_line_once"


def mark_once(facts: DataFrame) -> DataFrame:
    """Note in the schema that ``facts`` holds every line once, as its latest row.

    The note stays with selected and filtered rows and with stored copies, and
    spares them another shuffle in ``latest_lines``.  Do not add rows to marked ones.
    """
    return facts.withMetadata("uuid", {ONCE: True})


def _holds_once(facts: DataFrame, key, order_col: str) -> bool:
    return tuple(key) == LINE_KEY and order_col == "loaded_at" and bool(facts.schema["uuid"].metadata.get(ONCE))


def latest_lines(facts: DataFrame, key=LINE_KEY, order_col: str = "loaded_at") -> DataFrame:
    """Keep one row per line key: the one with the greatest ``order_col``.

    A ``row_number() == 1`` filter lets Spark insert a partial group limit
    before the shuffle, so repeated copies are dropped map-side.  The key is
    close to unique, so no group is ever large.  Facts marked by ``mark_once``
    are returned as they are.
    """
    if _holds_once(facts, key, order_col):
        return facts
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return facts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_lines_in_range(facts: DataFrame, date_of, lo=None, hi=None, key=LINE_KEY, order_col: str = "loaded_at") -> DataFrame:
    """Latest row of each line whose latest row falls in ``[lo, hi]``.

    Exact and cheaper than de-duplicating all history: the keys of rows dated
    in range are found first (the date filter reaches the scan), every stored
    row of those keys is semi-joined back (a key may have been reloaded with
    another date), and only those rows are de-duplicated.  ``date_of`` maps the
    DataFrame to its business-date column.
    """
    if lo is None and hi is None:
        return latest_lines(facts, key, order_col)

    def in_range(df):
        c = date_of(df)
        cond = None
        if lo is not None:
            cond = c >= lo
        if hi is not None:
            cond = (c <= hi) if cond is None else cond & (c <= hi)
        return cond

    if _holds_once(facts, key, order_col):
        return facts.filter(in_range(facts))
    candidates = facts.filter(in_range(facts)).select(*key).distinct()
    rows = facts.join(candidates, list(key), "left_semi")
    latest = latest_lines(rows, key, order_col)
    return latest.filter(in_range(latest))


def flag_latest(facts: DataFrame, key=LINE_KEY, order_col: str = "loaded_at") -> DataFrame:
    """Every stored row, with ``_latest`` true on the latest-loaded row of its line."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return facts.withColumn("_latest", F.row_number().over(w) == 1)


def sale_lines(sales: DataFrame) -> DataFrame:
    """Latest sale lines with business date and shift."""
    return (
        latest_lines(sales)
        .withColumn("date", F.to_date("issued_at"))
        .withColumn("shift", shift_of(F.col("issued_at")))
    )


def purchase_lines(purchases: DataFrame) -> DataFrame:
    """Latest purchase lines with business date."""
    return latest_lines(purchases).withColumn("date", F.to_date("received_at"))
