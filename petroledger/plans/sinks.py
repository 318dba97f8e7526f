"""Writers for the stored tables.

Tables are Parquet folders partitioned by month.  A keyed upsert rewrites only
the months its new rows touch: the touched months are merged (stored rows
whose key has no new row, plus all new rows), staged, and then swapped in with
dynamic partition overwrite.  Re-applying the same rows gives the same table.

A staged copy is complete before the table is touched, and is kept until the
switch is over.  If a job stops in between, the next write to the table first
finishes that switch from the copy.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid as uuidlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.session import ensure_checkpoint_dir

MONTH_COL = "month"


def merge_keyed(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key has no new row, plus every new row."""
    return stored.join(new.select(*keys), keys, "left_anti").unionByName(new, allowMissingColumns=True)


def upsert_actions(stored_keys: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Per new key: ``actualizado`` when the key is stored, else ``insertado``."""
    hit = stored_keys.select(*keys).distinct().withColumn("_stored", F.lit(True))
    return new.select(*keys).join(hit, keys, "left").select(
        *keys, F.when(F.col("_stored"), F.lit("actualizado")).otherwise(F.lit("insertado")).alias("action")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern, in order."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def _touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, False).close()


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(MONTH_COL, F.date_format(F.col(date_col), "yyyy-MM"))


def upsert_table(
    spark: SparkSession,
    new: DataFrame,
    table_path: str,
    keys: list[str],
    date_col: str,
    stamp_col: str | None = "computed_at",
    recomputed: Column | None = None,
) -> int:
    """Merge ``new`` into the month-partitioned table at ``table_path`` by ``keys``.

    Stored rows for which ``recomputed`` holds go, also where no new row has
    their key.  Only the months holding new or removed rows are read and
    rewritten.  Returns the number of new rows applied.
    """
    staged_new = with_month(new, date_col)
    if stamp_col:
        staged_new = staged_new.withColumn(stamp_col, F.current_timestamp())
    ensure_checkpoint_dir(spark)
    staged_new = staged_new.checkpoint(eager=True)
    count = staged_new.count()
    finish_switches(spark, table_path)
    if not _exists(spark, table_path):
        if count:
            switch_in(spark, staged_new, table_path, "static", [MONTH_COL])
        return count
    stored = spark.read.parquet(table_path)
    gone = F.lit(False) if recomputed is None else recomputed
    touched = staged_new.select(MONTH_COL).union(stored.filter(gone).select(MONTH_COL)).distinct()
    months = [r[0] for r in touched.collect()]
    if not months:
        return count
    merged = merge_keyed(stored.filter(F.col(MONTH_COL).isin(months) & ~gone), staged_new, keys)
    overwrite = "dynamic"
    if merged.select(MONTH_COL).distinct().count() < len(months):
        # A month has lost all its rows, which a dynamic overwrite would leave
        # in place: write the whole table anew.
        overwrite = "static"
        merged = merged.unionByName(stored.filter(~F.col(MONTH_COL).isin(months)))
    switch_in(spark, merged, table_path, overwrite, [MONTH_COL])
    return count


def switch_in(spark: SparkSession, rows: DataFrame, table_path: str, overwrite: str, parts: list[str]) -> None:
    """Write ``rows`` over the table (``static``) or over the partitions they
    touch (``dynamic``), from a complete copy that outlives a crash."""
    staging = f"{table_path.rstrip('/')}_staging_{overwrite}_{uuidlib.uuid4().hex}"
    rows.write.partitionBy(*parts).parquet(staging)
    _overwrite_from(spark, staging, table_path, parts)
    _remove_own(spark, staging)


def _overwrite_from(spark: SparkSession, staging: str, table_path: str, parts: list[str]) -> None:
    overwrite = "static" if "_staging_static_" in staging else "dynamic"
    rows = spark.read.parquet(staging)
    rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy(*parts).parquet(table_path)


def finish_switches(spark: SparkSession, table_path: str) -> None:
    """Finish what a stopped job had begun to write over the table.

    Copies that are not complete were never used.  A finished copy of an earlier
    job stays on disk, marked as applied.
    """
    for done in _paths(spark, f"{table_path.rstrip('/')}_staging_*/_SUCCESS"):
        staging = done.rpartition("/")[0]
        if not _exists(spark, f"{staging}/_APPLIED"):
            _overwrite_from(spark, staging, table_path, [MONTH_COL] if _paths(spark, f"{staging}/{MONTH_COL}=*") else [])
            _touch(spark, f"{staging}/_APPLIED")


def append_batch(df: DataFrame, table_path: str, batch_id: str, date_col: str | None = None) -> None:
    """Write one batch's rows into its own ``batch_id`` partition (per month
    when ``date_col`` is given); replaying the batch replaces them."""
    out = df.withColumn("batch_id", F.lit(batch_id))
    parts = ["batch_id"]
    if date_col:
        out = with_month(out, date_col)
        parts = [MONTH_COL, "batch_id"]
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(table_path)


def replace_groups(spark: SparkSession, new: DataFrame, scored: DataFrame, table_path: str, group_keys: list[str]) -> int:
    """Replace every group of ``scored`` whole: stored rows of those groups are
    dropped (even when the group has no new rows) and ``new`` is added.

    Groups not rescored keep their rows.  The table is rewritten through a
    staging copy, since it is read and written in one job.
    """
    ensure_checkpoint_dir(spark)
    fresh = new.withColumn("computed_at", F.current_timestamp()).checkpoint(eager=True)
    finish_switches(spark, table_path)
    if _exists(spark, table_path):
        kept = spark.read.parquet(table_path).join(scored.select(*group_keys).distinct(), group_keys, "left_anti")
        merged = kept.unionByName(fresh, allowMissingColumns=True)
    else:
        merged = fresh
    switch_in(spark, merged, table_path, "static", [])
    return fresh.count()
