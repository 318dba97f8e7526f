"""Stored tables of the star schema, read from one folder of Parquet files.

Each table is one ``<name>.parquet`` path below a base folder.  Reading is lazy;
Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "fuel_products",
    "fuel_stations",
    "inbox_folders",
    "invoice_files",
    "fuel_sales",
    "fuel_purchases",
    "xml_control",
    "stock_snapshots",
    "alert_acks",
    "etl_runs",
    "stored_forecasts",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    @property
    def sales(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "fuel_sales")

    @property
    def purchases(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "fuel_purchases")

    @property
    def stations(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "fuel_stations")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "fuel_products")

    @property
    def snapshots(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "stock_snapshots")

    @property
    def control(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "xml_control")
