"""Access to the stored tables of a sales data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """The landed sales reports (``outlet_sales``)."""
    return read_table(spark, folder, "outlet_sales")
