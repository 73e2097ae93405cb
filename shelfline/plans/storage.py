"""Storage jobs: Parquet publishing, partition layout, compaction, checkpoints."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import layout
from ..operators.joins import broadcast_if_small
from ..operators.sizing import BROADCAST_ROW_LIMIT
from ..sources import files
from ..sources.tables import read_table, sales
from ..workspace import fresh_dir
from .reporting import JobMetrics, attach_metrics, report

SALES_ROWS_SQL = "SELECT * FROM outlet_sales"


def _read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """``path`` read with ``df``'s schema (partition columns typed as written) and column
    order."""
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def parquet_overwrite_write(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the sales table to a Parquet folder, replacing its contents; returns the
    folder read back."""
    df = sales(spark, source_dir)
    target = target or fresh_dir(spark, "sales_parquet")
    files.write_parquet(df, target)
    return _read_back(spark, df, target)


PARQUET_OVERWRITE_WRITE_SQL = SALES_ROWS_SQL


def outlet_type_partitioned_publish(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the sales table partitioned by outlet type, replacing all earlier output
    (partitions of vanished outlet types included); returns the target read back."""
    df = sales(spark, source_dir)
    target = target or fresh_dir(spark, "sales_by_outlet_type")
    files.write_partitioned(df, target, ["outlet_type"])
    return _read_back(spark, df, target)


OUTLET_TYPE_PARTITIONED_PUBLISH_SQL = SALES_ROWS_SQL


def _before(cutoff: _dt.datetime):
    # Report times carry no time zone; compare with the cutoff as a wall-clock time so
    # the session's time zone cannot shift it.
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.col("reported_at").cast("timestamp_ntz") < limit


def write_arrived_weeks(df: DataFrame, target: str, cutoff: _dt.datetime) -> None:
    """Run 1: write the reports that arrived before ``cutoff``, partitioned by week."""
    files.write_partitioned(df.where(_before(cutoff)), target, ["week_start"])


def rewrite_touched_weeks(df: DataFrame, target: str, cutoff: _dt.datetime) -> None:
    """Run 2: replace, with dynamic partition overwrite, only the weeks of the reports
    arriving from ``cutoff`` on, each with all of that week's rows."""
    touched = df.where(~_before(cutoff)).select("week_start").distinct()
    rewrite = df.join(broadcast_if_small(touched, BROADCAST_ROW_LIMIT), on="week_start", how="left_semi")
    files.write_partitioned(rewrite.select(*df.columns), target, ["week_start"], dynamic=True)


def dynamic_partition_overwrite(
    spark: SparkSession,
    source_dir: str,
    cutoff: _dt.datetime | str = _dt.datetime(2024, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Two runs against a week-partitioned target: run 1 writes the reports that arrived
    before ``cutoff``; run 2 rewrites only the weeks touched by later reports, leaving
    every other week's folder untouched.  Returns the target read back after run 2."""
    cutoff = cutoff if isinstance(cutoff, _dt.datetime) else _dt.datetime.fromisoformat(str(cutoff))
    df = sales(spark, source_dir)
    target = target or fresh_dir(spark, "sales_by_week")
    write_arrived_weeks(df, target, cutoff)
    rewrite_touched_weeks(df, target, cutoff)
    return _read_back(spark, df, target)


DYNAMIC_PARTITION_OVERWRITE_SQL = SALES_ROWS_SQL


def compacted_parquet_write(
    spark: SparkSession, source_dir: str, max_rows_per_file: int = 1_000_000, target: str | None = None
) -> DataFrame:
    """Write the sales table in as few Parquet files as a cap of ``max_rows_per_file``
    rows allows; returns the target read back."""
    df = sales(spark, source_dir)
    target = target or fresh_dir(spark, "sales_compacted")
    n = files.write_compacted(df, target, max_rows_per_file)
    report("compacted_parquet_write", {"files": n})
    return _read_back(spark, df, target)


COMPACTED_PARQUET_WRITE_SQL = SALES_ROWS_SQL


def tier2_row_count(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Count Tier 2 rows from a copy partitioned by location tier, reading only the
    ``Tier 2`` folder (partition pruning)."""
    df = sales(spark, source_dir)
    target = target or fresh_dir(spark, "sales_by_tier")
    files.write_partitioned(df, target, ["location_tier"])
    pruned = files.read_pruned(spark, target, F.col("location_tier") == "Tier 2")
    return pruned.agg(F.count(F.lit(1)).alias("tier2_rows"))


TIER2_ROW_COUNT_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS tier2_rows FROM outlet_sales WHERE location_tier = 'Tier 2'"
)


def partition_resize(
    spark: SparkSession, source_dir: str, n: int = 10, shuffle: bool = True
) -> DataFrame:
    """The sales rows spread over ``n`` partitions (round-robin shuffle) or merged into
    ``n`` without a shuffle; the partition count is reported as a metric."""
    resized = layout.resize_partitions(sales(spark, source_dir), n, shuffle=shuffle)
    # A shuffle to n partitions has n; a merge has no shuffle to run for the count.
    count = n if shuffle else resized.rdd.getNumPartitions()
    report("partition_resize", {"partitions": count})
    return attach_metrics(resized, JobMetrics({"partitions": count}))


PARTITION_RESIZE_SQL = SALES_ROWS_SQL


def single_partition_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales rows merged into one partition without a shuffle, for a consumer that takes
    a single file.  One task then reads the whole table, so this is for small tables."""
    return partition_resize(spark, source_dir, n=1, shuffle=False)


SINGLE_PARTITION_MERGE_SQL = SALES_ROWS_SQL


def checkpointed_sales_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of the sales table, taken from a checkpoint on shared storage."""
    saved = layout.checkpoint_table(sales(spark, source_dir))
    return saved.agg(F.count(F.lit(1)).alias("rows"))


CHECKPOINTED_SALES_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM outlet_sales"


def history_dataset(spark: SparkSession, source_dir: str, target: str | None = None) -> str:
    """Store the current and archived sales generations as Parquet files of one dataset
    folder (each generation keeps its own schema); returns the folder."""
    target = target or fresh_dir(spark, "sales_history")
    current = sales(spark, source_dir)
    archive = read_table(spark, source_dir, "sales_archive")
    files.write_parquet(current, target)
    archive.write.mode("append").parquet(target)
    return target


def sales_history_union(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Both sales generations read as one dataset under the union of their columns
    (current columns first, then those only the archive has)."""
    folder = history_dataset(spark, source_dir, target)
    merged = files.read_parquet_merged(spark, folder)
    current = sales(spark, source_dir).columns
    return merged.select(*current, *[c for c in merged.columns if c not in current])


SALES_HISTORY_UNION_SQL = """
SELECT * FROM outlet_sales
UNION ALL BY NAME
SELECT * FROM sales_archive
"""

