"""Incremental jobs: latest-report upsert and a resumable load-by-load append."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..operators.merge import latest_per_key, merged_labels, read_latest, upsert_latest
from ..schema import REPORT_KEY, SALES_COLUMNS
from ..sources import files
from ..sources.tables import sales
from ..workspace import fresh_dir, path_exists, remove_own


LATEST_FIRST = ["reported_at", "load_id", "sales"]


def latest_order() -> list[str]:
    """Which report of a key is the latest: greatest ``reported_at``, then ``load_id``,
    then ``sales``, then the remaining columns in table order (NULL lowest at every
    step), so the choice is the same on every run."""
    rest = [c for c in SALES_COLUMNS if c not in LATEST_FIRST and c not in REPORT_KEY]
    return LATEST_FIRST + rest


def load_starts(df: DataFrame, period: str, name: str) -> DataFrame:
    """``df`` with ``name``, the start of the period (``date_trunc`` unit) in which the row's load
    arrived: that of the load's earliest ``reported_at``.

    Most loads lie within one period, where each row tells it.  Only the few that don't are
    joined, so the rows need no shuffle.
    """
    own = F.date_trunc(period, "reported_at")
    loads = df.groupBy("load_id").agg(F.min(own).alias(name), F.max(own).alias("_last"), F.count_if(own.isNull()).alias("_unknown"))
    split = loads.where((F.col(name) < F.col("_last")) | (F.col("_unknown") > 0))
    rows = df.where("load_id is not null")
    found = lookup_join(rows, split, ["load_id"], ["load_id"], [name])
    return found.withColumn(name, F.coalesce(name, own))


def staged_batches(spark: SparkSession, df: DataFrame, folder: str, period: str, limit: int | None = None) -> list[str]:
    """Write the rows once to ``folder``, a sub-folder ``batch=<name>`` for each reporting
    period, and return the names in time order (one per period, so a short list).  A load
    belongs to the period of its earliest ``reported_at``, so loads keep their order.

    With ``limit`` only the loads of the first periods are written.
    """
    # Sortable and safe as a folder name (no colons or blanks).
    tagged = load_starts(df, period, "batch").withColumn("batch", F.date_format("batch", "yyyyMMdd'T'HHmmss"))
    names = sorted(r[0] for r in tagged.select("batch").distinct().collect())[:limit]
    if limit is not None:
        tagged = tagged.where(F.col("batch").isin(names))
    if names:
        # There are few periods, so each task may write its own file for each.
        files.write_partitioned(tagged.select(*df.columns, "batch"), folder, ["batch"], rebalance=False)
    return names


def apply_loads_latest(
    spark: SparkSession, df: DataFrame, target: str, period: str = "quarter"
) -> None:
    """Apply the loads of ``df`` to the keyed table at ``target`` in arrival order, one
    reporting period per merge; each key keeps its latest report.  The source is read
    once, however many periods there are."""
    staging = fresh_dir(spark, "load_batches")
    for name in staged_batches(spark, df, staging, period):
        batch = spark.read.schema(df.schema).parquet(f"{staging}/batch={name}")
        upsert_latest(spark, target, batch, REPORT_KEY, latest_order(), partition_by="week_start")
    remove_own(spark, staging)


def latest_report_upsert(
    spark: SparkSession, source_dir: str, target: str | None = None, period: str = "year"
) -> DataFrame:
    """Merge the sales reports into a table keyed by (item, outlet, week), load period by
    load period; returns the final table (one latest row per key).

    ``period`` sets how many loads one merge applies (a ``date_trunc`` unit of their
    arrival time).  The final table does not depend on it, since the latest report wins
    whatever the order; a daily feed would merge one ``day`` at a time.
    """
    df = sales(spark, source_dir)
    target = target or fresh_dir(spark, "latest_reports")
    apply_loads_latest(spark, df, target, period)
    return read_latest(spark, target, df.schema, partition_by="week_start")


LATEST_REPORT_UPSERT_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
    "PARTITION BY item_id, outlet_id, week_start ORDER BY "
    + ", ".join(
        f"{c} DESC NULLS LAST"
        for c in LATEST_FIRST + [c for c in SALES_COLUMNS if c not in LATEST_FIRST and c not in REPORT_KEY]
    )
    + ") AS rn FROM outlet_sales) WHERE rn = 1"
)


def merge_months(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Merge reports into the keyed table at ``target``, one calendar month of ``reported_at``
    after the other, each labelled like ``2023-12``.  Months merged before are left alone, so
    every version stays as it is."""
    staging = fresh_dir(spark, "months")
    files.write_partitioned(df.withColumn("month", F.date_format("reported_at", "yyyy-MM")), staging, ["month"], rebalance=False)
    months = {r[0] for r in spark.read.schema("month string").parquet(staging).distinct().collect()}
    for month in sorted(months - merged_labels(spark, target)):
        batch = spark.read.schema(df.schema).parquet(f"{staging}/month={month}")
        upsert_latest(spark, target, batch, REPORT_KEY, latest_order(), partition_by="week_start", label=month)
    remove_own(spark, staging)


def sales_table_time_travel(spark: SparkSession, source_dir: str, as_of: str = "2023-12", target: str | None = None) -> DataFrame:
    """Merge the sales reports month by month and read the table as it stood at the end of the
    month ``as_of``, after all later months have been merged."""
    df = sales(spark, source_dir)
    target = target or fresh_dir(spark, "monthly_reports")
    merge_months(spark, df, target)
    return read_latest(spark, target, df.schema, partition_by="week_start", until=as_of)


SALES_TABLE_TIME_TRAVEL_SQL = LATEST_REPORT_UPSERT_SQL.replace("FROM outlet_sales)", "FROM outlet_sales WHERE reported_at < TIMESTAMP '2024-01-01')")


def sales_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each month's reports changed in the merged table: one row for each key reported in the
    month, an insert or an update, with the sales before and after.

    Later reports replace earlier ones, so a key's state after a month is its latest report of
    that month.  Each key has at most a row for each month when the months are put in order.
    """
    month = F.date_trunc("month", "reported_at").cast("date")
    reports = sales(spark, source_dir).select(month.alias("version_month"), *REPORT_KEY, *LATEST_FIRST)
    latest = latest_per_key(reports, ["version_month", *REPORT_KEY], [F.col(c) for c in LATEST_FIRST])
    order = Window.partitionBy(*REPORT_KEY).orderBy("version_month")
    first = F.row_number().over(order) == 1
    return latest.select(
        "version_month",
        *REPORT_KEY,
        F.when(first, "insert").otherwise("update").alias("change"),
        F.lag("sales").over(order).alias("old_sales"),
        "sales",
        "reported_at",
        "load_id",
    )


SALES_CHANGE_FEED_SQL = """
WITH latest AS (
  SELECT CAST(date_trunc('month', reported_at) AS DATE) AS version_month, * FROM outlet_sales
  QUALIFY row_number() OVER (PARTITION BY version_month, item_id, outlet_id, week_start
    ORDER BY reported_at DESC, load_id DESC, sales DESC NULLS LAST) = 1
)
SELECT version_month, item_id, outlet_id, week_start, CASE WHEN row_number() OVER months = 1 THEN 'insert' ELSE 'update' END AS change,
  lag(sales) OVER months AS old_sales, sales, reported_at, load_id
FROM latest WINDOW months AS (PARTITION BY item_id, outlet_id, week_start ORDER BY version_month)
"""


class LoadLog:
    """Durable record of the committed folders of an append-only target.

    ``data/`` holds a folder of rows for each run and reporting period; ``commits/`` one
    small record for each folder that is complete.  Only rows of recorded folders are
    visible, so what an interrupted run left behind never is.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.data = f"{self.target}/data"
        self.commits = f"{self.target}/commits"

    def committed(self) -> list[str]:
        """The committed folders, one per run and reporting period: a short list."""
        if not path_exists(self.spark, self.commits):
            return []
        return sorted({r[0] for r in self.spark.read.schema("folder string").parquet(self.commits).collect()})

    def commit(self, folder: str) -> None:
        """Record ``folder``, relative to ``data/``, as complete."""
        self.spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(self.commits)

    def read(self, schema) -> DataFrame:
        """The rows of all committed folders."""
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.data}/{folder}" for folder in done])


def incremental_load(
    spark: SparkSession, df: DataFrame, target: str, period: str = "quarter", max_batches: int | None = None
) -> int:
    """Append the loads of ``df`` whose ``load_id`` is not yet committed at ``target``,
    and commit them a reporting period at a time in arrival order.

    Loads that arrive later for a period already loaded are appended like any other.
    Stops after ``max_batches`` periods when given; a later run takes up the loads that
    are left.  Returns the number of periods committed by this run.
    """
    log = LoadLog(spark, target)
    done = log.read(df.schema).select("load_id").distinct()
    pending = df.join(done, on="load_id", how="left_anti").select(*df.columns)
    run = f"run-{uuid.uuid4().hex}"
    names = staged_batches(spark, pending, f"{log.data}/{run}", period, max_batches)
    for name in names:
        log.commit(f"{run}/batch={name}")
    return len(names)


def incremental_load_resume(
    spark: SparkSession, source_dir: str, target: str | None = None, period: str = "year", first_run_batches: int = 1
) -> DataFrame:
    """Load the sales reports incrementally: a first run stops after
    ``first_run_batches`` reporting periods, a second run resumes and finishes.  Returns
    the target after all loads are committed."""
    df = sales(spark, source_dir)
    target = target or fresh_dir(spark, "incremental_sales")
    incremental_load(spark, df, target, period, max_batches=first_run_batches)
    incremental_load(spark, df, target, period)
    return LoadLog(spark, target).read(df.schema).select(*df.columns)


INCREMENTAL_LOAD_RESUME_SQL = "SELECT * FROM outlet_sales"
