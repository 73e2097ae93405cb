"""Analytic jobs: grouped statistics, shares, pivots, rankings, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import band
from ..operators import analytics, ranking
from ..operators.layout import cached
from ..sources.tables import read_table, sales
from ..workspace import fresh_dir
from .features import PRICE_BAND_BOUNDS, PRICE_BAND_LABELS, PRICE_BAND_SQL_EXPR


def item_type_avg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean sales per item type (NULL type is a group)."""
    return sales(spark, source_dir).groupBy("item_type").agg(F.avg("sales").alias("avg_sales"))


ITEM_TYPE_AVG_SALES_SQL = "SELECT item_type, avg(sales) AS avg_sales FROM outlet_sales GROUP BY item_type"


def item_type_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per item type (NULL type is a group)."""
    return sales(spark, source_dir).groupBy("item_type").agg(F.count(F.lit(1)).alias("count"))


ITEM_TYPE_ROW_COUNTS_SQL = (
    "SELECT item_type, CAST(count(*) AS BIGINT) AS count FROM outlet_sales GROUP BY item_type"
)


def cached_item_type_counts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rows per item type, counted from a materialised copy of the sales table.

    The table is persisted and materialised once; the counts are computed from that copy
    and saved, and the copy is released before returning.  The result reads the saved
    counts, so it no longer depends on the released cache.
    """
    target = target or fresh_dir(spark, "item_type_counts")
    with cached(sales(spark, source_dir)) as df:
        df.groupBy("item_type").agg(F.count(F.lit(1)).alias("count")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


CACHED_ITEM_TYPE_COUNTS_SQL = ITEM_TYPE_ROW_COUNTS_SQL


def sales_share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with its percentage of total sales."""
    return analytics.share_of_total(sales(spark, source_dir), "sales", "sales_percentage")


SALES_SHARE_OF_TOTAL_SQL = """
SELECT *, sales / NULLIF((SELECT sum(sales) FROM outlet_sales), 0) * 100 AS sales_percentage
FROM outlet_sales
"""

# Raw fat labels pivoted into columns, and the column names they get.
FAT_PIVOT_LABELS = ["Low Fat", "Regular", "LF", "low fat", "reg"]
FAT_PIVOT_COLUMNS = ["avg_low_fat", "avg_regular", "avg_lf", "avg_low_fat_lower", "avg_reg"]


def outlet_type_fat_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean sales by outlet type (rows) and raw, uncleaned fat label (columns)."""
    return analytics.pivot_mean(
        sales(spark, source_dir), ["outlet_type"], "fat_content", "sales", FAT_PIVOT_LABELS, FAT_PIVOT_COLUMNS
    )


OUTLET_TYPE_FAT_PIVOT_SQL = (
    "SELECT outlet_type, "
    + ", ".join(
        f"avg(sales) FILTER (WHERE fat_content = '{label}') AS {name}"
        for label, name in zip(FAT_PIVOT_LABELS, FAT_PIVOT_COLUMNS)
    )
    + " FROM outlet_sales GROUP BY outlet_type"
)

# Location tiers pivoted into columns, and the column names they get.
TIER_PIVOT_LABELS = ["Tier 1", "Tier 2", "Tier 3"]
TIER_PIVOT_COLUMNS = ["tier_1", "tier_2", "tier_3"]


def tier_by_type_mean_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean sales by outlet type (rows) and location tier (columns)."""
    return analytics.pivot_mean(
        sales(spark, source_dir), ["outlet_type"], "location_tier", "sales", TIER_PIVOT_LABELS, TIER_PIVOT_COLUMNS
    )


TIER_BY_TYPE_MEAN_PIVOT_SQL = (
    "SELECT outlet_type, "
    + ", ".join(
        f"avg(sales) FILTER (WHERE location_tier = '{label}') AS {name}"
        for label, name in zip(TIER_PIVOT_LABELS, TIER_PIVOT_COLUMNS)
    )
    + " FROM outlet_sales GROUP BY outlet_type"
)


def outlet_type_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with its rank by sales (highest first) within its outlet type;
    ties share a rank."""
    return ranking.rank_within(sales(spark, source_dir), ["outlet_type"], "sales", "rank", method="rank")


OUTLET_TYPE_SALES_RANK_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY outlet_type ORDER BY sales DESC NULLS LAST) AS INTEGER) AS rank
FROM outlet_sales
"""


def outlet_type_row_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row numbered 1..n within its outlet type, highest sales first."""
    return ranking.rank_within(sales(spark, source_dir), ["outlet_type"], "sales", "rn", method="row_number")


def outlet_top5_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest-selling rows of each outlet, numbered in ``rn``."""
    df = sales(spark, source_dir)
    # Ties are ordered by a hash of the whole row, so reruns keep the same rows.
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    return ranking.top_n_per_group(df, ["outlet_id"], [F.col("sales").desc_nulls_last(), tie], n, "rn")


def salted_outlet_type_counts(spark: SparkSession, source_dir: str, buckets: int = 10) -> DataFrame:
    """Rows per outlet type and salt bucket (bucket hashed from each row's values)."""
    return analytics.salted_count(sales(spark, source_dir), "outlet_type", buckets, merge=False)


def salted_count_merged(spark: SparkSession, source_dir: str, buckets: int = 10) -> DataFrame:
    """Rows per outlet type, counted through salt buckets and summed back."""
    return analytics.salted_count(sales(spark, source_dir), "outlet_type", buckets, merge=True)


SALTED_COUNT_MERGED_SQL = (
    "SELECT outlet_type, CAST(count(*) AS BIGINT) AS count FROM outlet_sales GROUP BY outlet_type"
)


def distinct_item_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct item type values (NULL included) as a one-column dimension."""
    return sales(spark, source_dir).select("item_type").distinct()


DISTINCT_ITEM_TYPES_SQL = "SELECT DISTINCT item_type FROM outlet_sales"


def outlet_performance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per outlet: rows, total and mean sales, distinct items, and the rank of its total
    within its outlet type."""
    per_outlet = sales(spark, source_dir).groupBy("outlet_id", "outlet_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sales").alias("total_sales"),
        F.avg("sales").alias("avg_sales"),
        F.count_distinct("item_id").alias("distinct_items"),
    )
    # One row per outlet, but outlets grow with the data while outlet types do not:
    # rank with the range-split ranking rather than one task per outlet type.  The
    # totals are floating-point sums, so the per-outlet table is materialised once and
    # every ranking pass sees the same values.
    return ranking.rank_within(
        per_outlet, ["outlet_type"], "total_sales", "type_rank", method="rank", materialize_input=True
    )


OUTLET_PERFORMANCE_SUMMARY_SQL = """
WITH g AS (
  SELECT outlet_id, outlet_type, CAST(count(*) AS BIGINT) AS rows, sum(sales) AS total_sales,
         avg(sales) AS avg_sales, CAST(count(DISTINCT item_id) AS BIGINT) AS distinct_items
  FROM outlet_sales GROUP BY outlet_id, outlet_type)
SELECT *, CAST(rank() OVER (PARTITION BY outlet_type ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS type_rank
FROM g
"""


def weekly_outlet_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and total sales per outlet and week."""
    return analytics.group_totals(sales(spark, source_dir), ["outlet_id", "week_start"], "sales")


WEEKLY_OUTLET_SALES_SQL = """
SELECT outlet_id, week_start, CAST(count(*) AS BIGINT) AS rows, sum(sales) AS total_sales
FROM outlet_sales GROUP BY outlet_id, week_start
"""


def item_type_share_by_outlet_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item type's total sales and percentage share within its outlet type."""
    return analytics.share_within(sales(spark, source_dir), ["outlet_type"], ["item_type"], "sales")


ITEM_TYPE_SHARE_BY_OUTLET_TYPE_SQL = """
WITH g AS (SELECT outlet_type, item_type, sum(sales) AS total_sales FROM outlet_sales GROUP BY ALL),
t AS (SELECT outlet_type, sum(sales) AS tot FROM outlet_sales GROUP BY ALL)
SELECT g.outlet_type, g.item_type, g.total_sales, 100 * g.total_sales / NULLIF(t.tot, 0) AS share_pct
FROM g JOIN t ON g.outlet_type IS NOT DISTINCT FROM t.outlet_type
"""


def top_items_per_item_type(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The best-selling items of each item type by total sales, rank <= n, ties kept."""
    totals = (
        sales(spark, source_dir)
        .where(F.col("item_type").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("item_type", "item_id")
        .agg(F.sum("sales").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    return ranking.top_rank_per_group(
        totals, ["item_type"], [F.col("total_sales").desc_nulls_last()], n, "rank"
    )


TOP_ITEMS_PER_ITEM_TYPE_SQL = """
WITH g AS (
  SELECT item_type, item_id, sum(sales) AS total_sales FROM outlet_sales
  WHERE item_type IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL HAVING sum(sales) IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY item_type ORDER BY total_sales DESC) AS INTEGER) AS rank FROM g)
WHERE rank <= 3
"""


def sales_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and total sales per outlet type and list-price band."""
    df = sales(spark, source_dir).withColumn("mrp_category", band("mrp", PRICE_BAND_BOUNDS, PRICE_BAND_LABELS))
    return analytics.group_totals(df, ["outlet_type", "mrp_category"], "sales")


SALES_BAND_DISTRIBUTION_SQL = f"""
SELECT outlet_type, {PRICE_BAND_SQL_EXPR} AS mrp_category, CAST(count(*) AS BIGINT) AS rows,
       sum(sales) AS total_sales
FROM outlet_sales GROUP BY ALL
"""


def sales_generations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and archived sales rows together, under the union of their columns."""
    current = sales(spark, source_dir)
    archive = read_table(spark, source_dir, "sales_archive")
    return current.unionByName(archive, allowMissingColumns=True)


def yearly_item_type_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and total sales per calendar year and item type over both sales generations."""
    df = sales_generations(spark, source_dir).select(
        F.year("week_start").alias("sales_year"), "item_type", "sales"
    )
    return analytics.group_totals(df, ["sales_year", "item_type"], "sales")


YEARLY_ITEM_TYPE_SALES_SQL = """
WITH u AS (SELECT week_start, item_type, sales FROM outlet_sales
           UNION ALL SELECT week_start, item_type, sales FROM sales_archive)
SELECT CAST(year(week_start) AS INTEGER) AS sales_year, item_type, CAST(count(*) AS BIGINT) AS rows,
       sum(sales) AS total_sales
FROM u GROUP BY ALL
"""


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of known sales per outlet type."""
    return analytics.approx_quantiles(
        sales(spark, source_dir), ["outlet_type"], "sales", {"sales_p50": 0.5, "sales_p90": 0.9}
    )


def approx_distinct_items_per_outlet(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct items each outlet reports."""
    return analytics.approx_distinct(sales(spark, source_dir), ["outlet_id"], "item_id", "approx_items")


def stratified_sample_by_outlet_type(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A Bernoulli sample with probability ``fraction`` in every outlet type, drawn by each
    row's place in its file: the same files and seed give the same sample on any cluster."""
    df = sales(spark, source_dir)
    placed = df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    kept = analytics.stratified_sample(placed, "outlet_type", fraction, seed, row=["_file", "_row"])
    return kept.select(*df.columns)


def outlet_week_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every outlet's weekly sales total, ranked within its outlet type and week."""
    keys = ["outlet_type", "week_start", "outlet_id"]
    totals = sales(spark, source_dir).groupBy(*keys).agg(F.round(F.sum("sales"), 2).alias("total_sales"))
    # A type and week has one row per outlet, few enough for a plain window.
    order = Window.partitionBy("outlet_type", "week_start").orderBy(F.col("total_sales").desc_nulls_last())
    return totals.withColumn("week_rank", F.rank().over(order))


OUTLET_WEEK_SALES_RANK_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY outlet_type, week_start ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS week_rank
FROM (SELECT outlet_type, week_start, outlet_id, round(sum(sales), 2) AS total_sales
      FROM outlet_sales GROUP BY outlet_type, week_start, outlet_id)
"""
