"""Cleaning jobs: label standardisation, weight imputation, duplicate removal, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..schema import SALES_COLUMNS
from ..sources import files
from ..sources.tables import read_table, sales
from ..workspace import fresh_dir

# Fat-label corrections: exact, case-sensitive matches rewritten to the two clean labels.
FAT_LABEL_FIXES = {"low fat": "Low Fat", "LF": "Low Fat", "reg": "Regular"}


def fat_label_cleanup_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per fat label after the standard corrections (other labels pass through)."""
    df = cleaning.standardize_values(sales(spark, source_dir), "fat_content", FAT_LABEL_FIXES)
    return df.groupBy("fat_content").agg(F.count(F.lit(1)).alias("count"))


FAT_LABEL_CLEANUP_COUNTS_SQL = """
SELECT CASE WHEN fat_content IN ('low fat', 'LF') THEN 'Low Fat'
            WHEN fat_content = 'reg' THEN 'Regular' ELSE fat_content END AS fat_content,
       CAST(count(*) AS BIGINT) AS count
FROM outlet_sales GROUP BY 1
"""


def label_map_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with its fat label rewritten through the ``label_fixes`` table."""
    fixes = read_table(spark, source_dir, "label_fixes")
    return cleaning.standardize_with_table(sales(spark, source_dir), "fat_content", fixes)


LABEL_MAP_STANDARDIZE_SQL = """
SELECT s.* REPLACE (coalesce(f.clean_label, s.fat_content) AS fat_content)
FROM outlet_sales s LEFT JOIN label_fixes f ON s.fat_content = f.raw_label
"""


def weight_mean_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with NULL or NaN item weight replaced by the table's mean weight."""
    return cleaning.impute_mean(sales(spark, source_dir), ["item_weight"])


WEIGHT_MEAN_FILL_SQL = """
SELECT * REPLACE (
  CASE WHEN item_weight IS NULL OR isnan(item_weight)
       THEN (SELECT avg(item_weight) FROM outlet_sales WHERE NOT isnan(item_weight))
       ELSE item_weight END AS item_weight)
FROM outlet_sales
"""


def item_weight_fill_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with a missing weight filled from the same item's mean known
    weight, else the table's mean."""
    return cleaning.impute_by_key(sales(spark, source_dir), "item_weight", "item_id")


_FILL_BY_ITEM_CTE = """
m AS (SELECT item_id, avg(item_weight) FILTER (WHERE NOT isnan(item_weight)) AS w FROM {src} GROUP BY item_id),
g AS (SELECT avg(item_weight) FILTER (WHERE NOT isnan(item_weight)) AS w FROM {src}),
filled AS (
  SELECT s.* REPLACE (CASE WHEN s.item_weight IS NULL OR isnan(s.item_weight)
                           THEN coalesce(m.w, g.w) ELSE s.item_weight END AS item_weight)
  FROM {src} s LEFT JOIN m ON s.item_id IS NOT DISTINCT FROM m.item_id CROSS JOIN g)
"""

ITEM_WEIGHT_FILL_BY_ITEM_SQL = "WITH " + _FILL_BY_ITEM_CTE.format(src="outlet_sales") + "SELECT * FROM filled"


def item_outlet_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole sales row per (item, outlet) pair; which row survives is not fixed."""
    return cleaning.deduplicate(sales(spark, source_dir), ["item_id", "outlet_id"])


def exact_repeat_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each exactly repeated sales row; corrections (differing rows) stay."""
    return cleaning.distinct_rows(sales(spark, source_dir))


EXACT_REPEAT_REMOVAL_SQL = "SELECT DISTINCT * FROM outlet_sales"


def clean_sales(df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Standardise fat labels through ``fixes``, fill missing weights by item (else the
    table mean, both over the input as given), then drop exact repeats."""
    labelled = cleaning.standardize_with_table(df, "fat_content", fixes)
    filled = cleaning.impute_by_key(labelled, "item_weight", "item_id")
    return cleaning.distinct_rows(filled)


def sales_clean_publish(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the sales table and publish it as Parquet partitioned by outlet type,
    replacing earlier output; returns the published rows read back."""
    df = sales(spark, source_dir)
    cleaned = clean_sales(df, read_table(spark, source_dir, "label_fixes"))
    target = target or fresh_dir(spark, "sales_clean")
    files.write_partitioned(cleaned, target, ["outlet_type"])
    return spark.read.schema(cleaned.schema).parquet(target).select(*SALES_COLUMNS)


SALES_CLEAN_PUBLISH_SQL = (
    "WITH labelled AS (SELECT s.* REPLACE (coalesce(f.clean_label, s.fat_content) AS fat_content) "
    "FROM outlet_sales s LEFT JOIN label_fixes f ON s.fat_content = f.raw_label),\n"
    + _FILL_BY_ITEM_CTE.format(src="labelled")
    + "SELECT DISTINCT * FROM filled"
)
