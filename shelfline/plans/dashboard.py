"""Totals for a sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import sales

CUBE = ["outlet_type", "location_tier", "item_type"]


def sales_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals for every combination of outlet type, location tier and item type, with all
    subtotals and the grand total; ``level`` names the columns a row is grouped by."""
    totals = sales(spark, source_dir).cube(*CUBE).agg(
        F.grouping_id().alias("_id"),
        F.count("*").alias("rows"),
        F.sum("sales").alias("total_sales"),
        F.avg("sales").alias("avg_sales"),
        F.count_distinct("outlet_id").alias("outlets"),
    )
    # Bit 2 of the id is set where the first column is summed over, and so on.
    names = [F.when(F.col("_id").bitwiseAND(4 >> i) == 0, F.lit(name)) for i, name in enumerate(CUBE)]
    level = F.concat_ws(",", *names)
    level = F.when(level == "", "all").otherwise(level).alias("level")
    return totals.select(level, *CUBE, "rows", "total_sales", "avg_sales", "outlets")


SALES_DASHBOARD_CUBE_SQL = """
SELECT CASE WHEN g = 7 THEN 'all' ELSE concat_ws(',', CASE WHEN g & 4 = 0 THEN 'outlet_type' END,
         CASE WHEN g & 2 = 0 THEN 'location_tier' END, CASE WHEN g & 1 = 0 THEN 'item_type' END) END AS level,
       outlet_type, location_tier, item_type, rows, total_sales, avg_sales, outlets
FROM (SELECT grouping(outlet_type, location_tier, item_type) AS g, outlet_type, location_tier, item_type,
             CAST(count(*) AS BIGINT) AS rows, sum(sales) AS total_sales, avg(sales) AS avg_sales,
             CAST(count(DISTINCT outlet_id) AS BIGINT) AS outlets
      FROM outlet_sales GROUP BY CUBE (outlet_type, location_tier, item_type))
"""
