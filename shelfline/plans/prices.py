"""List prices over time: their history, and each report's change against the last price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.layout import saved
from ..operators.merge import latest_per_key
from ..sources.tables import read_table, sales


def weekly_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item's list price in each week, over both sales generations: (item_id, week_start,
    price).  Most reports of the week decide, of equally frequent prices the smallest; prices
    that are missing, zero or negative don't count."""
    both = [read_table(spark, source_dir, name).select("item_id", "week_start", "mrp") for name in ("outlet_sales", "sales_archive")]
    known = both[0].unionByName(both[1]).where("mrp > 0 and not isnan(mrp)")
    counted = known.groupBy("item_id", "week_start", F.col("mrp").alias("price")).count()
    return latest_per_key(counted, ["item_id", "week_start"], [F.col("count"), -F.col("price")]).drop("count")


def item_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each time that an item kept a list price: item_id, price, valid_from,
    valid_to (null for the price that still holds)."""
    order = Window.partitionBy("item_id").orderBy("week_start")  # at most a row for each week
    prices = weekly_prices(spark, source_dir).withColumn("before", F.lag("price").over(order))
    changes = prices.where("before is null or before != price")
    following = F.lead("week_start").over(order)
    return changes.select("item_id", "price", F.col("week_start").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"))


WEEKLY_PRICES = """
prices AS (
  SELECT item_id, week_start, mrp AS price FROM (
    SELECT item_id, week_start, mrp FROM outlet_sales UNION ALL SELECT item_id, week_start, mrp FROM sales_archive
  ) WHERE mrp > 0 AND NOT isnan(mrp) GROUP BY item_id, week_start, mrp
  QUALIFY row_number() OVER (PARTITION BY item_id, week_start ORDER BY count(*) DESC, mrp) = 1
)"""

ITEM_PRICE_HISTORY_SQL = f"""
WITH {WEEKLY_PRICES}, changes AS (
  SELECT * FROM prices QUALIFY lag(price) OVER (PARTITION BY item_id ORDER BY week_start) IS DISTINCT FROM price
)
SELECT item_id, price, week_start AS valid_from, lead(week_start) OVER (PARTITION BY item_id ORDER BY week_start) - 1 AS valid_to
FROM changes
"""


def sales_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales report with the item's last list price from an earlier week, however long ago,
    and the change since then in percent.

    The earlier price is looked up once for every item and week that has reports, a table of at
    most a row for each week of an item.  Reports then find it by an equality join, in which the
    many reports of a popular item are spread over its weeks.
    """
    reports = sales(spark, source_dir).select("item_id", "outlet_id", "week_start", "load_id", "mrp")
    prices = weekly_prices(spark, source_dir).withColumn("known", F.struct("week_start", "price"))
    weeks = reports.select("item_id", "week_start").distinct().join(prices, ["item_id", "week_start"], "full")
    earlier = Window.partitionBy("item_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    previous = saved(weeks.select("item_id", "week_start", F.last("known", ignorenulls=True).over(earlier).alias("known")), "previous-prices")
    found = reports.join(previous, ["item_id", "week_start"], "left").withColumn("previous_mrp", F.col("known.price"))
    change = F.when((F.col("mrp") > 0) & ~F.isnan("mrp"), 100 * (F.col("mrp") - F.col("previous_mrp")) / F.col("previous_mrp"))
    return found.select("item_id", "outlet_id", "week_start", "load_id", "mrp", F.col("known.week_start").alias("previous_week"), "previous_mrp", change.alias("change_pct"))


SALES_PRICE_CHANGE_SQL = f"""
WITH {WEEKLY_PRICES}, weeks AS (
  SELECT w.item_id, w.week_start, max(p.week_start) AS previous_week
  FROM (SELECT DISTINCT item_id, week_start FROM outlet_sales) w
  LEFT JOIN prices p ON p.item_id = w.item_id AND p.week_start < w.week_start GROUP BY ALL
)
SELECT s.item_id, s.outlet_id, s.week_start, s.load_id, s.mrp, w.previous_week, p.price AS previous_mrp,
  CASE WHEN s.mrp > 0 AND NOT isnan(s.mrp) THEN 100 * (s.mrp - p.price) / p.price END AS change_pct
FROM outlet_sales s JOIN weeks w ON w.item_id = s.item_id AND w.week_start = s.week_start
LEFT JOIN prices p ON p.item_id = w.item_id AND p.week_start = w.previous_week
"""
