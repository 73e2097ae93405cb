"""Join jobs: dimension joins, enrichment and the skew-tolerant outlet join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import joins
from ..operators.features import age_at_year
from ..sources.tables import read_table, sales


def item_type_broadcast_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows joined to the distinct non-NULL item types of the same table.

    The dimension is bounded by the number of item types; it is broadcast when its size
    check passes, so the fact side is never shuffled.  The join adds no column and drops
    rows with a NULL item type.
    """
    df = sales(spark, source_dir)
    dim = df.select("item_type").where(F.col("item_type").isNotNull()).distinct()
    return joins.broadcast_join(df, dim, ["item_type"], how="inner")


ITEM_TYPE_BROADCAST_JOIN_SQL = """
SELECT s.* FROM outlet_sales s JOIN (SELECT DISTINCT item_type FROM outlet_sales) d
  ON s.item_type = d.item_type
"""


def item_type_dimension_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with ``category`` and ``perishable`` of its item type."""
    dim = read_table(spark, source_dir, "item_types")
    return joins.lookup_join(
        sales(spark, source_dir), dim, ["item_type"], ["item_type"], ["category", "perishable"]
    )


ITEM_TYPE_DIMENSION_ENRICH_SQL = """
SELECT s.*, d.category, d.perishable FROM outlet_sales s LEFT JOIN item_types d ON s.item_type = d.item_type
"""


def skew_tolerant_outlet_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows joined to the outlet registry, adding ``city`` and
    ``registry_updated_at``; rows of unknown outlets are dropped.

    One outlet holds about a tenth of the rows.  The registry is broadcast when its size
    is proven small; otherwise the hot outlets are salted over several tasks.
    """
    registry = read_table(spark, source_dir, "outlet_registry").select(
        "outlet_id", "city", F.col("updated_at").alias("registry_updated_at")
    )
    return joins.skew_join(sales(spark, source_dir), registry, ["outlet_id"], how="inner")


SKEW_TOLERANT_OUTLET_JOIN_SQL = """
SELECT s.*, r.city, r.updated_at AS registry_updated_at
FROM outlet_sales s JOIN outlet_registry r ON s.outlet_id = r.outlet_id
"""


def sales_enriched(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Every sales row with outlet city, item category, location factor and outlet age.

    Three left lookups, each broadcast when its dimension passes the size check, so the
    sales rows are read once and never shuffled.
    """
    df = sales(spark, source_dir)
    registry = read_table(spark, source_dir, "outlet_registry")
    item_types = read_table(spark, source_dir, "item_types")
    factors = read_table(spark, source_dir, "tier_factors").withColumnRenamed("factor", "location_factor")
    df = joins.lookup_join(df, registry, ["outlet_id"], ["outlet_id"], ["city"])
    df = joins.lookup_join(df, item_types, ["item_type"], ["item_type"], ["category"])
    df = joins.lookup_join(df, factors, ["location_tier"], ["location_tier"], ["location_factor"])
    return age_at_year(df, "opened_year", year, "outlet_age")


SALES_ENRICHED_SQL = """
SELECT s.*, r.city, d.category, t.factor AS location_factor, CAST(2025 - s.opened_year AS INTEGER) AS outlet_age
FROM outlet_sales s
LEFT JOIN outlet_registry r ON s.outlet_id = r.outlet_id
LEFT JOIN item_types d ON s.item_type = d.item_type
LEFT JOIN tier_factors t ON s.location_tier = t.location_tier
"""
