"""Row-level feature jobs: filters, price bands, ages, lookups, salting and user functions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, features
from ..operators.joins import lookup_join
from ..sources.tables import read_table, sales

# List-price bands: below 100 Low, below 200 Medium, otherwise (NULL and NaN too) High.
PRICE_BAND_BOUNDS = [100.0, 200.0]
PRICE_BAND_LABELS = ["Low", "Medium", "High"]


def tier1_premium_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with list price above 150 and sales above 2000 in Tier 1 locations."""
    return cleaning.filter_rows(
        sales(spark, source_dir),
        F.col("mrp") > 150,
        F.col("location_tier") == "Tier 1",
        F.col("sales") > 2000,
    )


TIER1_PREMIUM_ROWS_SQL = """
SELECT * FROM outlet_sales WHERE mrp > 150 AND location_tier = 'Tier 1' AND sales > 2000
"""


def mrp_over_100_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose list price exceeds 100 (NULL prices dropped)."""
    return cleaning.filter_rows(sales(spark, source_dir), F.col("mrp") > 100)


MRP_OVER_100_ROWS_SQL = "SELECT * FROM outlet_sales WHERE mrp > 100"


def mrp_price_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with its list-price band in ``mrp_category``."""
    return features.add_band(
        sales(spark, source_dir), "mrp", PRICE_BAND_BOUNDS, PRICE_BAND_LABELS, "mrp_category"
    )


PRICE_BAND_SQL_EXPR = "CASE WHEN mrp < 100 THEN 'Low' WHEN mrp < 200 THEN 'Medium' ELSE 'High' END"

MRP_PRICE_BAND_SQL = f"SELECT *, {PRICE_BAND_SQL_EXPR} AS mrp_category FROM outlet_sales"


def outlet_age_fixed_year(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Every sales row with ``outlet_age = year - opened_year`` (no clamping)."""
    return features.age_at_year(sales(spark, source_dir), "opened_year", year, "outlet_age")


OUTLET_AGE_FIXED_YEAR_SQL = "SELECT *, CAST(2025 - opened_year AS INTEGER) AS outlet_age FROM outlet_sales"


def outlet_age_as_of(
    spark: SparkSession, source_dir: str, as_of: _dt.date | str = _dt.date(2026, 1, 1)
) -> DataFrame:
    """Every sales row with the outlet's age in calendar years as of ``as_of``."""
    return features.age_at_date(sales(spark, source_dir), "opened_year", "outlet_age", as_of=as_of)


OUTLET_AGE_AS_OF_SQL = "SELECT *, CAST(2026 - opened_year AS INTEGER) AS outlet_age FROM outlet_sales"


def tier_factor_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with its location factor from ``tier_factors`` (NULL if none)."""
    factors = read_table(spark, source_dir, "tier_factors").withColumnRenamed("factor", "location_factor")
    return lookup_join(
        sales(spark, source_dir), factors, ["location_tier"], ["location_tier"], ["location_factor"]
    )


TIER_FACTOR_LOOKUP_SQL = """
SELECT s.*, t.factor AS location_factor
FROM outlet_sales s LEFT JOIN tier_factors t ON s.location_tier = t.location_tier
"""


def identity(value):
    """The demonstration per-value function: returns its argument unchanged."""
    return value


def visibility_udf_passthrough(
    spark: SparkSession, source_dir: str, fn: Callable = identity
) -> DataFrame:
    """Every sales row with ``fn`` applied to visibility, keeping its double type."""
    return features.map_column(sales(spark, source_dir), "visibility", fn)


VISIBILITY_UDF_PASSTHROUGH_SQL = "SELECT * FROM outlet_sales"


def add_salt_key(spark: SparkSession, source_dir: str, buckets: int = 10) -> DataFrame:
    """Every sales row with ``salt_key = <outlet_type>_<bucket>``, the bucket hashed from
    the row's own values."""
    return features.add_salt(sales(spark, source_dir), "outlet_type", buckets, "salt_key")
