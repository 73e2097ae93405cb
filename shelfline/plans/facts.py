"""The analysis-ready fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..operators.merge import latest_per_key
from ..schema import REPORT_KEY
from ..sources import files
from ..sources.tables import read_table, sales
from ..workspace import fresh_dir

LATEST = ["reported_at", "load_id", "sales", "mrp", "item_type"]
FACT_COLUMNS = [*REPORT_KEY, "item_type", "category", "mrp", "sales", "outlet_type", "location_tier", "city", "reported_at", "load_id"]


def plain(name: str) -> Column:
    """A name without letter case and outer spaces."""
    return F.lower(F.trim(name))


def match_names(df: DataFrame, names: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """``df`` with ``name`` as spelt in the table ``names``, and that table's columns ``keep``.

    A name that is in the table as it is stays; else the first by code point counts that is
    equal but for letter case and outer spaces.  Names found neither way stay, with nulls."""
    exact = names.select(F.col(name).alias("_exact"), F.struct(name, *keep).alias("_same"))
    alike = names.groupBy(plain(name).alias("_plain")).agg(F.min(F.struct(name, *keep)).alias("_alike"))
    found = lookup_join(df.withColumn("_name", plain(name)), exact, [name], ["_exact"], ["_same"])
    found = lookup_join(found, alike, ["_name"], ["_plain"], ["_alike"])
    match = F.coalesce("_same", "_alike")
    found = found.withColumns({name: F.coalesce(match[name], name), **{k: match[k] for k in keep}})
    return found.drop("_name", "_same", "_alike")


def fact_rows(reports: DataFrame, item_types: DataFrame, registry: DataFrame) -> DataFrame:
    """The latest report of every item, outlet and week, with repaired item types and the
    registry's outlet attributes (FACT_COLUMNS)."""
    reports = reports.withColumn("item_id", F.trim("item_id")).select(*REPORT_KEY, *LATEST)
    latest = latest_per_key(reports, REPORT_KEY, [F.col(c) for c in LATEST])
    typed = match_names(latest, item_types, "item_type", ["category"])
    return lookup_join(typed, registry, ["outlet_id"], ["outlet_id"], ["outlet_type", "location_tier", "city"]).select(*FACT_COLUMNS)


def sales_fact_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the fact table and publish it by outlet type, replacing an earlier one at
    ``target``; returns what was published."""
    target = target or fresh_dir(spark, "sales_facts")
    facts = fact_rows(sales(spark, source_dir), read_table(spark, source_dir, "item_types"), read_table(spark, source_dir, "outlet_registry"))
    files.write_partitioned(facts, target, ["outlet_type"])
    return spark.read.schema(facts.schema).parquet(target).select(*FACT_COLUMNS)


SALES_FACT_BUILD_SQL = """
WITH latest AS (
  SELECT * REPLACE (trim(item_id, ' ') AS item_id) FROM outlet_sales
  QUALIFY row_number() OVER (PARTITION BY trim(item_id, ' '), outlet_id, week_start ORDER BY reported_at DESC NULLS LAST,
    load_id DESC NULLS LAST, sales DESC NULLS LAST, mrp DESC NULLS LAST, item_type DESC NULLS LAST) = 1
), alike AS (
  SELECT lower(trim(item_type, ' ')) AS plain, min(item_type) AS item_type FROM item_types GROUP BY 1
), named AS (
  SELECT l.*, coalesce(e.item_type, a.item_type) AS matched FROM latest l
  LEFT JOIN item_types e ON e.item_type = l.item_type LEFT JOIN alike a ON a.plain = lower(trim(l.item_type, ' '))
)
SELECT n.item_id, n.outlet_id, n.week_start, coalesce(n.matched, n.item_type) AS item_type, t.category, n.mrp, n.sales,
  r.outlet_type, r.location_tier, r.city, n.reported_at, n.load_id
FROM named n LEFT JOIN item_types t ON t.item_type = n.matched LEFT JOIN outlet_registry r ON r.outlet_id = n.outlet_id
"""
