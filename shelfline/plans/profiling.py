"""Profiling and data-quality jobs over the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import is_missing, known
from ..operators import quality
from ..operators.joins import broadcast_if_small, lookup_join
from ..operators.sizing import BROADCAST_ROW_LIMIT
from ..schema import SALES_COLUMNS
from ..sources.tables import read_table, sales
from ..workspace import fresh_dir
from .reporting import JobMetrics, attach_metrics


def quality_rules() -> dict:
    """The data-quality rules of the sales table, as predicates over a row.

    A comparison with NULL is not a violation; ``missing_weight`` counts NULL and NaN.
    """
    return {
        "mrp_not_positive": F.col("mrp") <= 0,
        "zero_visibility": F.col("visibility") == 0,
        "missing_weight": is_missing("item_weight"),
        "negative_sales": F.col("sales") < 0,
    }


def null_count_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present and missing value counts of every sales column, from one scan."""
    return quality.null_profile(sales(spark, source_dir))


NULL_COUNT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM outlet_sales"
    for c in SALES_COLUMNS
)


def invalid_mrp_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose list price is zero or negative (NULL and NaN prices are not invalid)."""
    return sales(spark, source_dir).agg(F.count_if(F.col("mrp") <= 0).alias("invalid_mrp"))


INVALID_MRP_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE mrp <= 0) AS BIGINT) AS invalid_mrp FROM outlet_sales
"""


def quality_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per data-quality rule, one row per rule, rows kept."""
    return quality.rule_counts(sales(spark, source_dir), quality_rules())


QUALITY_RULE_COUNTS_SQL = """
SELECT 'mrp_not_positive' AS rule, CAST(count(*) FILTER (WHERE mrp <= 0) AS BIGINT) AS violations FROM outlet_sales
UNION ALL SELECT 'zero_visibility', CAST(count(*) FILTER (WHERE visibility = 0) AS BIGINT) FROM outlet_sales
UNION ALL SELECT 'missing_weight', CAST(count(*) FILTER (WHERE item_weight IS NULL OR isnan(item_weight)) AS BIGINT) FROM outlet_sales
UNION ALL SELECT 'negative_sales', CAST(count(*) FILTER (WHERE sales < 0) AS BIGINT) FROM outlet_sales
"""


def data_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per outlet: rows, rule violations and exactly repeated rows."""
    rules = quality_rules()
    return quality.repeat_profile(
        sales(spark, source_dir),
        ["outlet_id"],
        {
            "invalid_mrp": rules["mrp_not_positive"],
            "zero_visibility": rules["zero_visibility"],
            "missing_weight": rules["missing_weight"],
        },
    ).select("outlet_id", "rows", "invalid_mrp", "zero_visibility", "missing_weight", "repeated_rows")


DATA_QUALITY_SCORECARD_SQL = """
WITH d AS (SELECT outlet_id, count(*) AS n FROM (SELECT DISTINCT * FROM outlet_sales) GROUP BY outlet_id)
SELECT s.outlet_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE mrp <= 0) AS BIGINT) AS invalid_mrp,
       CAST(count(*) FILTER (WHERE visibility = 0) AS BIGINT) AS zero_visibility,
       CAST(count(*) FILTER (WHERE item_weight IS NULL OR isnan(item_weight)) AS BIGINT) AS missing_weight,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows
FROM outlet_sales s JOIN d ON s.outlet_id IS NOT DISTINCT FROM d.outlet_id
GROUP BY s.outlet_id
"""


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing files (load and path) whose rows were loaded more than once."""
    profile = quality.repeat_profile(sales(spark, source_dir), ["load_id", "source_file"])
    return profile.where(F.col("repeated_rows") > 0).select(
        "load_id", "source_file", "rows", "repeated_rows"
    )


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH d AS (SELECT load_id, source_file, count(*) AS n FROM (SELECT DISTINCT * FROM outlet_sales) GROUP BY ALL)
SELECT s.load_id, s.source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows
FROM outlet_sales s JOIN d
  ON s.load_id IS NOT DISTINCT FROM d.load_id AND s.source_file IS NOT DISTINCT FROM d.source_file
GROUP BY s.load_id, s.source_file
HAVING count(*) - any_value(d.n) > 0
"""


def report_delay_days(week_start: str = "week_start", reported_at: str = "reported_at"):
    """Days (fractional) from the end of the sales week (00:00 of week_start + 7 days) to
    the report's arrival."""
    week_end = F.date_add(F.col(week_start), 7).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", week_end, F.col(reported_at).cast("timestamp_ntz"))
    return micros / F.lit(86_400_000_000.0)


def late_report_summary(
    spark: SparkSession, source_dir: str, late_after_days: float = 7.0
) -> DataFrame:
    """Per outlet: rows, rows reported more than ``late_after_days`` after their week
    ended, and the longest delay in days."""
    df = sales(spark, source_dir).withColumn("_delay", report_delay_days())
    return df.groupBy("outlet_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
        F.max("_delay").alias("max_delay_days"),
    )


LATE_REPORT_SUMMARY_SQL = """
WITH d AS (
  SELECT outlet_id,
         date_diff('microsecond', CAST(week_start + 7 AS TIMESTAMP), reported_at) / 86400000000.0 AS delay
  FROM outlet_sales)
SELECT outlet_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 7) AS BIGINT) AS late_rows,
       max(delay) AS max_delay_days
FROM d GROUP BY outlet_id
"""


_OUTLET_ATTRIBUTES = ["opened_year", "outlet_size", "location_tier", "outlet_type"]


def outlet_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows whose outlet attributes differ (NULL-safely) from the outlet registry,
    counted per outlet, attribute and reported value."""
    df = sales(spark, source_dir).select("outlet_id", *_OUTLET_ATTRIBUTES)
    registry = read_table(spark, source_dir, "outlet_registry").select(
        "outlet_id", *[F.col(a).alias(f"reg_{a}") for a in _OUTLET_ATTRIBUTES]
    )
    joined = lookup_join(
        df, registry, ["outlet_id"], ["outlet_id"], [f"reg_{a}" for a in _OUTLET_ATTRIBUTES]
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(f"reg_{a}").cast("string").alias("registry_value"),
                F.col(a).cast("string").alias("reported_value"),
                (~F.col(a).eqNullSafe(F.col(f"reg_{a}"))).alias("differs"),
            )
            for a in _OUTLET_ATTRIBUTES
        ]
    )
    conflicts = (
        joined.select("outlet_id", F.explode(pairs).alias("_p"))
        .where(F.col("_p.differs"))
        .select("outlet_id", "_p.attribute", "_p.registry_value", "_p.reported_value")
    )
    return conflicts.groupBy("outlet_id", "attribute", "registry_value", "reported_value").agg(
        F.count(F.lit(1)).alias("rows")
    )


OUTLET_ATTRIBUTE_CONFLICTS_SQL = """
WITH j AS (
  SELECT s.outlet_id, s.opened_year, s.outlet_size, s.location_tier, s.outlet_type,
         r.opened_year AS r_year, r.outlet_size AS r_size, r.location_tier AS r_tier, r.outlet_type AS r_type
  FROM outlet_sales s LEFT JOIN outlet_registry r ON s.outlet_id = r.outlet_id),
u AS (
  SELECT outlet_id, 'opened_year' AS attribute, CAST(r_year AS VARCHAR) AS registry_value,
         CAST(opened_year AS VARCHAR) AS reported_value FROM j WHERE opened_year IS DISTINCT FROM r_year
  UNION ALL SELECT outlet_id, 'outlet_size', r_size, outlet_size FROM j WHERE outlet_size IS DISTINCT FROM r_size
  UNION ALL SELECT outlet_id, 'location_tier', r_tier, location_tier FROM j WHERE location_tier IS DISTINCT FROM r_tier
  UNION ALL SELECT outlet_id, 'outlet_type', r_type, outlet_type FROM j WHERE outlet_type IS DISTINCT FROM r_type)
SELECT outlet_id, attribute, registry_value, reported_value, CAST(count(*) AS BIGINT) AS rows
FROM u GROUP BY ALL
"""


def unknown_item_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item types of the sales table that the category dimension lacks, with row counts."""
    df = sales(spark, source_dir).where(F.col("item_type").isNotNull())
    dim = read_table(spark, source_dir, "item_types").select("item_type")
    unknown = df.join(broadcast_if_small(dim, BROADCAST_ROW_LIMIT), on="item_type", how="left_anti")
    return unknown.groupBy("item_type").agg(F.count(F.lit(1)).alias("rows"))


UNKNOWN_ITEM_TYPES_SQL = """
SELECT item_type, CAST(count(*) AS BIGINT) AS rows FROM outlet_sales
WHERE item_type IS NOT NULL AND item_type NOT IN (SELECT item_type FROM item_types)
GROUP BY item_type
"""


def sales_totals_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-table mean known item weight, total sales and row count."""
    return sales(spark, source_dir).agg(
        F.avg(known("item_weight")).alias("avg_weight"),
        F.sum("sales").alias("total_sales"),
        F.count(F.lit(1)).alias("row_count"),
    )


SALES_TOTALS_SUMMARY_SQL = """
SELECT avg(item_weight) FILTER (WHERE NOT isnan(item_weight)) AS avg_weight,
       sum(sales) AS total_sales, CAST(count(*) AS BIGINT) AS row_count
FROM outlet_sales
"""


def zero_visibility_observed(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The sales rows, unchanged, with the number of rows of zero visibility as a metric.

    The job passes the rows on to a table of its own and counts during that one complete
    pass, so ``job_metrics.get()`` has the exact count whatever is done with the result.
    """
    observed, obs = quality.observe_counts(
        sales(spark, source_dir), {"zero_visibility": F.col("visibility") == 0}, name="zero_visibility"
    )
    target = target or fresh_dir(spark, "observed_sales")
    observed.write.parquet(target)
    passed = spark.read.schema(observed.schema).parquet(target)
    return attach_metrics(passed, JobMetrics(dict(obs.get)))


ZERO_VISIBILITY_OBSERVED_SQL = "SELECT * FROM outlet_sales"
