"""The consolidated end-to-end sales job."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, joins, quality, ranking
from ..sources import files
from ..sources.tables import read_table, sales
from ..workspace import fresh_dir
from .reporting import JobMetrics, attach_metrics, report


def consolidated(
    spark: SparkSession,
    df: DataFrame,
    tier_factors: DataFrame,
    target: str,
    as_of: _dt.date | str = _dt.date(2026, 1, 1),
    salt_buckets: int = 10,
) -> tuple[DataFrame, dict]:
    """Quality count, outlet age, item-type join, salt, row numbers, tier factor,
    a flat table that cuts the lineage, read back with merged schemas, and a partitioned publish.

    Returns the published rows (read back) and the run's metrics: ``invalid_mrp`` (rows
    with ``mrp <= 0`` before the join), ``tier2_rows`` and ``zero_visibility`` (after it).
    """
    invalid_mrp = df.agg(F.count_if(F.col("mrp") <= 0)).first()[0]

    aged = features.age_at_date(df, "opened_year", "outlet_age", as_of=as_of)
    dim = df.select("item_type").where(F.col("item_type").isNotNull()).distinct()
    joined = joins.broadcast_join(aged, dim, ["item_type"], how="inner")
    salted = features.add_salt(joined, "outlet_type", salt_buckets, "salt_key", salt_from=df.columns)
    numbered = ranking.rank_within(salted, ["outlet_type"], "sales", "rank", method="row_number")
    factors = tier_factors.withColumnRenamed("factor", "location_factor")
    enriched = joins.lookup_join(
        numbered, factors, ["location_tier"], ["location_tier"], ["location_factor"]
    )

    observed, obs = quality.observe_counts(
        enriched,
        {"tier2_rows": F.col("location_tier") == "Tier 2", "zero_visibility": F.col("visibility") == 0},
        name="consolidated_after_join",
    )
    # The flat table is the checkpoint too: what follows reads it and never ranks again.
    flat = f"{target}/flat"
    files.write_parquet(observed, flat)
    metrics = {"invalid_mrp": invalid_mrp, **obs.get}
    saved = files.read_parquet_merged(spark, flat)

    published = f"{target}/published"
    # There are few outlet types, so each task may write its own file for each.
    files.write_partitioned(saved, published, ["outlet_type"], rebalance=False)
    out = spark.read.schema(saved.schema).parquet(published).select(*saved.columns)
    report("sales_consolidated_job", metrics)
    return out, metrics


def sales_consolidated_job(
    spark: SparkSession,
    source_dir: str,
    as_of: _dt.date | str = _dt.date(2026, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """The consolidated job over the stored tables; metrics ride on ``job_metrics``."""
    target = target or fresh_dir(spark, "sales_consolidated")
    out, metrics = consolidated(
        spark, sales(spark, source_dir), read_table(spark, source_dir, "tier_factors"), target, as_of
    )
    return attach_metrics(out, JobMetrics(metrics))



def sales_pipeline(
    spark: SparkSession, source: str, target: str, as_of: _dt.date | str = _dt.date(2026, 1, 1)
) -> tuple[DataFrame, dict]:
    """The consolidated job over the tables stored in ``source``, publishing under
    ``target``: ``(published rows, metrics)``."""
    return consolidated(
        spark, sales(spark, source), read_table(spark, source, "tier_factors"), target, as_of
    )
