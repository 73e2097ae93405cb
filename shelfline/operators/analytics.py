"""Aggregations: summaries, grouped statistics, shares, pivots, salting, sketches, samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import known, salt_bucket
from .joins import attach


def share_of_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out = value / total * 100``, total being the sum of non-NULL ``value``.

    The total is a scalar subquery (one partial/final aggregation, inlined as a value), not
    ``sum() OVER ()``, which would move every row into one partition.  A zero or NULL total
    gives NULL shares.
    """
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(out, F.try_divide(F.col(value), total) * F.lit(100.0))


def share_within(
    df: DataFrame, outer: Sequence[str], inner: Sequence[str], value: str,
    total_out: str = "total_sales", share_out: str = "share_pct",
) -> DataFrame:
    """Per (outer, inner) group: the sum of ``value`` and its percentage of the outer
    group's sum.  Both sums are partially aggregated; the outer totals are a second
    aggregation over the already small inner table, joined back on the outer keys."""
    inner_sums = df.groupBy(*outer, *inner).agg(F.sum(value).alias(total_out))
    outer_sums = inner_sums.groupBy(*outer).agg(F.sum(total_out).alias("_outer"))
    joined = attach(inner_sums, outer_sums, outer, how="inner")
    return joined.select(
        *outer, *inner, total_out,
        (F.lit(100.0) * F.try_divide(F.col(total_out), F.col("_outer"))).alias(share_out),
    )


def pivot_mean(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    value: str,
    values: Sequence,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Cross-tab of the mean of ``value``: one row per ``rows`` group, one column per entry
    of ``values`` (matched exactly).  Groups whose rows match no listed value still appear.

    The pivot values are given, so Spark skips its discovery job; ``names`` renames the
    value columns by position, which keeps raw labels that differ only in case (``Low Fat``
    and ``low fat``) from producing clashing column names.
    """
    wide = df.groupBy(*rows).pivot(column, list(values)).agg(F.avg(value))
    names = list(names) if names is not None else [str(v) for v in values]
    return wide.toDF(*rows, *names)


def salted_count(
    df: DataFrame,
    key: str,
    buckets: int = 10,
    merge: bool = False,
    salt_from: Sequence[str] | None = None,
    salt_out: str = "salt",
) -> DataFrame:
    """Row counts per ``key`` spread over ``buckets`` salt values.

    The salt is a hash of ``salt_from`` (default: every column), so equal rows share a
    bucket and reruns agree.  With ``merge`` the bucket counts are summed back per key,
    which equals the plain grouped count.
    """
    salt = salt_bucket(list(salt_from or df.columns), buckets)
    per_bucket = df.groupBy(F.col(key), salt.alias(salt_out)).agg(F.count(F.lit(1)).alias("count"))
    if not merge:
        return per_bucket
    return per_bucket.groupBy(key).agg(F.sum("count").cast("long").alias("count"))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    rows_out: str = "rows",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: the count of non-NULL, non-NaN ``value`` and approximate quantiles of it.

    Uses Spark's Greenwald-Khanna summaries (``percentile_approx``); each answer is one of
    the group's values within ``1 / accuracy`` of the exact rank.  Summaries merge map-side,
    so a hot group costs one summary per task.
    """
    v = known(value)
    probs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        F.count(v).alias(rows_out), F.percentile_approx(v, probs, accuracy).alias("_q")
    )
    return agg.select(
        *keys, rows_out, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def approx_distinct(
    df: DataFrame, keys: Sequence[str], value: str, out: str, rsd: float = 0.01
) -> DataFrame:
    """Per group: HyperLogLog++ estimate of the distinct non-NULL ``value`` count."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(out))


def stratified_sample(
    df: DataFrame,
    key: str,
    fractions: Mapping | float,
    seed: int,
    null_fraction: float | None = None,
    row: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` maps stratum values to probabilities, or is one probability for every
    stratum.  ``null_fraction`` applies to the NULL stratum (default: the single fraction,
    or 0 with a mapping).  ``row`` names columns that identify a row: its draw is then a hash of them
    and the seed, the same however the input is split.  Without them the draw is
    ``rand(seed)``, which depends on the splits of the scan.
    """
    if isinstance(fractions, Mapping):
        pairs = []
        for k, p in fractions.items():
            pairs += [F.lit(k), F.lit(float(p))]
        prob = F.try_element_at(F.create_map(*pairs), F.col(key))
        prob = F.when(F.col(key).isNull(), F.lit(float(null_fraction or 0.0))).otherwise(
            F.coalesce(prob, F.lit(0.0))
        )
    else:
        p = float(fractions)
        prob = F.when(F.col(key).isNull(), F.lit(float(p if null_fraction is None else null_fraction))).otherwise(
            F.lit(p)
        )
    draw = F.rand(seed)
    if row:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row), 11) * F.lit(2.0**-53)
    return df.where(draw < prob)


def group_totals(
    df: DataFrame, keys: Sequence[str | Column], value: str, rows_out: str = "rows", total_out: str = "total_sales"
) -> DataFrame:
    """Per group: row count and the sum of non-NULL ``value`` (NULL if none)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows_out), F.sum(value).alias(total_out)
    )


def summarize(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """One row of whole-table aggregates, e.g. ``{"total": F.sum("sales")}``."""
    return df.agg(*[expr.alias(name) for name, expr in aggs.items()])


def group_mean(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Mean of non-NULL ``value`` per group (NULL keys form a group)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(out))


def group_count(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per group (NULL keys form a group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``cols`` (NULL is a value), e.g. a dimension."""
    return df.select(*cols).distinct()
