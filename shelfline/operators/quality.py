"""Data-quality profiling: null counts, rule violations, repeats and side metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, non_null_count, null_count)`` for every column, from one pass.

    A NaN counts as present.  One aggregation computes all counts; the single wide row is
    then unpivoted, so the scan is shared by every column.
    """
    cols = list(cols or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        F.col("_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.non_null_count").alias("non_null_count"),
        (F.col("_rows") - F.col("_c.non_null_count")).alias("null_count"),
    )


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``(rule, violations)``: rows where each rule's predicate is true; NULL is no violation.

    Rows are never removed.  Every rule gets a row, with 0 when nothing violates it.
    """
    names = list(rules)
    wide = df.agg(*[F.count_if(rules[n]).alias(f"_r{i}") for i, n in enumerate(names)])
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("violations"))
                    for i, n in enumerate(names)
                ]
            )
        ).alias("_r")
    ).select("_r.rule", "_r.violations")


def observe_counts(
    df: DataFrame, rules: Mapping[str, Column], name: str = "quality"
) -> tuple[DataFrame, Observation]:
    """Attach row counts of each rule as metrics of whatever action later runs on ``df``.

    Unlike an accumulator, an observed metric is computed once per completed query, is not
    inflated by task retries, and is not pruned away when the counted column is unused.
    Read it with ``observation.get`` after an action on the returned DataFrame.
    """
    obs = Observation(name)
    observed = df.observe(obs, *[F.count_if(pred).alias(n) for n, pred in rules.items()])
    return observed, obs


def repeat_profile(
    df: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group: ``rows``, ``repeated_rows`` (rows minus distinct rows, all columns
    compared with NULLs equal) and a count of rows satisfying each of ``measures``.

    Rows are first collapsed to distinct rows with their multiplicity (a partially
    aggregated shuffle hashed on every column, which spreads hot groups evenly); the
    per-group totals are then a second, much smaller aggregation.
    """
    measures = dict(measures or {})
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    aggs = [
        F.sum("_m").alias("rows"),
        *[F.sum(F.when(pred, F.col("_m")).otherwise(F.lit(0))).alias(n) for n, pred in measures.items()],
        F.sum(F.col("_m") - 1).alias("repeated_rows"),
    ]
    return distinct.groupBy(*group_by).agg(*aggs)


def quality_check(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``(rule, violations)`` per rule without removing rows (see :func:`rule_counts`)."""
    return rule_counts(df, rules)
