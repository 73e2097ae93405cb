"""Row filters, imputation, value standardisation and duplicate removal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import is_missing, known, replace_values
from .joins import attach, lookup_join


def filter_rows(df: DataFrame, *predicates: Column | str) -> DataFrame:
    """Rows for which every predicate is true; a NULL predicate drops the row.

    Predicates stay native expressions so Catalyst pushes them into the scan.
    """
    if not predicates:
        return df
    cond = reduce(lambda a, b: a & b, [F.expr(p) if isinstance(p, str) else p for p in predicates])
    return df.where(cond)


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Scalar-subquery columns holding the mean of each column, NULL and NaN skipped.

    Spark runs each subquery once and inlines its single value into the main plan, so the
    whole-table mean costs one partial/final aggregation and no join.
    """
    stats = df.agg(*[F.avg(known(c)).alias(c) for c in cols])
    return {c: stats.select(F.col(c)).scalar() for c in cols}


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULL and NaN in ``cols`` by the column's mean over known values.

    An all-missing column stays NULL; integer columns are widened to double.
    """
    means = column_means(df, cols)
    out = df
    for c in cols:
        out = out.withColumn(
            c, F.when(is_missing(F.col(c).cast("double")), means[c]).otherwise(F.col(c).cast("double"))
        )
    return out


def impute_by_key(df: DataFrame, col: str, key: str | Sequence[str]) -> DataFrame:
    """Replace NULL and NaN in ``col`` by the mean of ``col`` over the same key, falling
    back to the whole-table mean (NULL when no value is known at all).

    Only rows that need a value travel through the join: rows with a known value pass
    straight through, so the shuffle carries the missing rows alone, not the whole table.
    The per-key means come from a partially aggregated group-by.
    """
    keys = [key] if isinstance(key, str) else list(key)
    overall = column_means(df, [col])[col]
    key_means = df.groupBy(*keys).agg(F.avg(known(col)).alias("_key_mean"))
    present = df.where(~is_missing(col))
    missing = df.where(is_missing(col))
    filled = attach(missing, key_means, keys, how="left").select(
        *[F.coalesce(F.col("_key_mean"), overall).alias(c) if c == col else F.col(c) for c in df.columns]
    )
    return present.unionByName(filled)


def standardize_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact matches of ``mapping`` keys in ``col``; other values and NULL stay."""
    return df.withColumn(col, replace_values(col, mapping))


def standardize_with_table(
    df: DataFrame, col: str, fixes: DataFrame, raw: str = "raw_label", clean: str = "clean_label"
) -> DataFrame:
    """Replace ``col`` by ``fixes[clean]`` where it equals ``fixes[raw]`` exactly.

    The correction table is joined (broadcast when its size is proven small).  Its raw
    labels must be unique, which the table promises, so no row is repeated.
    """
    fixes = fixes.select(F.col(raw).alias("_raw"), F.col(clean).alias("_clean"))
    joined = lookup_join(df, fixes, left_on=[col], right_on=["_raw"], keep=["_clean"])
    return joined.withColumn(col, F.coalesce(F.col("_clean"), F.col(col))).drop("_clean")


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """One whole row per key (NULL keys compare equal).

    Without ``order_by`` the survivor is any row of the key (taken whole, as one struct).  With it, the row with the
    smallest ordering value survives; ``order_by`` should be total for a stable result.
    Both forms are hash aggregations with map-side combining, so a hot key costs one
    partial row per task instead of one task holding every copy.
    """
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*payload)
    chosen = F.any_value(row) if order_by is None else F.min_by(row, F.struct(*order_by))
    picked = df.groupBy(*keys).agg(chosen.alias("_row"))
    return picked.select(*[F.col(k) for k in keys], "_row.*").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each exactly repeated row (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()
