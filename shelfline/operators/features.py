"""Derived columns: price bands, ages, map lookups and user-supplied per-value functions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import band, map_lookup, salt_bucket, salted_label


def add_band(
    df: DataFrame, col: str, upper_bounds: Sequence[float], labels: Sequence[str], out: str
) -> DataFrame:
    """Add ``out``: the label of ``col``'s band (exclusive upper bounds; NULL and NaN get
    the last label)."""
    return df.withColumn(out, band(col, upper_bounds, labels))


def age_at_year(df: DataFrame, year_col: str, year: int, out: str) -> DataFrame:
    """Add ``out = year - year_col`` (NULL stays NULL, no clamping at zero)."""
    return df.withColumn(out, (F.lit(int(year)) - F.col(year_col)).cast("int"))


def age_at_date(
    df: DataFrame, year_col: str, out: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Add ``out = year(as_of) - year_col``.

    With ``as_of`` given the result does not depend on the clock; without it the current
    date is used (fixed once per query by Spark).
    """
    if as_of is None:
        ref = F.current_date()
    else:
        ref = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)))
    return df.withColumn(out, (F.year(ref) - F.col(year_col)).cast("int"))


def lookup_map(df: DataFrame, key: str, mapping: Mapping, out: str, default=None) -> DataFrame:
    """Add ``out`` from a literal map keyed by ``key``; absent or NULL keys get ``default``.

    The map is part of the plan, so every task has it without a join.  Keep such maps
    small; a large lookup belongs in a table joined with ``joins.lookup_join``.
    """
    return df.withColumn(out, map_lookup(key, mapping, default))


def add_salt(
    df: DataFrame, key: str, buckets: int = 10, out: str = "salt_key", salt_from: Sequence[str] | None = None
) -> DataFrame:
    """Add ``out = <key>_<bucket>`` with a bucket 0..buckets-1 hashed from ``salt_from``
    (default: every column), so equal rows share a bucket and reruns agree.  NULL keys
    give NULL."""
    bucket = salt_bucket(list(salt_from or df.columns), buckets)
    return df.withColumn(out, salted_label(key, bucket))


def map_column(
    df: DataFrame, col: str, fn: Callable, return_type: T.DataType | None = None
) -> DataFrame:
    """Apply a Python function of one value to ``col``.

    The result keeps the column's type unless ``return_type`` says otherwise.  Values are
    shipped to Python in Arrow batches; prefer a built-in expression where one exists.
    """
    rtype = return_type or df.schema[col].dataType
    udf = F.udf(fn, rtype, useArrow=True)
    return df.withColumn(col, udf(F.col(col)))
