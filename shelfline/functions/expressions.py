"""Small reusable column expressions: bands, salt buckets, lookups and NaN-aware tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL or NaN (for doubles)."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def known(c: str | Column) -> Column:
    """The value, or NULL where it is NULL or NaN: feed this to ``avg`` to skip NaN."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def band(value: str | Column, upper_bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first band whose exclusive upper bound exceeds ``value``.

    ``labels`` has one more entry than ``upper_bounds``; the last label is the fall-through
    and also receives NULL and NaN values, since no comparison with them is true.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("labels must have exactly one more entry than upper_bounds")
    value = col_of(value)
    expr = None
    for bound, label in zip(upper_bounds, labels):
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def row_hash(columns: Sequence[str | Column]) -> Column:
    """A 64-bit hash of the given columns; equal rows hash equally."""
    return F.xxhash64(*[col_of(c) for c in columns])


def salt_bucket(columns: Sequence[str | Column], buckets: int) -> Column:
    """A bucket 0..buckets-1 that is a deterministic function of the given columns."""
    return F.pmod(row_hash(columns), F.lit(buckets)).cast("int")


def salted_label(key: str | Column, bucket: Column) -> Column:
    """``<key>_<bucket>``; NULL when the key is NULL."""
    return F.concat(col_of(key), F.lit("_"), bucket.cast("string"))


def map_lookup(key: str | Column, mapping: Mapping, default=None) -> Column:
    """The mapped value of ``key``, or ``default`` when absent or NULL."""
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), col_of(key))
    return found if default is None else F.coalesce(found, F.lit(default))


def replace_values(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact-match replacement; unmatched values and NULL pass through."""
    c = col_of(c)
    return F.coalesce(map_lookup(c, mapping), c)
