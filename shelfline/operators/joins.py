"""Joins: checked broadcast joins, dimension lookups and a skew-tolerant equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import row_hash
from .sizing import BROADCAST_ROW_LIMIT, has_at_most


def broadcast_if_small(dim: DataFrame, max_rows: int) -> DataFrame:
    """``dim`` with a broadcast hint when it provably has at most ``max_rows`` rows.

    Beyond the bound the side is left to Spark's planner, which shuffles both sides (and,
    under adaptive execution, may still broadcast it if its runtime size is small).
    """
    return F.broadcast(dim) if has_at_most(dim, max_rows) else dim


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    keep: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    small: bool | None = None,
) -> DataFrame:
    """Add ``keep`` columns of ``dim`` to every row of ``df`` by exact key match.

    Keeps ``df``'s columns and order, then ``keep``.  A NULL key matches nothing.  The
    dimension's keys should be unique, or rows multiply as in any join.  ``small`` says
    whether the dimension is already known to fit the broadcast bound; by default it is
    checked.
    """
    right = dim.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(right_on)], *keep)
    cond = [df[l] == right[f"_k{i}"] for i, l in enumerate(left_on)]
    if small is None:
        side = broadcast_if_small(right, max_broadcast_rows)
    else:
        side = F.broadcast(right) if small else right
    joined = df.join(side, on=cond, how=how)
    return joined.select(*[df[c] for c in df.columns], *[right[k] for k in keep])


def broadcast_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Equi-join ``fact`` to a small dimension, broadcasting the dimension when its row
    count is proven below ``max_broadcast_rows``.  Keeps ``fact``'s column order, then
    the dimension's non-key columns."""
    extra = [c for c in dim.columns if c not in on]
    return lookup_join(fact, dim, on, on, extra, how=how, max_broadcast_rows=max_broadcast_rows)


def hot_keys(df: DataFrame, on: Sequence[str], share: float) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``df``.

    At most ``1 / share`` keys can qualify, so the result is bounded by construction and
    may be broadcast.  The count is a partially aggregated group-by.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > total * F.lit(share)).select(*on)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    buckets: int = 32,
    hot_share: float = 0.01,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Equi-join where a few keys of ``left`` hold a large share of its rows.

    * When ``right`` provably fits the broadcast bound, it is broadcast: no shuffle of
      ``left`` at all, so hot keys cost nothing extra.
    * Otherwise the keys holding more than ``hot_share`` of ``left`` (at most
      ``1 / hot_share`` of them) are found with an aggregation.  Rows of ``left`` with a
      hot key are spread over ``buckets`` salt values by a hash of the whole row, and the
      matching rows of ``right`` are replicated once per salt value; every other key keeps
      salt 0.  The join on (key, salt) then splits each hot key over ``buckets`` tasks.

    ``how`` may be ``inner`` or ``left``.  The result equals the plain join, row for row.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    extra = [c for c in right.columns if c not in on]
    if has_at_most(right, max_broadcast_rows):
        return lookup_join(left, right, on, on, extra, how=how, small=True)

    hot = F.broadcast(hot_keys(left, on, hot_share).withColumn("_hot", F.lit(True)))
    salted_left = (
        left.join(hot, on=list(on), how="left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(row_hash([F.col(c) for c in left.columns]), F.lit(buckets)))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop("_hot")
    )
    salted_right = (
        right.join(hot, on=list(on), how="left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ),
        )
        .drop("_hot")
    )
    joined = salted_left.join(salted_right, on=[*on, "_salt"], how=how)
    return joined.select(*left.columns, *extra)


def attach(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = True,
) -> DataFrame:
    """Join ``right``'s non-key columns onto ``left`` by ``keys``, keeping ``left``'s
    columns and order.

    ``right`` may be derived from ``left`` (an aggregate joined back to its source): its
    key columns are renamed first, so the self-join is unambiguous.  With ``null_safe``
    NULL keys match each other, as they do in a group-by.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
        *[c for c in right.columns if c not in keys],
    )
    cond = [
        (left[k].eqNullSafe(renamed[f"_rk{i}"]) if null_safe else left[k] == renamed[f"_rk{i}"])
        for i, k in enumerate(keys)
    ]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"_rk{i}" for i in range(len(keys))])
