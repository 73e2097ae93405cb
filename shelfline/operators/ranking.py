"""Ranking rows within groups, split so that one large group does not land in one task.

A plain ``Window.partitionBy(group)`` sends every row of a group to a single task; with a
handful of groups (or one group holding a third of the table) that task does all the
sorting.  :func:`rank_within` instead cuts each large group into contiguous ranges of the
ordering value, using approximate quantiles of that value as range boundaries:

1. a partially aggregated count per group finds the *large* groups, those holding more
   than ``1 / splits`` of all rows; at most ``splits`` groups can qualify;
2. one aggregation over the rows of large groups computes quantile boundaries of the
   value, as many as the group's share of ``splits``, and its NULL and NaN counts: a table
   of about ``splits`` values in all, bounded by construction and broadcast;
3. every row gets the index of its range (small groups keep a single range), looked up
   first among some of the boundaries and then between two of these.  A value that ``k``
   boundaries equal holds about ``k / splits`` of all rows and always closes its range; its rows, and the rows of the NULL and NaN ranges, are spread by a row hash
   over several *tie buckets* that follow the untied rows of the range;
4. a window partitioned by (group, range, tie bucket) ranks rows inside their cell - one
   shuffle of the data, and no task holds much more than ``1 / splits`` of it;
5. a count per cell gives each cell's offset inside its group (a running sum per
   group), which is added to the local position; tied rows all take the offset of their
   value's first bucket, so ``rank`` is exact.  The offsets join uses the window's own
   partitioning, so the ranked rows are not shuffled again.

The result is exact: the same ``rank`` (ties share a rank and leave gaps) or
``row_number`` (ties numbered in a deterministic order) as the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from .joins import attach
from .layout import checkpoint_table


def _default_splits(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    method: str = "rank",
    descending: bool = True,
    splits: int | None = None,
    accuracy: int | None = None,
    materialize_input: bool = False,
) -> DataFrame:
    """Add ``out``: the position of each row within its group of ``keys`` by ``value``.

    ``value`` is a numeric column.  Descending order puts NaN first and NULL last;
    ascending order puts NULL first and NaN last (Spark's own conventions).  ``method`` is
    ``"rank"`` (1 + rows strictly before; ties share) or ``"row_number"`` (1..n, ties broken
    by a hash of the whole row so reruns agree).  NULL keys form one group.

    The input is read in more than one pass, so it must give the same rows each time it
    is evaluated.  A table scan and row-wise expressions do; floating-point sums of an
    aggregation may not (partial sums merge in arrival order).  Pass
    ``materialize_input=True`` for such inputs: they are checkpointed to the shared
    checkpoint folder first.
    """
    if method not in ("rank", "row_number"):
        raise ValueError("method must be 'rank' or 'row_number'")
    keys = list(keys)
    if materialize_input:
        df = checkpoint_table(df)
    subbed = range_buckets(df, keys, value, descending, splits, accuracy)

    # The group is carried as one never-NULL struct, so NULL keys form one group and the
    # offsets join below uses plain equality on exactly the window's partitioning
    # columns: the ranked rows are not shuffled a second time.
    subbed = subbed.withColumn("_g", F.struct(*[F.col(k) for k in keys]))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    w = Window.partitionBy("_g", "_sub", "_tie")
    if method == "rank":
        local = F.rank().over(w.orderBy(order))
    else:
        # Ties are ordered by a hash of the whole row: identical rows are
        # interchangeable, so reruns and retried tasks number rows the same way.
        local = F.row_number().over(w.orderBy(order, F.col("_h")))
    ranked = subbed.withColumn("_local", local)

    counts = subbed.groupBy("_g", "_sub", "_tie").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy("_g").orderBy("_sub", "_tie").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Rows of a tied value all rank 1 + the rows before its first bucket.
    first_tied = F.min(F.when(F.col("_tie") > 0, F.col("_offset"))).over(Window.partitionBy("_g", "_sub"))
    offsets = offsets.select(
        F.col("_g").alias("_og"),
        F.col("_sub").alias("_osub"),
        F.col("_tie").alias("_otie"),
        "_offset",
        first_tied.alias("_tied_offset"),
    )
    joined = ranked.join(
        offsets,
        on=(ranked["_g"] == offsets["_og"])
        & (ranked["_sub"] == offsets["_osub"])
        & (ranked["_tie"] == offsets["_otie"]),
        how="inner",
    )
    if method == "rank":
        position = F.when(
            ranked["_tie"] > 0, offsets["_tied_offset"] + 1
        ).otherwise(offsets["_offset"] + ranked["_local"])
    else:
        position = offsets["_offset"] + ranked["_local"]
    return joined.select(*[ranked[c] for c in df.columns], position.cast("int").alias(out))


def range_buckets(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    descending: bool = True,
    splits: int | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """``df`` with ``_h`` (row hash), ``_sub`` (value range within the group) and ``_tie``
    (tie bucket) added.

    Ordering rows by (group, ``_sub``, ``_tie``, value) gives the ranking order, and no
    (group, ``_sub``, ``_tie``) cell holds much more than ``1 / splits`` of the rows:
    large groups are cut at approximate quantiles, and a value shared by many rows (one
    that several boundaries equal, or NULL, or NaN) is spread over several tie buckets.
    """
    keys = list(keys)
    splits = splits or _default_splits(df.sparkSession)
    accuracy = accuracy or max(10_000, 20 * splits)
    v = F.col(value)
    is_nan = F.isnan(v) if dict(df.dtypes)[value] in ("float", "double") else F.lit(False)
    # Ranges of ordinary values are numbered 1..splits in the chosen direction; NaN and
    # NULL get their own range at the front or back.
    nan_sub, null_sub = (0, splits + 1) if descending else (splits + 1, 0)
    if splits > 1:
        probs = [i / splits for i in range(1, splits)]
        finite = F.when(~is_nan, v)
        total = df.select(F.count(F.lit(1))).scalar()
        per_task = F.greatest(total / F.lit(splits), F.lit(1.0))
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        # Of the splits - 1 quantiles of a group, every _every-th is enough for its share.
        every = F.floor(total / F.col("_rows")).cast("int").alias("_every")
        large = sizes.where(F.col("_rows") > total / F.lit(splits)).select(*keys, every)
        large_rows = attach(df.select(*keys, value), F.broadcast(large), keys, "inner")
        bounds = large_rows.groupBy(*keys).agg(
            F.percentile_approx(finite, probs, accuracy).alias("_bounds"),
            F.max("_every").alias("_every"),
            F.count_if(v.isNull()).alias("_nulls"),
            F.count_if(is_nan).alias("_nans"),
        )
        kept = F.filter("_bounds", lambda b, i: (i + 1) % F.col("_every") == 0)
        bounds = bounds.withColumn("_bounds", kept).drop("_every")
        bounds = bounds.withColumn("_step", F.greatest(F.ceil(F.sqrt(F.size("_bounds"))).cast("int"), F.lit(1)))
        bounds = bounds.withColumn("_coarse", F.filter("_bounds", lambda b, i: (i + 1) % F.col("_step") == 0))
        with_bounds = attach(df, F.broadcast(bounds), keys, how="left")

        def bounds_where(test) -> Column:
            """How many boundaries meet ``test``, which holds up to some place in them."""
            skipped = F.size(F.filter("_coarse", test)) * F.col("_step")
            inside = F.slice("_bounds", skipped + 1, F.col("_step"))
            return F.coalesce(skipped + F.size(F.filter(inside, test)), F.lit(0))

        below, upto = bounds_where(lambda b: b < v), bounds_where(lambda b: b <= v)
        pos = F.coalesce(F.size("_bounds"), F.lit(0)) - upto if descending else below
        # A value that k boundaries equal is the last value of its range, and its rows are
        # spread over k tie buckets.
        equal = upto - below
        null_buckets = F.greatest(F.ceil(F.coalesce(F.col("_nulls"), F.lit(0)) / per_task), F.lit(1))
        nan_buckets = F.greatest(F.ceil(F.coalesce(F.col("_nans"), F.lit(0)) / per_task), F.lit(1))
    else:
        with_bounds = df
        pos = F.lit(0)
        equal = F.lit(0)
        null_buckets = nan_buckets = F.lit(1)

    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    spread = F.pmod(F.col("_h"), F.lit(1 << 30))
    sub = F.when(v.isNull(), null_sub).when(is_nan, nan_sub).otherwise(pos + 1)
    # Bucket 0 holds untied rows; buckets 1.. hold rows of one tied value (all of a NULL
    # or NaN range, or the hot value closing a range), which follow bucket 0 in order.
    bucket = (
        F.when(v.isNull(), 1 + F.pmod(spread, null_buckets))
        .when(is_nan, 1 + F.pmod(spread, nan_buckets))
        .when(equal > 0, 1 + F.pmod(spread, equal))
        .otherwise(0)
    )
    cols = [c for c in with_bounds.columns if c in df.columns]
    hashed = with_bounds.select(*cols, *[c for c in with_bounds.columns if c not in df.columns], row_hash.alias("_h"))
    return hashed.select(*cols, "_h", sub.alias("_sub"), bucket.cast("long").alias("_tie"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, out: str = "rn"
) -> DataFrame:
    """The first ``n`` rows of each group by ``order_by``, numbered 1..n in ``out``.

    Filtering ``row_number() <= n`` right after the window lets Spark plan a partial
    per-group limit before the shuffle, so each task sends at most ``n`` rows per group and
    a hot group costs no more than a small one.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def top_rank_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, out: str = "rank"
) -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``n`` (ties included)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(out, F.rank().over(w)).where(F.col(out) <= n)
