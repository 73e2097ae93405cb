"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .layout import saved


def running_total(df: DataFrame, group: str, chunk: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group that come earlier.

    Rows are ordered by ``chunk``, then by ``order``.  Only a chunk is ever sorted in one
    task; what came before it is taken from the chunks' sums, so choose ``chunk`` such that
    a group of any size spreads over many of them.  Neither column may hold nulls.
    """
    sums = df.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return df.join(sums, [group, chunk]).withColumn(out, total).drop("_before")


def total_before(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows of ``df`` that come earlier in ``order``.

    Rows are sorted in ranges, one to a task, and each range starts from the sums of those
    before it.  ``order`` should leave no ties, or their order is any.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    place = {"_all": F.lit(0), "_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    return running_total(saved(ranges.withColumns(place), "ranges"), "_all", "_range", ["_place"], value, out).drop(*place)
