"""Materialisation and partition layout: cache, checkpoint, repartition and coalesce."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import salt_bucket
from ..workspace import fresh_dir

# Spark removes the shuffle files of a finished query while this is on.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The hash slice of a row's folder; see in_slices.
SLICE = "_slice"
SLICE_ROWS = 250_000


@contextlib.contextmanager
def cached(df: DataFrame, level: StorageLevel | None = None) -> Iterator[DataFrame]:
    """Persist ``df``, materialise it once, and release it on exit.

    Work that should read the cached copy must run inside the ``with`` block: once it
    exits, the copy is gone and later actions recompute from the source.
    """
    persisted = df.persist(level or StorageLevel.MEMORY_AND_DISK)
    try:
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Save ``df`` to shared storage and cut its lineage.

    The folder lies in the shared ``spark.checkpoint.dir`` (see :mod:`shelfline.workspace`); the
    returned DataFrame reads the saved copy, so a lost executor does not force the whole upstream
    plan to rerun.  Unlike ``DataFrame.checkpoint``, which runs the last stage a second time to
    write its files, this computes every row once.
    """
    return saved(df, "checkpoint")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, written to shared storage and read back.

    The result no longer depends on executors or on earlier shuffles, so those files go as
    soon as the write ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def resize_partitions(df: DataFrame, n: int, shuffle: bool = True) -> DataFrame:
    """Spread rows over ``n`` partitions with a round-robin shuffle, or merge partitions
    down to ``n`` without one (``coalesce`` cannot raise the count)."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def in_slices(df: DataFrame, folder: str, keys: Sequence[str], largest: int) -> DataFrame:
    """``df`` shuffled once for both a grouping by ``keys`` and a write partitioned by ``folder``.

    Each value of ``folder``, the largest of which has ``largest`` rows, is cut into slices of
    about ``SLICE_ROWS`` rows by a hash of ``keys``, named in the column ``SLICE``.  Grouping by
    ``folder``, ``SLICE`` and ``keys`` then needs no further shuffle, and a slice is one file.
    """
    slices = max(1, math.ceil(largest / SLICE_ROWS))
    return df.withColumn(SLICE, salt_bucket(keys, slices)).repartition(folder, SLICE)


def partition_sizes(df: DataFrame) -> DataFrame:
    """``(partition, rows)`` for every non-empty partition of ``df``."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
