"""Helpers shared by the text operators: candidate groups of bounded size, and connected
components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.layout import saved

# Vectors (column ``embedding``) that can be calculated with.
FINITE = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"


def unused(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    while name.lower() in (column.lower() for column in df.columns):
        name = f"{name}_"
    return name


def candidate_groups(buckets: DataFrame, size: int, merge: bool = True) -> DataFrame:
    """The groups of nodes that must be compared, from rows of (bucket, node, ...).

    Further columns describe the node.  Returns (group, side, node, ...) with a node once per
    group.  Buckets with one node vanish and, with ``merge``, buckets with the same nodes
    become one; without it, columns may also describe the bucket.  A
    bucket of more than ``size`` nodes is cut into blocks and every pair of blocks becomes a
    group of its own: all its pairs are still met, but a group holds about twice ``size``
    nodes at most.  ``side`` is 1 for nodes of the second block of a pair, else 0; two nodes
    of one side meet in another group if their group has both sides.  ``near`` is the same for
    groups with the same smallest node, which have much in common.
    """
    whole = Window.partitionBy("bucket")
    count, members = F.count("*").over(whole), F.bit_xor(F.xxhash64("node")).over(whole) if merge else F.xxhash64("bucket")
    marked = buckets.withColumns({"_n": count, "_members": members, "_least": F.min("node").over(whole)}).where("_n > 1").drop("bucket")
    marked = marked.distinct() if merge else marked
    blocks = F.ceil(F.col("_n") / size).cast("int")
    marked = marked.withColumn("_own", F.pmod(F.xxhash64("node", F.lit("block")), blocks).cast("int"))
    marked = marked.withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    first, second = F.least("_own", "_other"), F.greatest("_own", "_other")
    named = {"group": F.xxhash64("_members", "_n", first, second), "near": F.xxhash64("_least", first, second), "side": (F.col("_own") > F.col("_other")).cast("int")}
    return marked.withColumns(named).drop("_n", "_members", "_least", "_own", "_other")


def map_groups(df: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str, by: str = "group") -> DataFrame:
    """Apply ``function`` to whole groups of ``df``: the rows with the same ``by``, a column
    without nulls.

    It gets Arrow tables sorted by this column, each holding many whole groups, so small groups
    cost no call of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            if not table.num_rows:
                continue
            groups = table[by].to_numpy()
            begun = int(np.searchsorted(groups, groups[-1]))
            if begun:
                yield from function(table.slice(0, begun)).to_batches()
            rest = table.slice(begun)
        if rest:
            yield from function(rest).to_batches()

    return df.repartition(by).sortWithinPartitions(by).mapInArrow(run, schema)


def map_visits(df: DataFrame, index: Callable[[pa.Table], Any], visit: Callable[[Any, pa.Table], pa.Table], schema: str, order: Sequence[str] = ()) -> DataFrame:
    """Let visitors search the groups they name.

    ``df`` has the columns ``group`` and ``visitor`` (both never null).  ``index`` gets the rows
    of a group that are no visitors, all at once, and makes of them what ``visit`` searches for
    some of its visitors at a time, sorted by ``order``.  So a group's own rows must fit in a task, but it may have
    any number of visitors.  Groups without own rows or without visitors give nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, own, built = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            groups, visitors = table["group"].to_numpy(), table["visitor"].to_numpy()
            changes = np.flatnonzero((groups[1:] != groups[:-1]) | (visitors[1:] != visitors[:-1])) + 1
            cuts = [0, *changes.tolist(), len(groups)] if len(groups) else [0]
            for start, end in zip(cuts, cuts[1:]):
                part = table.slice(start, end - start)
                if groups[start] != group:
                    group, own, built = groups[start], [], None
                if not visitors[start]:
                    own.append(part)
                elif own:
                    built = index(pa.concat_tables(own)) if built is None else built
                    yield from visit(built, part).to_batches()

    return df.repartition("group").sortWithinPartitions("group", "visitor", *order).mapInArrow(run, schema)


def dense(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles; shorter ones go on with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    out = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.repeat(np.arange(len(out)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[rows, places] = vectors.flatten().to_numpy()
    return out


class Forest:
    """Union-find over 0..n-1, used inside a task to report no link that others imply."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def root(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        """Connect both; False if they were connected."""
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b), as rows (node, component).

    ``component`` is the smallest node that can be reached; a node that is itself the
    smallest has no row, nor has one without links.  Every round hangs each node under its
    smallest neighbour, ties the neighbours it leaves to that one, and lets nodes skip to
    their parent's parent, so the number of rounds grows with the logarithm of the longest
    path.  All steps are joins and grouped minima; nothing is gathered in one place.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = saved(ends.where("node != component").distinct(), "links")
    while True:
        parent = edges.groupBy("node").agg(F.min("component").alias("up"))
        left = edges.join(parent, "node").where("component != up")
        left = left.select(F.greatest("component", "up").alias("node"), F.least("component", "up").alias("component"), F.lit(True).alias("moved"))
        above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jumped = parent.join(above, "up", "left").select("node", F.coalesce("top", "up").alias("component"), F.col("top").isNotNull().alias("moved"))
        edges = saved(left.unionByName(jumped).groupBy("node", "component").agg(F.max("moved").alias("moved")), "links")
        if edges.where("moved").isEmpty():
            return edges.select("node", "component")
        edges = edges.select("node", "component")


def bit_reversed(value: Column, bits: int) -> Column:
    """The lowest ``bits`` bits of a bigint in reverse order."""
    masks = ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF))
    for shift, mask in masks:
        value = F.shiftright(value, shift).bitwiseAND(F.lit(mask)).bitwiseOR(F.shiftleft(value.bitwiseAND(F.lit(mask)), shift))
    value = F.shiftrightunsigned(value, 32).bitwiseOR(F.shiftleft(value, 32))
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("long")
