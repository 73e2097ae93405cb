"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it when it lies in the cap around it.  Directions are
product codes: each is the sum of two random codewords, one from either of two lists, so a
vector finds all directions it passes by combining the best codewords of both.  Codewords cover
all dimensions, so it makes no difference in which of them a vector has its length.  Vectors
that are close pass common filters; those that meet in one are compared exactly.

A single product code leaves some vectors without any filter, because all its directions share
few codewords.  With 32 small ones, one or two pairs at cosine 0.98 were missed in 20,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import candidate_groups, components, map_groups
from shelfline.operators.layout import saved

# Vectors of a label expected by chance in one filter at most, filters that a vector passes on
# average, and product codes with the least number of codewords in each of their lists.
CROWD, PASSED, CODES, WORDS = 32, 32, 32, 32
# Vectors per block of a crowded filter.
BLOCK = 1_000


@dataclass(frozen=True)
class Caps:
    """Filter directions for vectors of ``dimensions``: CODES product codes of ``words``
    codewords in each list, and the least inner product with a direction that passes."""

    dimensions: int
    words: int
    least: float

    @classmethod
    def sized(cls, dimensions: int, vectors: int) -> Caps:
        """Caps narrow enough for this many vectors, and enough of them to meet."""
        words = max(WORDS, math.ceil(math.sqrt(PASSED * vectors / CROWD / CODES)))
        return cls(dimensions, words, NormalDist().inv_cdf(1 - PASSED / (CODES * words**2)))

    def passed(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x`` (unit vectors), ascending, and the filters they pass."""
        draw = np.random.RandomState(11)
        rows, filters = [], []
        for code in range(CODES):
            words = draw.standard_normal((2 * self.words, self.dimensions)) / math.sqrt(2)
            first, second = np.split(x @ words.T, 2, axis=1)
            # Only codewords that pass with the best one of the other list go on.
            row, word = np.nonzero(first + second.max(axis=1, keepdims=True) >= self.least)
            at, other = np.nonzero(first[row, word][:, None] + second[row] >= self.least)
            rows.append(row[at])
            filters.append((code * self.words + word[at]) * self.words + other)
        row, found = np.concatenate(rows), np.concatenate(filters)
        order = np.argsort(row, kind="stable")
        return row[order], found[order]


def near(table: pa.Table, similarity: float) -> pa.Table:
    """Links within groups, each of vectors of one length, as (node, links, root).

    ``links`` counts copies of other vectors linked to the node, leaving out pairs that also
    meet in a filter of a smaller number, where they are counted.  ``root`` is the smallest
    node of the group that the node reaches.
    """
    groups, nodes = table["group"].to_numpy(), table["node"].to_numpy()
    sides, copies, here = table["side"].to_numpy(), table["copies"].to_numpy(), table["filter"].to_numpy()
    values = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table["embedding"].chunks]).astype(float)
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(table["embedding"]).to_numpy(), dtype=np.int64)))
    filters = table["filters"].to_pylist()
    cuts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True]))).tolist()
    out: list[list[np.ndarray]] = [[], [], []]
    for start, end in zip(cuts, cuts[1:]):
        own, side = values[ends[start] : ends[end]].reshape(end - start, -1), sides[start:end]
        own = own / np.linalg.norm(own, axis=1, keepdims=True)
        close = own @ own.T >= similarity
        np.fill_diagonal(close, False)
        if side.any():  # two blocks: pairs of one block meet elsewhere
            close &= side[:, None] != side
        if not close.any():
            continue
        linked = np.flatnonzero(close.any(axis=1))
        close = close[np.ix_(linked, linked)]
        earlier = [[f for f in filters[start + i] if f < here[start]] for i in linked.tolist()]
        number = {f: k for k, f in enumerate({f for some in earlier for f in some})}
        passes = np.zeros((len(linked), len(number)), np.float32)
        for i, some in enumerate(earlier):
            passes[i, [number[f] for f in some]] = 1
        count = (close & (passes @ passes.T == 0)) @ copies[start + linked]
        root = np.arange(len(linked))
        while True:
            least = np.minimum(root, np.where(close, root, len(root)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        least = np.full(len(linked), np.iinfo(np.int64).max)
        np.minimum.at(least, root, nodes[start + linked])
        for part, value in zip(out, (nodes[start + linked], count, least[root])):
            part.append(value)
    node, links, root = (np.concatenate(part) if part else np.zeros(0, np.int64) for part in out)
    return pa.table({"node": node.astype(np.int64), "links": links.astype(np.int64), "root": root.astype(np.int64)})


def near_duplicates(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Near-duplicate groups of vectors (vec_id, embedding, label).

    Vectors of one label and length link when their cosine, in double precision, is at least
    ``similarity``.  Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable, its own included) and kept (whether it is that one).  Vectors
    that are null, empty, zero or hold a null or non-finite component link with nothing, nor
    do those with a null label.  Repeated vec_ids count as
    vectors of their own with one id.  A null vec_id has neither links nor a component.
    """
    sound = "vec_id is not null and label is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(embedding, x -> x != 0)"
    same = vectors.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    same = saved(same, "vectors")
    # One row per length that occurs: the most vectors of it under one label.
    crowds = same.groupBy("label", F.size("embedding").alias("length")).count().groupBy("length").agg(F.max("count")).collect()
    caps = {length: Caps.sized(length, most) for length, most in crowds}

    def pass_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique().to_pylist():
                part = batch.filter(pc.equal(lengths, length))
                x = np.stack(part["embedding"].to_numpy(zero_copy_only=False)).astype(float)
                rows, found = caps[length].passed(x / np.linalg.norm(x, axis=1, keepdims=True))
                ends = np.searchsorted(rows, np.arange(len(x) + 1)).astype(np.int32)
                yield part.append_column("filters", pa.ListArray.from_arrays(pa.array(ends), pa.array(found)))

    kinds = ", ".join(f"{name} {kind}" for name, kind in same.dtypes)
    passed = same.mapInArrow(pass_filters, f"{kinds}, filters array<long>")
    buckets = passed.select("*", F.explode("filters").alias("filter")).withColumn("bucket", F.struct("label", F.size("embedding"), "filter"))
    found = saved(map_groups(candidate_groups(buckets.drop("label"), BLOCK, merge=False), lambda table: near(table, similarity), "node long, links long, root long"), "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = same.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    counted = counted.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    links = vectors.where(sound).select("vec_id", "label", "embedding").join(counted, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(F.expr(sound), F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return links.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
