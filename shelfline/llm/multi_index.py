"""Nearest neighbours by inner product through an inverted multi-index.

Vectors are cut in two halves and each half is assigned to the nearest of its own centroids, so
a pair of centroids names a cell and few centroids name very many cells.  A query takes the
cells in order of how far both halves together fall short of the best inner product with a
centroid, until these hold enough vectors; all of those are then compared exactly.

How many are enough depends on the data: neighbours of clustered vectors lie in a few cells,
those of evenly spread ones in many.  So some of the queries are first compared with all vectors,
which tells how far the others must go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import FINITE, dense, map_visits
from shelfline.operators.layout import saved

# Vectors per cell on average, and the most centroids of a half.
CELL, CENTROIDS = 12, 512
# Numbers in the sample that centroids are fitted to, and rounds of fitting.
SAMPLE, ROUNDS = 1 << 21, 8
# Queries that are compared with all vectors, and the share of their neighbours that must lie
# in the cells that are searched.
TRIALS, RECALL = 256, 0.95
# Vectors searched by one task at a time.
BLOCK = 4_096


def centroids(halves: np.ndarray, count: int) -> np.ndarray:
    """``count`` centres of clusters of the rows, or one for each row if there are fewer."""
    draw = np.random.RandomState(5)
    centres = halves[draw.permutation(len(halves))[:count]]
    for _ in range(ROUNDS):
        near = (halves @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        size = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, halves)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the two halves of vectors of ``width`` dimensions."""

    width: int
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, cells: float) -> MultiIndex:
        count = min(max(1, round(cells**0.5)), CENTROIDS)
        half = sample.shape[1] // 2
        return cls(sample.shape[1], centroids(sample[:, :half], count), centroids(sample[:, half:], count))

    def halves(self, x: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        half = self.width // 2
        return (x[:, :half], self.first), (x[:, half:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        i, j = ((part @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1) for part, centres in self.halves(x))
        return i * len(self.second) + j

    def shortfalls(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far the centroids of each half are from the best one, for every vector."""
        products = [part @ centres.T for part, centres in self.halves(x)]
        first, second = (p.max(axis=1, keepdims=True) - p for p in products)
        return first, second


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: list[int], wanted: int) -> list[int]:
    """The cells with the smallest sums of both distances that hold ``wanted`` vectors in all;
    empty cells are left out."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[rows].tolist(), second[columns].tolist()
    rows, columns = (rows * len(second)).tolist(), columns.tolist()
    found, heap = [], [(a[0] + b[0], 0, 0)]
    # The heap holds the next cell of every row begun; a row begins after the one before it.
    while heap and wanted > 0:
        _, i, j = heappop(heap)
        cell = rows[i] + columns[j]
        if sizes[cell]:
            found.append(cell)
            wanted -= sizes[cell]
        if j + 1 < len(b):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return found


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first, ties by smaller id."""
    places = np.arange(len(scores))
    if count < len(scores):
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def top(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows of each ``query`` with the highest score, numbered by ``rank``."""
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def sampled(df: DataFrame, rows: int, count: int) -> pa.Table:
    """About ``count`` of the ``rows`` rows of ``df``, spread by a hash of the column ``row``."""
    return df.where(F.pmod(F.xxhash64("row"), F.lit(max(1, rows // count))) == 0).toArrow()


def needed(entries: DataFrame, trials: pa.Table, index: MultiIndex, sizes: np.ndarray, count: int) -> int:
    """Vectors that a search must see to meet the share RECALL of all true neighbours."""
    x, own = dense(trials["embedding"], index.width), trials["row"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["vec_id"].to_numpy(), batch["row"].to_numpy()
            scores = x @ dense(batch["embedding"], index.width).T
            scores[own[:, None] == rows] = -np.inf
            for query, some in enumerate(scores):
                places = best(some, ids, count)
                kept = batch.select(["vec_id", "row", "cell"]).take(pa.array(places))
                yield kept.append_column("query", pa.array(np.full(len(places), query))).append_column("score", pa.array(some[places]))

    found = top(entries.mapInArrow(compare, "vec_id long, row long, cell long, query long, score double"), count)
    true = found.where("score > double('-infinity')").select("query", "cell").toArrow()  # TRIALS * count rows at most
    if not true.num_rows:
        return 1
    first, second = index.shortfalls(x)
    seen = []
    queries, cells = true["query"].to_numpy(), true["cell"].to_numpy()
    for query in np.unique(queries):
        order = np.argsort((first[query][:, None] + second[query]).ravel(), kind="stable")
        before = np.empty(len(order), np.int64)
        before[order] = np.cumsum(sizes[order])
        seen.append(before[cells[queries == query]])
    return int(np.quantile(np.concatenate(seen), RECALL, method="higher"))


def neighbours(vectors: DataFrame, queries: str, count: int = 20) -> DataFrame:
    """The ``count`` nearest of ``vectors`` (vec_id, embedding) to each that meets the condition
    ``queries``, other than itself.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision;
    equal scores are in order of vec_id.  A query has fewer rows only if there are fewer vectors.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows
    without an id.  Repeated rows and ids are vectors of their own: each is searched for, and
    found by the others.  Shorter vectors count as continued with zeros.
    """
    sound = vectors.where(FINITE).where("vec_id is not null and exists(embedding, x -> x != 0)")
    sound = sound.select("vec_id", "embedding", F.coalesce(F.expr(queries), F.lit(False)).alias("asks"))
    sound = saved(sound.withColumn("row", F.monotonically_increasing_id()), "vectors")
    rows, width, asking = sound.agg(F.count("*"), F.max(F.size("embedding")), F.count_if("asks")).first()
    if not asking:
        return sound.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    sample = sampled(sound, rows, max(1, SAMPLE // width))
    index = MultiIndex.fitted(dense(sample["embedding"], width), rows / CELL)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(index.cells(dense(batch["embedding"], width))))

    kinds = ", ".join(f"{name} {kind}" for name, kind in sound.dtypes)
    entries = saved(sound.mapInArrow(assign, f"{kinds}, cell long"), "cells")
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, size in entries.groupBy("cell").count().collect():  # CENTROIDS squared rows at most
        sizes[cell] = size
    trials = sampled(entries.where("asks"), asking, TRIALS)
    wanted = max(count + 1, needed(entries, trials, index, sizes, count))

    # Cells lie end to end in blocks; one that is larger than a block spreads over several.
    begin = np.cumsum(sizes) - sizes
    length = -(-rows // -(-rows // BLOCK))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch["cell"].to_numpy()
            block = (begin[cell] + batch["row"].to_numpy() % sizes[cell]) // length
            yield visits(batch, np.arange(len(cell)), block, [[c] for c in cell.tolist()], False)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sizes.tolist()
        for batch in batches:
            asking, blocks, cells = [], [], []
            for k, (first, second) in enumerate(zip(*index.shortfalls(dense(batch["embedding"], width)))):
                near = np.sort(nearest_cells(first, second, number, wanted))
                since, until = begin[near] // length, (begin[near] + sizes[near] - 1) // length
                for block in np.unique(np.concatenate([since, until, *(np.arange(a, b) for a, b in zip(since, until) if b > a + 1)])).tolist():
                    asking.append(k)
                    blocks.append(block)
                    cells.append(near[np.searchsorted(until, block) : np.searchsorted(since, block, "right")])
            yield visits(batch, asking, blocks, cells, True)

    kinds = f"group long, visitor boolean, row long, vec_id long, embedding {entries.schema['embedding'].dataType.simpleString()}, cells array<long>"
    both = entries.mapInArrow(place, kinds).unionByName(entries.where("asks").mapInArrow(ask, kinds))

    def search(own: tuple[np.ndarray, ...], table: pa.Table) -> pa.Table:
        x, cells, ids, rows = own
        out, chosen = [], np.zeros(len(sizes), bool)
        for k, vector in enumerate(dense(table["embedding"], width)):
            wanted = table["cells"][k].values.to_numpy()
            chosen[wanted] = True
            near = np.flatnonzero(chosen[cells] & (rows != table["row"][k].as_py()))
            chosen[wanted] = False
            # Unlike a matrix product, this gives equal vectors equal scores.
            scores = np.einsum("xd,d->x", x[near], vector)
            places = best(scores, ids[near], count)
            out.append((np.full(len(places), k), near[places], scores[places]))
        asked, near, scores = (np.concatenate(part) for part in zip(*out))
        asked = table.select(["row", "vec_id"]).take(pa.array(asked))
        return pa.table({"query": asked["row"], "query_id": asked["vec_id"], "row": rows[near], "vec_id": ids[near], "score": scores})

    def loaded(table: pa.Table) -> tuple[np.ndarray, ...]:
        return dense(table["embedding"], width), table["cells"].combine_chunks().flatten().to_numpy(), table["vec_id"].to_numpy(), table["row"].to_numpy()

    found = map_visits(both, loaded, search, "query long, query_id long, row long, vec_id long, score double")
    return top(found, count).select("query_id", "rank", "vec_id", "score")


def visits(batch: pa.RecordBatch, rows, groups, cells, visitor: bool) -> pa.RecordBatch:
    """Some rows of a batch, each with the group that it goes to and the cells it is about."""
    taken = batch.select(["row", "vec_id", "embedding"]).take(pa.array(rows, pa.int64()))
    cells = pa.array(cells, pa.list_(pa.int64()))
    return pa.record_batch({"group": pa.array(groups, pa.int64()), "visitor": pa.array([visitor] * len(taken)), "row": taken["row"], "vec_id": taken["vec_id"], "embedding": taken["embedding"], "cells": cells})
