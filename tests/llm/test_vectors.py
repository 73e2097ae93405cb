"""Compressed and searched vectors against plain versions of both, over small rows made here."""

import hashlib

import numpy as np
import pytest

from shelfline.llm import multi_index, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, row string, query long, cell long"


def rows_of(x, ids=None, labels=None):
    """Rows with further columns whose names the operators use themselves."""
    return [(i if ids is None else ids[i], [float(v) for v in v], None if labels is None else labels[i], "r", 1, 2) for i, v in enumerate(x)]


def odd_rows(width):
    nan, inf = float("nan"), float("inf")
    return [(900, None, 1, "", 0, 0), (901, [nan] * width, 1, "", 0, 0), (902, [None] * width, 1, "", 0, 0), (903, [inf] * width, None, "", 0, 0)]


def plain_codes(x, parts, entries, rounds):
    """The same compression by comparing every part with every entry."""
    whole = np.floor(256 * x).astype(np.int64).reshape(len(x), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    squares = lambda k: ((whole[:, k, None] - books[k][None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        near = [squares(k).argmin(axis=1) for k in range(parts)]
        for k in range(parts):
            for e in range(books.shape[1]):
                if (near[k] == e).any():
                    books[k, e] = whole[near[k] == e, k].sum(axis=0) // (near[k] == e).sum()
    near = np.stack([squares(k).argmin(axis=1) for k in range(parts)], axis=1)
    return near, sum(squares(k).min(axis=1) for k in range(parts)), books


@pytest.mark.parametrize("width", [32, 48])  # parts of 2 and 3 components
def test_codes_equal_plain_search(spark, width):
    x = np.random.RandomState(width).standard_normal((300, width)).astype(np.float32).round(1)
    x[200:220] = x[5]
    df = spark.createDataFrame(rows_of(x) + odd_rows(width), VECTORS).repartition(5)
    coded, books = vector_codes.compressed(df, entries=64, rounds=2)
    near, error, plain = plain_codes(x.astype(float), 16, 64, 2)
    assert (books.entries == plain).all()
    found = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert found == {i: (near[i].tolist(), error[i]) for i in range(300)}
    assert books.digest() == hashlib.sha256(",".join(str(v) for v in plain.ravel()).encode()).hexdigest()


def test_codes_of_odd_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert vector_codes.compressed(empty)[0].collect() == []
    rows = [(1, [], None, "", 0, 0), (1, [], None, "", 0, 0), (None, [1e30, -1e30] * 8, 1, "", 0, 0), (3, [0.5] * 17, 1, "", 0, 0)]
    coded = vector_codes.compressed(spark.createDataFrame(rows + odd_rows(2), VECTORS))[0].collect()
    assert sorted((r.vec_id or 0, len(r.code)) for r in coded) == [(0, 16), (1, 16), (1, 16), (3, 16)]
    assert all(r.error == 0 for r in coded)


def test_walsh_transform_keeps_distances():
    for size in (1, 2, 8, 32):
        matrix = vector_codes.walsh(size)
        assert (matrix @ matrix.T == size * np.eye(size)).all()
        assert (np.diff((matrix[1:] != matrix[:-1]).sum(axis=0)) == 1).all()


def plain_neighbours(x, ids, query, count):
    scores = {i: float((x[query] * x[i]).sum()) for i in range(len(x)) if i != query}
    return sorted(scores, key=lambda i: (-round(scores[i], 12), ids[i]))[:count]


def test_neighbours_with_everything_searched(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "RECALL", 1.0)
    monkeypatch.setattr(multi_index, "BLOCK", 64)
    x = np.random.RandomState(1).standard_normal((400, 12)).astype(np.float32)
    x[100:230] = x[20]  # one vector a third of all rows
    df = spark.createDataFrame(rows_of(x) + odd_rows(12) + [(None, [1.0] * 12, 1, "", 0, 0), (960, [0.0] * 12, 1, "", 0, 0)], VECTORS).repartition(6)
    found = {}
    for r in multi_index.neighbours(df, "vec_id % 20 = 0", count=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(found[r.query_id])
        assert r.score == pytest.approx(float((x[r.query_id].astype(float) * x[r.vec_id]).sum()))
    assert found == {q: plain_neighbours(x.astype(float), range(400), q, 7) for q in range(0, 400, 20)}


def test_most_neighbours_are_found(spark):
    draw = np.random.RandomState(2)
    x = (draw.standard_normal((40, 16))[draw.randint(0, 40, 4_000)] + 0.5 * draw.standard_normal((4_000, 16))).astype(np.float32)
    df = spark.createDataFrame(rows_of(x), VECTORS)
    found = {(r.query_id, r.vec_id) for r in multi_index.neighbours(df, "vec_id % 20 = 0").collect()}
    scores = x[::20].astype(float) @ x.T.astype(float)
    scores[np.arange(200), np.arange(0, 4_000, 20)] = -np.inf
    true = {(20 * q, int(i)) for q, some in enumerate(scores) for i in np.argsort(-some)[:20]}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_neighbours_of_few_vectors(spark):
    near = lambda rows: [tuple(r) for r in multi_index.neighbours(spark.createDataFrame(rows, VECTORS), "vec_id % 20 = 0").orderBy("query_id", "rank").collect()]
    assert near([]) == [] and near(odd_rows(3)) == [] and near([(20, [1.0], 1, "", 0, 0)]) == []
    # Repeated ids are vectors of their own; short vectors go on with zeros.
    rows = [(20, [1.0, 2.0], 1, "", 0, 0), (20, [1.0, 2.0], 1, "", 0, 0), (7, [3.0], 1, "", 0, 0)]
    assert [r[1:] for r in near(rows)] == [(1, 20, 5.0), (1, 20, 5.0), (2, 7, 3.0), (2, 7, 3.0)]
