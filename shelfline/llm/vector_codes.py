"""Vectors compressed to one byte for each of their parts, in whole numbers throughout.

Components become integers, vectors are cut into equal parts, and each part is replaced by the
number of the nearest entry in the codebook of its position.  The nearest entry is found among
Walsh-Hadamard coefficients: the transform of a part keeps squared distances, but for a constant
factor, and gathers most of them in the coefficients of low sequency.  Adding up the squared
differences in that order rules out most entries after a few of them.  Nothing is rounded, so
results are the same on every machine and with every partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import FINITE, dense


def walsh(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix (``size`` a power of two) with a column for each coefficient,
    those with the fewest sign changes first."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((matrix[1:] != matrix[:-1]).sum(axis=0), kind="stable")]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of ``parts`` and its squared distance, all integers;
    the first of several that are equally near."""
    width = parts.shape[1]
    matrix = walsh(1 << max(width - 1, 0).bit_length())
    size = len(matrix)
    # Rows of the matrix beyond the width would only meet the zeros that fill up the parts.
    a, b = parts @ matrix[:width], entries @ matrix[:width]
    sums = (a[:, :1] - b[:, 0]) ** 2
    most = ((a - b[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= most[:, None])
    sums = sums[row, entry]
    for k in range(1, size):
        sums = sums + (a[row, k] - b[entry, k]) ** 2
        stay = sums <= most[row]
        row, entry, sums = row[stay], entry[stay], sums[stay]
    order = np.lexsort((entry, sums, row))
    first = order[np.searchsorted(row[order], np.arange(len(parts)))]
    return entry[first], sums[first] // size


@dataclass(frozen=True)
class Codebooks:
    """``entries``: part x entry x component.  ``scale``: factor before rounding down."""

    entries: np.ndarray
    scale: int

    def whole(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as integers: vector x part x component."""
        parts, _, width = self.entries.shape
        # Beyond this the sums of squares might not fit in 64 bits.
        most = (1 << 28) // max(width, 1)
        values = np.floor(self.scale * dense(vectors, parts * width)).clip(-most, most)
        return values.astype(np.int64).reshape(len(vectors), parts, width)

    def coded(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry: both vector x part."""
        found = [nearest(whole[:, k], entries) for k, entries in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and component."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to the old
    ones.  Each task adds up its parts, so only sums are shuffled."""
    parts, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of an entry counts its parts.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            whole = books.whole(batch["embedding"])
            index, _ = books.coded(whole)
            for k in range(parts):
                np.add.at(sums[k], index[:, k], np.pad(whole[:, k], ((0, 0), (0, 1)), constant_values=1))
        place = np.flatnonzero(sums)
        yield pa.record_batch({"place": place, "total": sums.ravel()[place]})

    found = vectors.select("embedding").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros((parts, entries, width + 1), np.int64)
    for place, total in found.collect():  # no more rows than the codebooks have components
        sums.flat[place] = total
    count = sums[:, :, width:]
    return Codebooks(np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books.entries), books.scale)


def learned(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks:
    """Codebooks for ``vectors`` (vec_id, embedding), all with finite components.

    They start as the parts of the vectors with the smallest ids and are improved ``rounds``
    times over all vectors.  There are fewer entries if there are fewer vectors.
    """
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    start = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    shape = Codebooks(np.zeros((parts, 0, -(-longest // parts)), np.int64), scale)
    books = Codebooks(shape.whole(start["embedding"]).transpose(1, 0, 2), scale)
    for _ in range(rounds if start.num_rows else 0):
        books = improved(vectors, books)
    return books


def compressed(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors`` (vec_id, embedding, label) and the codebooks they refer to.

    Returns vec_id, label, code (binary, a byte for each part) and error (squared distance
    between the integer vector and what its code stands for).  ``entries`` is at most 256.

    Vectors that are null or hold null or non-finite components have no row.  Others shorter
    than the longest, empty ones too, count as continued with zeros, and so does the longest if
    its length is no multiple of ``parts``.  Components of enormous size count as the largest
    number that can be calculated with exactly (2^28 divided by the length of a part).
    Repeated rows and ids keep their rows; null ids come last when the first entries are chosen.
    """
    vectors = vectors.where(FINITE).select("vec_id", "label", "embedding")
    books = learned(vectors, parts, entries, rounds, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, error = books.coded(books.whole(batch["embedding"]))
            codes = pa.array([row.tobytes() for row in index.astype(np.uint8)], pa.binary())
            yield batch.drop_columns(["embedding"]).append_column("code", codes).append_column("error", pa.array(error.sum(axis=1)))

    kinds = ", ".join(f"{name} {kind}" for name, kind in vectors.drop("embedding").dtypes)
    return vectors.mapInArrow(encode, f"{kinds}, code binary, error long"), books
