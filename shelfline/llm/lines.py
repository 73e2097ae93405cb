"""Near-duplicate lines of a corpus: keep one line of each group.

Equal lines become one first.  MinHash signatures over character shingles, cut into bands, find
the lines that may be alike; the exact Jaccard similarity of their shingles decides; connected
components over these links are the groups.  The first line of a group stays, by document id
and position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import Forest, candidate_groups, components, map_groups, unused
from shelfline.operators.layout import saved

SHINGLE = 8
SIMILARITY = 0.8
# At this similarity a pair shares a band in 98 of 100 cases, at 0.9 in all but 1 of 7,000.
BANDS, ROWS = 10, 5
# Lines per block of a large candidate group.
BLOCK = 500
# Characters hashed at a time: few enough for their hashes to stay in a processor's cache.
CHUNK = 1 << 18

_draw = np.random.RandomState(7)
FACTORS = _draw.randint(0, 1 << 31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _draw.randint(0, 1 << 31, BANDS * ROWS).astype(np.uint32)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 32 bits."""
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x7FEB352D)
    h = (h ^ h >> np.uint32(15)) * np.uint32(0x846CA68B)
    return h ^ h >> np.uint32(16)


def band_keys(lines: list[str]) -> np.ndarray:
    """Keys of the bands of each line's MinHash signature (lines x BANDS, int64).

    A line shorter than a shingle counts as one shingle.  Lines must not be empty.
    """
    pad = "\0" * (SHINGLE - 1)
    codes = np.frombuffer((pad.join(lines) + pad).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.concatenate(([0], np.cumsum(lengths + SHINGLE - 1)[:-1]))
    count = len(codes) - SHINGLE + 1
    hashes = codes[:count].copy()
    for k in range(1, SHINGLE):
        hashes = hashes * np.uint32(0x01000193) + codes[k : count + k]
    hashes = mixed(hashes)
    # Every second stretch holds the shingles of a line; those between reach into the next.
    cuts = np.stack([starts, starts + np.maximum(lengths - SHINGLE + 1, 1)], axis=1).ravel()
    if cuts[-1] >= count:
        cuts = cuts[:-1]
    keys = np.zeros((len(lines), BANDS), np.uint64)
    drawn = np.empty_like(hashes)
    for k in range(BANDS * ROWS):
        np.multiply(hashes, FACTORS[k], out=drawn)
        drawn += SHIFTS[k]
        least = np.minimum.reduceat(drawn, cuts)[::2]
        keys[:, k // ROWS] = (keys[:, k // ROWS] + least) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(k // ROWS)
    return keys.view(np.int64)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of lines (column ``line``) by the keys of their bands."""
    for batch in batches:
        lines, start, keys = batch["line"].to_pylist(), 0, [np.zeros((0, BANDS), np.int64)]
        while start < len(lines):  # a few long lines, or many short ones
            end, size = start, 0
            while end < len(lines) and size < CHUNK:
                size += len(lines[end])
                end += 1
            keys.append(band_keys(lines[start:end]))
            start = end
        ends = np.arange(len(lines) + 1, dtype=np.int32) * BANDS
        bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).ravel()))
        yield batch.drop_columns(["line"]).append_column("bands", bands)


def shingles(line: str) -> set[str]:
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def alike(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect all lines of a group joined by a high enough similarity.

    Lines that are already connected, in this group or in another, need no comparison.
    """
    table = table.sort_by("group")
    groups, nodes, lines = table["group"].to_numpy(), table["node"].to_numpy(), table["line"]
    ids, first, number = np.unique(nodes, return_index=True, return_inverse=True)
    cuts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True]))).tolist()
    forest, a, b = Forest(len(ids)), [], []

    @cache
    def known(i: int) -> set[str]:
        return shingles(lines[int(first[i])].as_py())

    for start, end in zip(cuts, cuts[1:]):
        members = number[start:end].tolist()
        for at, i in enumerate(members):
            for j in members[:at]:
                if forest.root(i) == forest.root(j):
                    continue
                few, many = sorted((len(known(i)), len(known(j))))
                if few < SIMILARITY * many:
                    continue
                common = len(known(i) & known(j))
                if common >= SIMILARITY * (few + many - common):
                    forest.join(i, j)
                    a.append(ids[i])
                    b.append(ids[j])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def text_lines(docs: DataFrame) -> DataFrame:
    """The lines that count: doc_id, text_key, line_no (from 0), node (hash of the line) and
    line, without outer white space and letter case."""
    lines = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(" \t\r"))).where("line != ''")
    return lines.select(*PLACE, F.xxhash64("line").alias("node"), "line")


PLACE = ["doc_id", "text_key", "line_no"]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (doc_id, text_key, line_no) of the lines that repeat an earlier one, exactly or
    nearly."""
    lines = text_lines(docs)
    kinds = ", ".join(f"{name} {kind}" for name, kind in lines.drop("line").dtypes)
    seen = saved(lines.mapInArrow(signatures, f"{kinds}, bands array<long>"), "lines")
    first = seen.groupBy("node").agg(F.min(F.struct(*PLACE)).alias("first"))

    buckets = seen.select("node", "bands").dropDuplicates(["node"]).select("node", F.explode("bands").alias("bucket"))
    groups = saved(candidate_groups(buckets, BLOCK), "line-groups")
    wanted = groups.select("node").distinct().join(first, "node").select("first.*", "node")
    texts = saved(lines.drop("node").join(wanted, PLACE).select("node", "line"), "line-texts")
    links = map_groups(groups.join(texts, "node").select("group", "near", "node", "line"), alike, "a long, b long", by="near")

    joined = components(links)
    members = joined.unionByName(joined.select(F.col("component").alias("node"), "component").distinct())
    members = saved(members.join(first, "node"), "line-members")
    keep = members.join(members.groupBy("component").agg(F.min("first").alias("keep")), "component").select("node", "keep")
    # Saved, so that Spark can split the copies of a very common line in the last join.
    kept = saved(first.join(keep, "node", "left").select("node", F.coalesce("keep", "first").alias("keep")), "line-kept")
    return seen.join(kept, "node").where(F.struct(*PLACE) != F.col("keep")).select(*PLACE)


def without_lines(text: Column, dropped: Column) -> Column:
    """A text without the lines at the given positions; as it is where that is null."""

    @F.arrow_udf("string")
    def run(texts: pa.Array, rows: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts, rows):
            text = text.as_py()
            if drop.is_valid and text is not None:
                drop = set(drop.as_py())
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)
            out.append(text)
        return pa.array(out, pa.string())

    return run(text, dropped)


def unique_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one line of each group of equal or nearly equal lines.

    The first line of a group stays, by doc_id and position; empty lines always stay.  A
    document that loses all its lines keeps its row with an empty text, and a null text stays
    null.  Documents without an id stay as they are.  Repeated rows are one document: they
    lose the same lines.  ``removed`` names a column to add with the number of lines removed.
    """
    key, drops = unused(docs, "key"), unused(docs, "drops")
    places = repeated_lines(docs).distinct().groupBy(F.struct("doc_id", "text_key").alias(key)).agg(F.collect_list("line_no").alias(drops))
    found = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_key"))).join(places, key, "left")
    out = found.withColumn("text", without_lines(F.col("text"), F.col(drops)))
    if removed:
        out = out.withColumn(removed, F.coalesce(F.size(drops), F.lit(0)).cast("long"))
    return out.select(*docs.columns, *([removed] if removed else []))
