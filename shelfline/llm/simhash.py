"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

Two documents are linked when their 64-bit fingerprints differ in few bits.  Fingerprints that
agree in enough of their parts meet in one group (any pair within the distance does so at
least once); a group's fingerprints are stored vertically, one integer per bit plane, and
carry-save counters add up the differences of all its pairs at the same offset at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import Forest, candidate_groups, components, map_groups
from shelfline.operators.layout import saved

SEED = 42
# Nodes per block of a large candidate group.
BLOCK = 1_000
# Shingles whose bits are counted at a time.
CHUNK = 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit integer.

    ASCII letters are lower-cased; words are runs of anything but ASCII white space; shingles
    are ``shingle`` words, or all of a shorter text.  A bit is set if it is in more than half
    of the shingles' XXH64 values.  Without words the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], SEED) for i, j in zip(starts, ends[width - 1 :].tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        counts += np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Column form of :func:`fingerprint`."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return run(text)


def close_pairs(groups: np.ndarray, values: np.ndarray, distance: int):
    """Yield arrays (i, j) of positions in one group whose values differ in at most
    ``distance`` bits.  ``groups`` is sorted."""
    n = len(values)
    planes = np.packbits(np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T, axis=1, bitorder="little")
    planes = [int.from_bytes(p.tobytes(), "little") for p in planes]
    width = distance.bit_length()
    spare = (1 << width) - 1 - distance
    for offset in range(1, n):
        together = np.packbits(groups[:-offset] == groups[offset:], bitorder="little")
        open_ = int.from_bytes(together.tobytes(), "little")
        if not open_:
            return
        # Counters start so that they overflow at the first difference too many.
        everyone = open_
        counters = [everyone if spare >> k & 1 else 0 for k in range(width)]
        for plane in planes:
            carry = (plane ^ plane >> offset) & open_
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            open_ &= ~carry
            if not open_:
                break
        else:
            found = np.flatnonzero(np.unpackbits(np.frombuffer(open_.to_bytes((n + 7) // 8, "little"), np.uint8), bitorder="little"))
            yield found, found + offset


def linked(table: pa.Table, distance: int) -> pa.Table:
    """Links (a, b) that connect all nodes of a group joined by close fingerprints."""
    groups, nodes = table["group"].to_numpy(), table["node"].to_numpy()
    forest, a, b = Forest(len(nodes)), [], []
    for left, right in close_pairs(groups, table["value"].to_numpy(), distance):
        for i, j in zip(left.tolist(), right.tolist()):
            if forest.join(i, j):
                a.append(nodes[i])
                b.append(nodes[j])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of each document (doc_id, text).

    Returns doc_id, fingerprint (bigint) and component_id: the smallest doc_id reachable over
    fingerprints that differ in at most ``distance`` bits, the document's own included.
    Texts without words, null ones too, have fingerprint zero and link like any other.
    Repeated rows keep their rows.  A null doc_id takes its group's component_id, or null if
    the group has no other.  An empty table gives an empty result.
    """
    marked = saved(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")), "simhash")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # Cut into distance + 2 parts, two fingerprints that are close agree in at least two.
    parts = distance + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(parts)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed(masks[i] | masks[j])).cast("long"))) for k, (i, j) in enumerate(combinations(range(parts), 2))]
    buckets = first.where("node is not null").select("node", F.col("fingerprint").alias("value"), F.explode(F.array(*keys)).alias("bucket"))
    links = map_groups(candidate_groups(buckets, BLOCK), lambda table: linked(table, distance), "a long, b long")
    groups = first.join(components(links), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    # Saved, so that Spark can split the documents of a very common fingerprint.
    groups = saved(groups, "simhash-groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each near-duplicate group.
    Documents without an id stay."""
    extra = near_duplicates(docs.where("doc_id is not null"), shingle, distance).where("doc_id != component_id").select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, F.col("doc_id") == F.col("_extra"), "left_anti")
