"""Spelling variants: words that differ by one letter, each with its commoner form.

Letters fall into groups, and a word is described by how many letters it has of each.  Words are
arranged in a trie by these numbers, one after the other.  A word one edit away has at most one
letter more in some group and one fewer in another, so a depth-first search that may spend a
surplus and a deficit of one meets all of them and little else; what it meets is compared
letter by letter.

The trie is cut into branches for the cluster, each searched by the words that can reach it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import map_visits
from shelfline.operators.layout import saved

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters go to groups by code point: a with q, b with r and so on.
GROUPS = 16
# Words in a branch of the trie at most, if more levels or cutting it up can help.
BRANCH = 50_000
# A branch is numbered by its counts, so many bits each.
DIGIT = 3
# Pieces that a branch is cut into at most; they take the bits that the counts leave free.
PIECES = (1 << 63 - DIGIT * GROUPS) - 1
# Different words counted in memory at a time.
COUNTED = 100_000


def letter_counts(word: str) -> list[int]:
    """How many letters of each group a word has."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return counts


def branch(counts: list[int]) -> int:
    """The number of the branch with these first counts; those above 7 share a branch."""
    number = 0
    for count in counts:
        number = number << DIGIT | min(count, (1 << DIGIT) - 1)
    return number


def reachable(counts: list[int]) -> list[int]:
    """Branches that hold the words one edit away from a word with these first counts."""
    found = {branch(counts)}
    changes = [[0] * len(counts)] + [[int(i == k) for i in range(len(counts))] for k in range(len(counts))]
    for more in changes:
        for fewer in changes:
            changed = [c + m - f for c, m, f in zip(counts, more, fewer)]
            if min(changed) >= 0:
                found.add(branch(changed))
    return sorted(found)


def one_edit(a: str, b: str) -> bool:
    """Whether a single inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def trie(table: pa.Table) -> dict:
    """Words (word, n) by their successive letter counts; a leaf lists its words."""
    root: dict = {}
    for word, n in zip(table["word"].to_pylist(), table["n"].to_pylist()):
        node = root
        *counts, last = letter_counts(word)
        for count in counts:
            node = node.setdefault(count, {})
        node.setdefault(last, []).append((word, n))
    return root


def within_budget(root: dict, counts: tuple[int, ...]) -> list[tuple[str, int]]:
    """The words of a trie with at most one letter more and one fewer than ``counts``."""
    found, open_ = [], [(root, 0, 1, 1)]
    while open_:
        node, level, surplus, deficit = open_.pop()
        if level == GROUPS:
            found += node
            continue
        count = counts[level]
        if count in node:
            open_.append((node[count], level + 1, surplus, deficit))
        if surplus and count + 1 in node:
            open_.append((node[count + 1], level + 1, 0, deficit))
        if deficit and count - 1 in node:
            open_.append((node[count - 1], level + 1, surplus, 0))
    return found


def search(root: dict, table: pa.Table) -> pa.Table:
    """For each word with others one edit away in the trie: how many, and the commonest.

    Words with the same counts search the trie together.  Of what they meet, a word is compared
    with what has the same first or last half, as one edit cannot change both.
    """
    alike = defaultdict(list)
    for word in table["word"].to_pylist():
        alike[tuple(letter_counts(word))].append(word)
    out = []
    for counts, words in alike.items():
        met = within_budget(root, counts)
        for word in words:
            half = (len(word) - 1) // 2
            start, end = word[:half], word[len(word) - half :]
            near = [e for e in met if (e[0].startswith(start) or e[0].endswith(end)) and one_edit(word, e[0])]
            if near:
                form, n = min(near, key=lambda entry: (-entry[1], entry[0]))
                out.append((word, len(near), form, n))
    word, count, form, n = zip(*out) if out else ([], [], [], [])
    return pa.table({"word": pa.array(word, pa.string()), "n_near": pa.array(count, pa.int64()), "form": pa.array(form, pa.string()), "form_n": pa.array(n, pa.int64())})


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of some texts, as (run, n) with a row now and then for every word."""
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch({"run": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"]:
            counts.update(re.findall(WORD, text.as_py() or ""))
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def word_counts(docs: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """The words of all texts with at least ``letters`` letters that occur at least ``least``
    times, as (word, n).  A-Z count as a-z."""
    runs = docs.select("text").mapInArrow(count_runs, "run string, n long").where(F.length("run") >= letters)
    return runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """For every one of the distinct ``words`` (word, n) with others one edit away: n_near, their
    number, and form and form_n, the commonest of them (the first by code point of several)."""

    @F.arrow_udf("long")
    def shape(words: pa.Array) -> pa.Array:
        return pa.array([branch(letter_counts(word)) for word in words.to_pylist()], pa.int64())

    words = saved(words.withColumn("shape", shape("word")), "words")
    for levels in range(1, GROUPS + 1):
        home = F.shiftright("shape", DIGIT * (GROUPS - levels))
        if (words.groupBy(home).count().agg(F.max("count")).first()[0] or 0) <= BRANCH:
            break

    @F.arrow_udf("array<long>")
    def branches(words: pa.Array) -> pa.Array:
        return pa.array([reachable(letter_counts(word)[:levels]) for word in words.to_pylist()], pa.list_(pa.int64()))

    own = words.withColumn("branch", home)
    asking = words.withColumn("branch", F.explode(branches("word")))
    # Branches that all levels leave too large are cut into pieces, each searched by all visitors.
    pieces = F.least(F.ceil(F.col("count") / BRANCH), F.lit(PIECES))
    large = saved(own.groupBy("branch").count().where(F.col("count") > BRANCH).select("branch", pieces.alias("pieces")), "branches")
    pieces = F.coalesce("pieces", F.lit(1))
    own = own.join(large, "branch", "left").withColumns({"visitor": F.lit(False), "piece": F.pmod(F.xxhash64("word"), pieces)})
    asking = asking.join(large, "branch", "left").withColumns({"visitor": F.lit(True), "piece": F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))})
    group = F.shiftleft("piece", DIGIT * GROUPS).bitwiseOR(F.col("branch"))
    visits = own.unionByName(asking).select(group.alias("group"), "visitor", "shape", "word", "n")

    found = map_visits(visits, trie, search, "word string, n_near long, form string, form_n long", ["shape"])
    commonest = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), commonest).select("word", "n_near", "best.form", "best.form_n")


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to their ends: (word, root).  There must be no circle.

    Every round doubles the length of the steps, so a few rounds do for long chains."""
    steps = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = saved(steps, "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def variants(docs: DataFrame, letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts (column ``text``) and the commoner spellings they may stand for.

    Words are as in :func:`word_counts`.  Returns word, n (occurrences), n_near (words one edit
    away), form and form_n (the commonest of those, if it occurs at least ``ratio`` times as
    often, else null) and root (the last word reached from form to form, or the word itself).

    Null and empty texts have no words; repeated rows count each time.  ``ratio`` must be above 1.
    """
    words = saved(word_counts(docs, letters, least), "word-counts")
    found = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= ratio * F.col("n")
    found = saved(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("form")).alias("form"),
            F.when(common, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))
