"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts.  Each sample picks one (word, level) pair by
gamma-distributed draws that depend on the word alone, so two texts pick the same pair with the
probability of their generalised Jaccard similarity: sum of smaller counts over sum of larger.
Everything is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard error of a likeness is 0.06 at most.
SAMPLES = 64
# Samples computed for a word in one row: few enough for the JVM to compile the code.
TOGETHER = 8


def _uniform(bits: str) -> str:
    """SQL for a number between 0 and 1, never either, from the lowest 32 bits."""
    return f"((({bits}) & 4294967295L) + 0.5D) * {2.0**-32!r}D"


def _sample(k: int, log_count: str) -> str:
    """SQL for what a sample ranks a word by, and the pair it stands for, as one bigint.

    With r and c from Gamma(2, 1) and b uniform, the level is t = floor(ln w / r + b) and the
    rank ln c - r (t - b + 1); the word of the least rank is the sample.  The upper 32 bits
    hold the rank, the lower ones a hash of word and level.
    """
    one, two, three = (f"xxhash64(word, block, {3 * k + i})" for i in range(3))
    r = f"(-ln({_uniform(one)} * {_uniform(f'shiftrightunsigned({one}, 32)')}))"
    log_c = f"ln(-ln({_uniform(two)} * {_uniform(f'shiftrightunsigned({two}, 32)')}))"
    b = f"({_uniform(three)})"
    level = f"floor({log_count} / {r} + {b})"
    rank = f"{log_c} - {r} * ({level} - {b} + 1)"
    return f"shiftleft(floor(({rank} + 128) * 8388608), 32) | ((shiftrightunsigned({three}, 16) ^ ({level} * 40503)) & 4294967295L)"


def fingerprints(rows: DataFrame, key: str, texts: list[str]) -> DataFrame:
    """Fingerprints of one or more text columns: ``key`` and, under each column's name, a
    string of four hex digits a sample.

    A word ends at every white space, so there is an empty one between two of them; a null
    text is an empty one and consists of one empty word.  Rows of one key count as one text.
    Where ``rows`` are already partitioned by ``key`` (after a join or repartition on it) no
    word is shuffled.
    """
    spaced = lambda t: F.replace(F.replace(F.replace(F.coalesce(F.col(t), F.lit("")), F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    words = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.split(spaced(t), " ").alias("words")) for i, t in enumerate(texts)]))
    words = rows.select(key, words.alias("text")).select(key, "text.column", F.explode("text.words").alias("word"))
    words = words.select(key, "column", F.xxhash64("word").alias("word"))
    counts = words.groupBy(key, "word").agg(*[F.sum((F.col("column") == i).cast("int")).alias(f"n{i}") for i in range(len(texts))])
    counts = counts.select(key, "word", *[F.when(F.col(f"n{i}") > 0, F.ln(f"n{i}")).alias(f"w{i}") for i in range(len(texts))])
    counts = counts.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // TOGETHER - 1))))
    samples = counts.groupBy(key, "block").agg(*[F.expr(f"min({_sample(k, f'w{i}')}) AS s{i}_{k}") for k in range(TOGETHER) for i in range(len(texts))])
    digits = lambda i: "concat(" + ", ".join(f"lower(lpad(hex(s{i}_{k} & 65535), 4, '0'))" for k in range(TOGETHER)) + ")"
    blocks = samples.select(key, F.struct("block", *[F.expr(digits(i)).alias(f"t{i}") for i in range(len(texts))]).alias("part"))
    whole = blocks.groupBy(key).agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select(key, *[F.array_join(f"parts.t{i}", "").alias(t) for i, t in enumerate(texts)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints: an estimate, 0 to 1, of their texts'
    generalised Jaccard similarity."""
    same = [(F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4)).cast("int") for k in range(SAMPLES)]
    return sum(same[1:], same[0]) / float(SAMPLES)
