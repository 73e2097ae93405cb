"""Mixing documents of several sources to target weights with a low-discrepancy schedule.

The documents of a source are shuffled and laid end to end, and this run of words is cut into
blocks of equal length.  Van der Corput points, mapped through the sources' cumulative numbers
of blocks, say which source fills each slot of the mix; a source's slots take its blocks in
order, starting again when it has none left.  At every point of the mix each source has had
close to its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import bit_reversed, unused
from shelfline.operators.layout import saved
from shelfline.operators.running import running_total

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
# Slots and documents are numbered in chunks of about this many rows.
CHUNK_ROWS = 16_384


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Target words of each source, from rows of (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` times
    all words.  No target exceeds ``most`` times its source's size: what is above is shared
    again by weight until no target is above.  Returns (source_no, source, source_size,
    target).
    """
    # One row per source; numbered by the count of smaller names, a range partition at a time.
    rows = saved(
        sizes.repartitionByRange(F.col("source").asc_nulls_last())
        .sortWithinPartitions(F.col("source").asc_nulls_last())
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), F.lit(0).alias("all")),
        "sources",
    )
    rows = rows.withColumn("one", F.lit(1))
    rows = running_total(rows, "all", "part", ["at"], "one", "source_no")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    rows = saved(rows.select("source_no", "source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("cap")), "sources")
    total = (rows.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0  # words per unit of weight
    while True:
        full = F.col("cap") <= F.col("weight") * level
        used, open_weight = rows.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (total - used) / open_weight <= level * (1 + 1e-12):
            break
        level = (total - used) / open_weight
    return rows.select("source_no", "source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix_schedule(docs: DataFrame, weights: list[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 256) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, source, text).

    Returns two tables.  The documents: row (their key), doc_id, source, text_key, size,
    source_size, target.  The schedule: slot, row, lap, from_word, to_word, saying which words of
    which document fill which slot of the mix, in the order of the slots.  ``lap`` counts how
    often the source has been gone through before.

    A null text has no words; texts without words are in the first table only.  Repeated rows
    and repeated ids count as documents of their own.  A null source is a source.  An empty
    table gives empty tables.  Reruns over the same rows give the same mix.
    """
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = saved(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), share, most), "targets")
    sized = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # Shuffled documents of a source, end to end: each one's first word.
    spread = max(64, sized.count() // CHUNK_ROWS)
    order = F.xxhash64("doc_id", "text_key", F.lit("shuffle"))
    placed = sized.where("size > 0").withColumn("order", order).withColumn("chunk", F.pmod(order, F.lit(spread)))
    placed = running_total(placed, "source_no", "chunk", ["order", "doc_id", "row"], "size", "start")

    # The slots of each source: the blocks of its whole passes and of the last one.
    goal = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    rest = goal % F.col("source_size")
    slots = (goal - rest) / F.col("source_size") * blocks + F.ceil(rest / block_words)
    plan = targets.where("source_size > 0").select("source_no", "source_size", goal.alias("goal"), blocks.alias("blocks"), slots.cast("long").alias("slots"), F.lit(0).alias("all"))
    plan = plan.withColumn("chunk", F.floor(F.col("source_no") / CHUNK_ROWS))
    plan = saved(running_total(plan, "all", "chunk", ["source_no"], "slots", "first_point"), "plan")
    count = plan.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, int(count - 1).bit_length()) if count else 1

    # A point's slot is its reversed bits, so each source's points need no search.
    last = F.col("slots") - 1
    points = plan.where("slots > 0").select("source_no", "slots", "first_point", F.explode(F.sequence(F.lit(0), F.floor(last / CHUNK_ROWS))).alias("piece")).repartition("source_no", "piece")
    points = points.select("source_no", "first_point", F.explode(F.sequence(F.col("piece") * CHUNK_ROWS, F.least(last, (F.col("piece") + 1) * CHUNK_ROWS - 1))).alias("point"))
    slotted = points.select("source_no", bit_reversed(F.col("first_point") + F.col("point"), bits).alias("slot"), F.lit(1).alias("one"))
    # Saved, as Spark takes what is exploded from a few rows for a small table and broadcasts it.
    slotted = saved(slotted.withColumn("chunk", F.floor(F.col("slot") / CHUNK_ROWS)), "slots")
    slotted = running_total(slotted, "source_no", "chunk", ["slot"], "one", "turn").join(plan.select("source_no", "source_size", "goal", "blocks"), "source_no")
    lap = F.floor(F.col("turn") / F.col("blocks"))
    slotted = slotted.select("source_no", "slot", lap.alias("lap"), (F.col("turn") % F.col("blocks")).alias("block"), (F.col("goal") - lap * F.col("source_size")).alias("left"))

    end = F.col("start") + F.col("size")
    pieces = placed.select("source_no", "row", "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    stop = F.least(end, (F.col("block") + 1) * block_words, F.col("left"))
    schedule = slotted.join(pieces, ["source_no", "block"]).where(stop > begin)
    schedule = schedule.select("slot", "row", "lap", (begin - F.col("start")).alias("from_word"), (stop - F.col("start")).alias("to_word"))
    return sized.select("row", "doc_id", "source", "text_key", "size", "source_size", "target"), schedule


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, source, text_key, size, source_size, target and taken, the number
    of its words in the mix, repeats counted.  Options as in :func:`mix_schedule`."""
    sized, schedule = mix_schedule(docs, **options)
    taken = schedule.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return sized.join(taken, "row", "left").drop("row").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in the order of the schedule, with the columns of ``docs``.

    A document has a row for each time that the schedule comes to it; where its source's last lap
    ends within it, that row has only the words scheduled, with the white space between them.
    Documents that the mix does not take, and texts without words, have no row.  Null ids and
    sources count like any other, and identical rows share evenly what was taken of them.
    """
    sized, schedule = mix_schedule(docs, **options)
    laps = schedule.groupBy("row", "lap").agg(F.min("slot").alias("slot"), F.min("from_word").alias("first"), F.max("to_word").alias("last"))
    same = F.struct("doc_id", "source", "text_key")
    copies = sized.groupBy(same.alias("same")).agg(F.count("*").alias("copies"))
    laps = laps.join(sized.select("row", same.alias("same"), "size"), "row").join(copies, "same")
    turn, all_turns = F.row_number().over(Window.partitionBy("same").orderBy("slot")), F.count("*").over(Window.partitionBy("same"))
    laps = laps.withColumn("mine", turn <= F.round(all_turns / F.col("copies"))).where("mine")

    key, lap = unused(docs, "key"), unused(docs, "lap")
    laps = laps.select(F.col("same").alias(key), F.struct("slot", "first", "last", "size").alias(lap))
    found = docs.withColumn(key, F.struct("doc_id", "source", F.xxhash64("text").alias("text_key"))).join(laps, key)
    first, last = F.col(f"{lap}.first"), F.col(f"{lap}.last")
    words = F.regexp_extract_all("text", F.lit(SPACES[:-1] + "*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(words, (first + 1).cast("int"), (last - first).cast("int")), "")
    text = F.when(last - first == F.col(f"{lap}.size"), F.col("text")).otherwise(cut)
    slot = F.col(f"{lap}.slot")
    return found.withColumn("text", text).repartitionByRange(slot).sortWithinPartitions(slot).select(*docs.columns)
