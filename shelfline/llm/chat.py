"""Chat data of many layouts as canonical turns, and turns as training text.

A record's layout is known by a hash of the nested field paths that it fills.  The hash selects a
declarative mapping from those fields to turns.  A template marks the turns in one text with a
loss mask over what the assistant says, and can be read back without loss.  Everything is Spark
SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Fields:
    """A layout with a field per part of the exchange: (role, path) in the order of turns.
    Parts of one role that follow each other make one turn, a blank line between them."""

    parts: tuple[tuple[str, str], ...]

    def paths(self) -> tuple[str, ...]:
        return tuple(path for _, path in self.parts)


@dataclass(frozen=True)
class Messages:
    """A layout with a list of messages, each with a role and a text."""

    items: str
    role: str
    text: str

    def paths(self) -> tuple[str, ...]:
        return f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"


# Known layouts.
LAYOUTS = (
    Messages("messages", "role", "content"),
    Messages("messages", "role", "text"),
    Messages("conversations", "from", "value"),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Fields((("user", "question"), ("assistant", "answer"))),
)
# Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURNS = "array<struct<role: string, text: string>>"


def field_paths(schema: T.StructType, prefix: str = "") -> Iterator[tuple[str, str]]:
    """(path, SQL condition that a record fills it) of every leaf; ``a[].b`` is field b of the
    items of list a."""
    for field in schema:
        path, name = prefix + field.name, ".".join(f"`{p}`" for p in (prefix + field.name).split("."))
        if isinstance(field.dataType, T.StructType):
            yield from field_paths(field.dataType, path + ".")
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            for inner in field.dataType.elementType:
                yield f"{path}[].{inner.name}", f"exists({name}, x -> x.`{inner.name}` is not null)"
        else:
            yield path, f"{name} is not null"


def layout_hash(paths) -> Column:
    """Fingerprint of a set of field paths."""
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def canonical_turns(records: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Add ``turns``, an array of (role, text), to records of any known layout, even mixed.

    Only fields that some layout names count for a record's fingerprint, so other columns do
    not matter.  A record whose fingerprint no layout has gets null.  Null texts and roles
    are empty.
    """
    wanted = {path for layout in layouts for path in layout.paths()}
    there = {path: test for path, test in field_paths(records.schema) if path in wanted}
    filled = F.array_compact(F.array(*[F.when(F.expr(test), F.lit(path)) for path, test in there.items()])) if there else F.array().cast("array<string>")
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        if there.keys() >= set(layout.paths()):
            known = layout_hash(F.array(*map(F.lit, layout.paths())))
            turns = F.when(F.col("_layout") == known, _turns(layout)).otherwise(turns)
    return records.withColumn("_layout", layout_hash(filled)).withColumn("turns", turns).drop("_layout")


def _turns(layout: Fields | Messages) -> Column:
    roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    if isinstance(layout, Messages):
        role = lambda m: F.coalesce(m[layout.role], F.lit(""))
        return F.transform(F.col(layout.items), lambda m: F.struct(F.coalesce(roles[role(m)], role(m)).alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text"))).cast(TURNS)
    merged: list[tuple[str, list[str]]] = []
    for role, path in layout.parts:
        if merged and merged[-1][0] == role:
            merged[-1][1].append(path)
        else:
            merged.append((role, [path]))
    return F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *paths).alias("text")) for role, paths in merged]).cast(TURNS)


def gathered(rows: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """One record per conversation, (key, messages), from a table with a row per turn.

    Turns follow ``order``, nulls first, and where that is equal their role and text; repeated
    rows stay.
    """
    turn = F.struct(F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
    return rows.groupBy(key).agg(F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages"))


# A turn reads <turn:role>text</turn> and a line feed.
OPEN, CLOSE = "<turn:", "</turn>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: a backslash breaks them up, another marks its own."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit(OPEN), F.lit("<\\turn:")), F.lit(CLOSE), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(records: DataFrame) -> DataFrame:
    """Add ``formatted``, the training text of ``turns``, and ``loss``: for each turn the start
    and end, in characters from the start of the turn, of what the assistant says; both 0 in
    other turns.  Null turns give nulls, no turns an empty text."""
    head = lambda t: F.concat(F.lit(OPEN), F.replace(escaped(t["role"]), F.lit(">"), F.lit("\\>")), F.lit(">"))
    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    records = records.withColumn("_parts", parts)
    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(CLOSE + "\n"))), "")
    start = lambda p: F.when(p["learn"], F.length(p["head"])).otherwise(0)
    end = lambda p: F.when(p["learn"], F.length(p["head"]) + F.length(p["text"])).otherwise(0)
    loss = F.transform("_parts", lambda p: F.struct(start(p).alias("start"), end(p).alias("end")))
    return records.withColumns({"formatted": text, "loss": loss}).drop("_parts")


def read_back(records: DataFrame) -> DataFrame:
    """Replace ``formatted`` and ``loss`` by what they say: ``turns``, and ``learned``, all text
    under the loss mask."""
    pieces = F.split("formatted", f"{CLOSE}\n")
    records = records.withColumn("_pieces", F.slice(pieces, 1, F.size(pieces) - 1))
    head = r"(?s)^<turn:([^\\>]*+(?:\\.[^\\>]*+)*+)>"
    turn = lambda p: F.struct(unescaped(F.regexp_extract(p, head, 1)).alias("role"), unescaped(F.regexp_replace(p, head, "")).alias("text"))
    under = F.zip_with("_pieces", "loss", lambda p, m: F.substr(p, m["start"] + 1, m["end"] - m["start"]))
    return records.withColumns({"turns": F.transform("_pieces", turn), "learned": F.array_join(F.transform(under, unescaped), "")}).drop("_pieces", "formatted", "loss")
