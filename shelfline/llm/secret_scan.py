"""Secrets in texts: known shapes of keys, and literals assigned to sensitive names.

Besides the patterns for credentials in plain sight, assignments in source code and
configuration files are read as pairs of a name and a value.  Constants are followed to the
names they end up in, so a literal counts by the most sensitive name it reaches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Parts of names and how surely a value under such a name is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9, "token": 0.9, "apikey": 0.9, "privatekey": 1.0, "accesskey": 0.9, "auth": 0.7}
# Whether a text can hold such a name at all; names may have separators anywhere.
HINT = re.compile("|".join(r"[\W_]*".join(part) for part in SENSITIVE), re.A | re.I)
ACCEPT = 0.5
# Characters of a value from which on their counts are scaled down.
HUGE = 2**64

# name = value, "name": value, name := value, name => value; also name["key"] = value, and with a
# type between: name: str = value, name string = value.  A value may begin in brackets.
TYPE = r"(?:[ \t]*:[ \t]*|[ \t]+)[A-Za-z_][\w.]{0,40}(?:[\[<][\w.,| \t]{0,40}[\]>])?[ \t]*=(?![=~>])"
PAIR = re.compile(rf"""(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*)["']?(?:\[["']([\w.$-]+)["']\])?(?:{TYPE}|[ \t]*(?::=|=>|=(?![=~])|:(?!//|:)))[ \t]*(?:\(\s*)?""", re.A)
# A value in quotes, or one without, of up to 16 parts joined by colons and equals signs: the
# assignments that an unbroken run of characters may hold are each read once, not to its end.
TERM = re.compile(r'''"""((?:[^"\\]|\\.|"(?!""))*)"""|"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|((?:[^\s"'`,;+(){}\[\]<>&:=]+[:=]*){1,16})''')
# Several words joined as names are: in code, such a value refers to something else.
REFERENCE = re.compile(r"[A-Za-z$]+\d?(?:[_.][A-Za-z$]+\d?)+")
PLUS = re.compile(r"[ \t]*(?:\+|\.(?=[ \t]*[\"']))[ \t]*")


def sensitivity(name: str) -> float:
    """0 to 1: how likely a value of this name is secret."""
    plain = re.sub(r"[\W_]", "", name).lower()
    return max((weight for part, weight in SENSITIVE.items() if part in plain), default=0.0)


def strength(signs: Counter[str]) -> float:
    """0 to 1: how much a literal of these characters looks drawn rather than written, by
    length and entropy."""
    n = sum(signs.values())
    if n < 8:
        return 0.0
    bits = -sum(share * math.log2(share) for c in signs.values() if (share := c / n))
    mixed = any(map(str.isdigit, signs)) + any(map(str.isalpha, signs)) + any(not c.isalnum() for c in signs)
    return min(1.0, bits / 3.0) * (1.0 if mixed > 1 else 0.4)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[str, int, int, str]]]]:
    """Names with the terms of their values: (text, start, end, kind), where kind is quoted, name
    (can only refer to something) or plain (a constant's name or a literal)."""
    for pair in PAIR.finditer(text):
        terms, at = [], pair.end()
        spaced = pair[0].endswith("= ")
        while term := TERM.match(text, at):
            group = term.lastindex
            plus = PLUS.match(text, term.end())
            code = spaced and (terms or plus or REFERENCE.fullmatch(term[group]))
            terms.append((term[group], term.start(group), term.end(group), "quoted" if group < 4 else "name" if code else "plain"))
            if not plus:
                break
            at = plus.end()
        if terms:
            yield pair[2] or pair[1], terms


def assigned_literals(text: str) -> list[tuple[str, int, int, float]]:
    """Spans of literals that reach a sensitive name, with their scores.

    A value refers to the constants it is put together from, which all come before it.  Scores
    go from the values of sensitive names back to those, each visited once, however often and
    through however many names a literal is used.
    """
    latest: dict[str, int] = {}
    values: list[tuple[list[tuple[int, int]], set[int], Counter[str]]] = []
    scores: list[float] = []
    for name, terms in assignments(text):
        spans, constants, signs = [], set(), Counter()
        for literal, start, end, kind in terms:
            if kind != "quoted" and literal in latest:
                constants.add(latest[literal])
                signs.update(values[latest[literal]][2])
            elif kind != "name":
                spans.append((start, end))
                signs.update(literal)
        if sum(signs.values()) > HUGE:  # constants that double again and again: shares are all that matters
            signs = Counter({c: n // 2**32 + 1 for c, n in signs.items()})
        latest[name] = len(values)
        values.append((spans, constants, signs))
        weight = sensitivity(name)
        scores.append(weight * strength(signs) if weight else 0.0)
    found = []
    for at in reversed(range(len(values))):
        (spans, constants, _), score = values[at], scores[at]
        for constant in constants:
            scores[constant] = max(scores[constant], score)
        if score >= ACCEPT:
            found += [("literal", start, end, score) for start, end in spans if end > start]
    return found


def found_secrets(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) of secrets in a text, in code points with the end
    exclusive, ordered by start and kind.  A null text has none."""
    text = text or ""
    spans = [("access", m.start(), m.end(), 1.0) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), 1.0) for m in HEX.finditer(text)]
    if ("=" in text or ":" in text) and HINT.search(text):
        spans += [("assign", m.start(), m.end(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        spans += assigned_literals(text)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(text: Column) -> Column:
    """Column form of :func:`found_secrets`: an array of (kind, start, end, score)."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    names = ("kind", "start", "end", "score")

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, span)) for span in found_secrets(t.as_py())] for t in texts], kind)

    return run.asNondeterministic()(text)
