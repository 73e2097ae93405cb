"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its inverse.

The tokenizer is a vocabulary file of the ``tokenizers`` library.  From the order of its merges
follows how many symbols past the end of a token can still undo the cut there.  Once that many
have been seen, a token is stable and goes out, so that a word of any length is encoded in
constant memory.  The decoder turns tokens into text as they arrive.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Words, and runs between white space, kept with their tokens in a Python worker.
CACHED = 200_000
# Bytes of text encoded, or of ids decoded, before they go back to Spark.
SLICE = 1 << 21
# Characters of a text that are split into words at a time.
CHUNK = 1 << 16
# Places tried for a cut in a run without white space.
TRIED = 1_000
# Tokens turned into text at a time.
DECODED = 4096
SPACES = regex.compile(r"\p{White_Space}+")
# str.split takes these for white space, though Unicode doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself where it can
    be printed, else the next free one from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Merges(dict):
    """Words of symbols to token ids: maps a word to the bytes of its int32 ids and remembers
    the latest words."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str) -> None:
        self.symbols = byte_symbols()
        self.inner = [vocab.get(s) for s in self.symbols]
        self.final = [vocab.get(s + suffix) for s in self.symbols]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.products = [vocab[a + b] for a, b in pairs]
        self.lengths = {i: len(s) - len(suffix) * (bool(suffix) and s.endswith(suffix)) for s, i in vocab.items()}
        self.lookahead = self.sufficient_lookahead()
        self.window = max(64, 4 * self.lookahead)

    def sufficient_lookahead(self) -> int:
        """Symbols past a token's end that decide whether it ends there for good.

        A merge of x with y takes back the end of x if y stands there whole, which in turn
        hangs on what follows y through earlier merges only.  So one pass over the merges, in
        their order, finds the longest such chain.
        """
        reach: dict[int, int] = {}
        for (x, y), merged in zip(self.ranks, self.products):
            beyond = reach.get(y, 0)
            reach[x] = max(reach.get(x, 0), self.lengths[y] + beyond)
            reach[merged] = max(reach.get(merged, 0), beyond)
        return max(reach.values(), default=0)

    def merged(self, ids: list[int]) -> list[int]:
        """Apply the merges to one run of symbols: the earliest rule first, leftmost first."""
        rank, none = self.ranks.get, len(self.ranks)
        ids, ranks = list(ids), [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            ids[i : i + 2] = [self.products[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def stable(self, ids: list[int], more: bool = False) -> Iterator[list[int]]:
        """The tokens of a word, handed out as soon as no later symbol can change them.

        With ``more`` symbols to come, ``ids`` keeps those that are still open.
        """
        start = 0
        while len(ids) - start > self.window:
            at, out = 0, []
            for token in self.merged(ids[start : start + self.window]):
                if at + self.lengths[token] > self.window - self.lookahead:
                    break
                at += self.lengths[token]
                out.append(token)
            start += at
            yield out
        del ids[:start]
        if not more:
            yield self.merged(ids)

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        ids = [self.inner[b] for b in raw[:-1]] + [self.final[raw[-1]]]
        tokens = b"".join(array("i", part).tobytes() for part in self.stable(ids))
        if len(raw) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[word] = tokens
        return tokens


class LongWord:
    """A word that arrives in parts.  Its tokens go out, as bytes of int32, once they are stable."""

    def __init__(self, merges: Merges) -> None:
        self.merges, self.ids, self.last = merges, [], None

    def add(self, part: str) -> bytes:
        # The last symbol waits, as it has a form of its own where the word ends.
        raw = part.encode() if self.last is None else bytes([self.last]) + part.encode()
        self.ids += [self.merges.inner[b] for b in raw[:-1]]
        self.last = raw[-1]
        return b"".join(array("i", some).tobytes() for some in self.merges.stable(self.ids, more=True))

    def end(self) -> bytes:
        ids = [*self.ids, self.merges.final[self.last]]
        return b"".join(array("i", some).tobytes() for some in self.merges.stable(ids))


class Runs(dict):
    """Runs between white space to the bytes of their token ids; remembers the latest runs."""

    def __init__(self, words: regex.Pattern, merges: Merges) -> None:
        self.words, self.merges = words, merges

    def __missing__(self, run: str) -> bytes:
        tokens = b"".join(map(self.merges.__getitem__, self.words.findall(run)))
        if len(run) <= 64:
            if len(self) >= CACHED:
                self.clear()
            self[run] = tokens
        return tokens


class Tokenizer:
    """Encoder and decoder of one vocabulary file, given as its text."""

    def __init__(self, text: str) -> None:
        config = json.loads(text)
        model = config["model"]
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in config["added_tokens"]}
        self.mark = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.around = max([8, *map(len, self.special)])  # characters that decide on a cut
        steps = config["normalizer"] or {}
        self.normalizers = {s["type"] for s in steps.get("normalizers", [steps] if steps else [])}
        steps = config["pre_tokenizer"]
        steps = steps.get("pretokenizers", [steps])
        self.words = next((regex.compile(s["pattern"]["Regex"]) for s in steps if s["type"] == "Split"), None)
        if self.words is None:
            raise ValueError("the vocabulary file names no pattern that splits texts into words")
        self.runs = Runs(self.words, self.merges)
        self.tokens = {i: s for s, i in model["vocab"].items()} | {t["id"]: t["content"] for t in config["added_tokens"]}
        self.byte_level = bool(config["decoder"]) and config["decoder"]["type"] == "ByteLevel"
        self.bytes = {s: b for b, s in enumerate(self.merges.symbols)}

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Token ids, as bytes of int32, of a text that arrives in chunks.

        Words end at white space at the latest, so what follows the last white space waits
        for the next chunk.  A chunk without white space is cut elsewhere, through a word if
        need be, so that no more than a few chunks wait however long a word is.
        """
        waiting, word = "", None
        for chunk in chunks:
            waiting += chunk
            cut, through = max(waiting.rfind(" "), waiting.rfind("\n")) + 1, False
            if not cut and len(waiting) >= CHUNK:
                cut, through = self.cut_inside(waiting)
            if not cut:
                continue
            if word or through:
                tokens, word = self.encode_part(waiting[:cut], word, through)
                yield tokens
            else:
                yield self.encode_run(waiting[:cut])
            waiting = waiting[cut:]
        yield self.encode_part(waiting, word, False)[0] if word else self.encode_run(waiting)

    def cut_inside(self, run: str) -> tuple[int, bool]:
        """A place near the end of a long run where it can be cut, and whether a word goes on
        there; 0 if there is none yet.

        The characters around the place decide: they hold no special token, don't combine
        across it, and have no apostrophe, by which English endings become words of their own,
        unless they are all one word.
        """
        for cut in range(len(run) - self.around, max(self.around, len(run) - TRIED), -1):
            before, after = run[cut - self.around : cut], run[cut : cut + self.around]
            whole, left, right = map(self.normalized, (before + after, before, after))
            if len(whole) != 1 or whole != ["".join(left + right)] or self.mark and self.mark.search(before + after):
                continue
            ends = [m.end() for m in self.words.finditer(whole[0])]
            if "'" not in whole[0] or len(ends) == 1:
                return cut, len(left[0]) not in ends
        return 0, False

    def encode_part(self, text: str, word: LongWord | None, through: bool) -> tuple[bytes, LongWord | None]:
        """Tokens of a text that begins inside ``word``, if given, and ends inside a word if
        ``through``; that word comes back, to be gone on with."""
        parts, out = self.mark.split(text) if self.mark else [text], []
        words = [w for i, p in enumerate(parts) for w in ([self.special[p]] if i % 2 else [w for run in self.normalized(p) for w in self.words.findall(run)])]
        if word:
            out.append(word.add(words.pop(0)))
            if through and not words:
                return out[0], word
            out.append(word.end())
        last = words.pop() if through else None
        out += [w if isinstance(w, bytes) else self.merges[w] for w in words]
        if through:
            word = LongWord(self.merges)
            out.append(word.add(last))
        return b"".join(out), word if through else None

    def encode_run(self, text: str) -> bytes:
        parts = self.mark.split(text) if self.mark and "<" in text else [text]
        return b"".join(self.special[p] if i % 2 else b"".join(map(self.runs.__getitem__, self.normalized(p))) for i, p in enumerate(parts))

    def normalized(self, text: str) -> list[str]:
        """The normalised text, cut at white space."""
        if "NFC" in self.normalizers:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self.normalizers:
            text = text.replace("Σ", "σ").lower()  # a capital sigma has one small form here
        return SPACES.split(text) if SEPARATORS.search(text) else text.split()

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of token ids, a few thousand tokens at a time.

        With a byte-level decoder, bytes become text once a character is whole; bytes that are
        no UTF-8 become U+FFFD.  Without a decoder, tokens are written out with a space
        between them.
        """
        if not self.byte_level:
            between = ""
            for some in batched(ids, DECODED):
                yield between + " ".join(map(self.tokens.__getitem__, some))
                between = " "
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for some in batched(ids, DECODED):
            yield state.decode(bytes(self.bytes[c] for i in some for c in self.tokens[i]))
        yield state.decode(b"", True)


def chunks(text: str) -> Iterator[str]:
    return (text[i : i + CHUNK] for i in range(0, len(text), CHUNK))


def slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about SLICE in total size, so that what is made of them
    never fills the memory of a worker."""
    part = np.cumsum(sizes) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:]) if j > i)


class Codec:
    """Encoding and decoding of tables with one vocabulary file, which is read once and sent
    to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.file = spark.sparkContext.broadcast(file.read())

    def encoded(self, rows: DataFrame, text: str = "text", ids: str = "ids") -> DataFrame:
        """``rows`` with the token ids (array<int>) of a text column in its place, as the last
        column.  A null or empty text has none."""
        file, kept = self.file, [f for f in rows.schema if f.name != text]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = tokenizer(file).encode
            for batch in batches:
                for part in slices(batch, pc.binary_length(batch[text]).fill_null(0).to_numpy()):
                    tokens = [b"".join(encode(chunks(t.as_py() or ""))) for t in part[text]]
                    ends = np.cumsum([0] + [len(t) // 4 for t in tokens], dtype=np.int32)
                    column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), np.int32)))
                    yield part.drop_columns([text]).append_column(ids, column)

        return rows.mapInArrow(run, T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))]))

    def decoded(self, rows: DataFrame, ids: str = "ids", text: str = "decoded") -> DataFrame:
        """``rows`` with the text of their token ids as a further column; empty for a null or
        empty array."""
        file = self.file

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decode = tokenizer(file).decode
            for batch in batches:
                for part in slices(batch, 4 * pc.list_value_length(batch[ids]).fill_null(0).to_numpy().astype(np.int64)):
                    texts = ["".join(decode(r.values.to_numpy().tolist() if r.is_valid else [])) for r in part[ids]]
                    yield part.append_column(text, pa.array(texts, pa.string()))

        return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(text, T.StringType())]))


_loaded: dict[int, Tokenizer] = {}


def tokenizer(file) -> Tokenizer:
    """The tokenizer of a broadcast vocabulary file, built once per Python worker."""
    key = hash(file.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizer(file.value)
    return _loaded[key]
