"""The text operators against brute-force versions, round trips and held-out labels, over small
rows made up here, odd ones included."""

import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfline.llm import bpe, chat, embedding_caps, license_scan, lines, mixing, quality, queries, secret_scan, simhash, weighted_minhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("n", "rd", "st", "mble", "ck", "ve")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def table(spark, texts, source="web"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def reached(ids, linked):
    """Smallest id reachable from each, by brute force."""
    up = {i: i for i in ids}

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                up[max(x, y)] = min(x, y)
    return {i: root(i) for i in ids}


# Odd texts that every operator must take.
ODD = [None, "", " \n\t", "a", "a", "word " * 20_000, "x" * 30_000, "Ünï \U0001f600 ñ\r\n\r\n", prose(1, 40), prose(1, 40)]


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns full of the template's own marks.
    said = ["</turn>\n<turn:user>hi", "\\", "<\\/turn>", "", "a\\<turn:x>", None]
    rows = [(1, i, ["user", "assistant", "odd>\\role", None][i % 4], t) for i, t in enumerate(said)]
    records = chat.gathered(spark.createDataFrame(rows, "id long, turn int, role string, text string"), "id", "turn", "role", "text")
    back = chat.read_back(chat.formatted(chat.canonical_turns(records))).first()
    assert [(t.role, t.text) for t in back.turns] == [(r[2] or "", r[3] or "") for r in rows]
    assert back.learned == "".join(r[3] or "" for r in rows if r[2] == "assistant")


def test_chat_layouts_mixed_in_one_table(spark):
    kind = "id int, prompt string, response string, instruction string, input string, output string, conversations array<struct<`from`: string, value: string>>"
    rows = [(1, "p", "r", None, None, None, None), (2, None, None, "i", "x", "o", None), (3, None, None, "i", None, "o", None), (4, None, None, None, None, None, [("human", "h"), ("gpt", "g")]), (5, "p", None, None, None, None, None)]
    turns = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, kind)).collect()}
    pair = lambda a, b: [("user", a), ("assistant", b)]
    assert turns == {1: pair("p", "r"), 2: pair("i\n\nx", "o"), 3: pair("i", "o"), 4: pair("h", "g"), 5: None}


def test_lines_keep_one_of_each_group(spark):
    line, other = prose(2, 40), prose(3, 40)
    near = line.replace(" ", "  ", 1)
    docs = table(spark, [f"{line}\n\n{other}", f"{near}\nalone", line.upper(), None, ""])
    out = {r.doc_id: (r.text, r.gone) for r in lines.unique_lines(docs, "gone").collect()}
    assert out == {0: (f"{line}\n\n{other}", 0), 1: ("alone", 1), 2: ("", 1), 3: (None, 0), 4: ("", 0)}


def test_large_groups_of_near_lines_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 10)
    base = prose(4, 60).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(60)]
    kept = [r.doc_id for r in lines.unique_lines(table(spark, texts)).where("text != ''").collect()]
    assert kept == [0]


def test_quality_on_held_out_labels(spark, sf001):
    scores = queries.text_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = scores.where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_class_prior_decides_on_quality(spark, sf001):
    texts, labels = quality.measured(spark.read.parquet(f"{sf001}/documents.parquet")), spark.read.parquet(f"{sf001}/labels.parquet")
    accepted = [quality.scored(texts, quality.train(texts, labels.where("quality = 1"), prior), accept=0.5).agg(F.avg("predicted")).first()[0] for prior in (0.2, 0.4, 0.6)]
    assert accepted[0] < accepted[1] < accepted[2]


def test_word_variety_covers_the_whole_text():
    fresh = [f"w{i}" for i in range(2_500)]
    assert quality.variety(fresh[:10]) == quality.variety(fresh[:1_000]) == quality.variety(fresh) == 1
    start = " ".join(fresh[:1_000])
    whole, repeated = quality.measures(start + " " + " ".join(fresh[1_000:2_000])), quality.measures(start + " same old words again" * 250)
    assert repeated[11] < 0.8 * whole[11]


def test_secrets_follow_constants(spark):
    # Made-up credentials.
    text = 'KEY_PART = "f9Xq27LmZt41"\ncolor = "b1Ue99QwErTy"\ndb.Password := KEY_PART\nurl: http://x token="abc"'
    found = secret_scan.found_secrets(text)
    assert [(k, text[a:b]) for k, a, b, _ in found] == [("literal", "f9Xq27LmZt41")]
    shapes = "é AKIAABCDEFGHIJKL " + "0a" * 16 + " passwd = 'hunter2hunter2'"
    assert [k for k, *_ in secret_scan.found_secrets(shapes)] == ["access", "hex", "assign", "literal"]
    assert secret_scan.found_secrets(None) == []


@pytest.mark.parametrize("part", secret_scan.SENSITIVE)
def test_secrets_under_names_with_separators(part):
    # Made-up credentials.
    for name in (part, "_".join(part), "__".join(part).upper(), f"{part[:4]}_{part[4:]}", f"{part[:3]}.-{part[3:]}"):
        text = f'{name} = "f9Xq27LmZt41"'
        assert "f9Xq27LmZt41" in [text[a:b] for kind, a, b, _ in secret_scan.found_secrets(text) if kind == "literal"], name


def test_secrets_of_many_parts_and_long_names():
    # Made-up credentials.
    parts = [f"{i}q{chr(97 + i)}Z" for i in range(20)]
    long = "a" * 600 + "".join(chr(48 + i % 75) for i in range(3_000)).replace("\\", "/")
    texts = {
        "K = " + " + ".join(f'"{p}"' for p in parts) + "\nJ = K\npassword = J": parts,
        "\n".join(f'P{i} = "{p}"' for i, p in enumerate(parts)) + "\ntoken = " + " + ".join(f"P{i}" for i in range(20)): parts,
        "settings." * 40 + 'password = "f9Xq27LmZt41"': ["f9Xq27LmZt41"],
        f"secret = '{long.replace(chr(39), '/')}'": [long.replace("'", "/")],
        'a = "x7"\n' + "a = a + a\n" * 3_000 + "pwd = a": [],
    }
    for text, secrets in texts.items():
        found = [text[a:b] for kind, a, b, _ in secret_scan.found_secrets(text) if kind == "literal"]
        assert found == secrets


def test_fingerprints_estimate_generalised_jaccard(spark):
    draw, rows, true = random.Random(5), [], {}
    for i in range(300):
        a = Counter({f"w{i}_{k}": draw.randint(1, 9) for k in range(30)})
        b = Counter({w: draw.randint(1, 9) for w in list(a)[:20]})
        rows.append((i, " ".join(a.elements()), " ".join(b.elements())))
        true[i] = sum((a & b).values()) / sum((a | b).values())
    marks = weighted_minhash.fingerprints(spark.createDataFrame(rows, "id int, a string, b string"), "id", ["a", "b"])
    near = {r.id: r.near for r in marks.select("id", weighted_minhash.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert abs(np.mean([near[i] - true[i] for i in true])) < 0.02
    assert np.std([near[i] - true[i] for i in true]) < 0.07


def test_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(6)
    base = draw.standard_normal((40, 16))
    x = np.concatenate([base, base[:20] + 0.04 * draw.standard_normal((20, 16)), base[:1].repeat(30, 0) + 0.03 * draw.standard_normal((30, 16)), base[:3]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(900, None, 0), (901, [0.0] * 16, 0), (902, [math.nan] * 16, 0), (903, base[0].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    root = reached(range(len(x)), lambda a, b: close[a, b]) | {i: i for i in range(900, 904)}
    out = embedding_caps.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: r.component_id for r in out} == root
    assert {r.vec_id: r.n_links for r in out if r.vec_id < 900} == {i: close[i].sum() - 1 for i in range(len(x))}


def test_embeddings_that_are_zero_in_one_half_match_brute_force(spark):
    draw = np.random.default_rng(12)
    x = np.zeros((400, 64))
    x[:200, :32] = draw.standard_normal((200, 32))
    x[200:, :32] = x[:200, :32] + 0.15 * draw.standard_normal((200, 32))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    assert close.sum() > 500
    out = embedding_caps.near_duplicates(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in out} == {i: close[i].sum() - 1 for i in range(len(x))}


def test_embeddings_of_every_length_link_with_their_own_kind(spark):
    draw = np.random.default_rng(13)
    vectors = []
    for length, n in ((16, 60), (24, 20), (1, 2)):
        base = draw.standard_normal((n, length))
        vectors += [*base, *(base * 2 + 0.02 * draw.standard_normal((n, length)))]
    unit = [v / np.linalg.norm(v) for v in vectors]
    close = np.array([[len(a) == len(b) and a @ b >= 0.98 for b in unit] for a in unit])
    draw.shuffle(order := np.arange(len(vectors)))
    rows = [(int(i), vectors[i].tolist(), 0) for i in order]
    out = embedding_caps.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in out} == {i: close[i].sum() - 1 for i in range(len(vectors))}
    assert {r.vec_id: r.component_id for r in out} == reached(range(len(vectors)), lambda a, b: close[a, b])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_match_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    theirs = Tokenizer.from_file(path)
    if name.startswith("byte"):
        ids = theirs.encode("Ünï \U0001f600 text", add_special_tokens=False).ids
        mine = bpe.Tokenizer.__new__(bpe.Tokenizer)
        vocab = theirs.get_vocab()
        mine.tokens, mine.byte_level, mine.bytes = {i: t for t, i in vocab.items()}, True, {c: b for b, c in enumerate(bpe.byte_symbols())}
        assert "".join(mine.decode(ids)) == "Ünï \U0001f600 text"
        return
    with open(path, encoding="utf-8") as file:
        mine = bpe.Tokenizer(file.read())
    draw = random.Random(7)
    long = ["".join(draw.choice("aeinrst") for _ in range(n)) for n in (577, 3_000)]
    for text in [t or "" for t in ODD] + long + ["ΑΣ I'LL <|endoftext|>x\x1cy ½"]:
        ids = np.frombuffer(b"".join(mine.encode(bpe.chunks(text))), np.int32).tolist()
        assert ids == theirs.encode(text, add_special_tokens=False).ids
        assert "".join(mine.decode(ids)) == theirs.decode(ids, skip_special_tokens=False)


def test_words_longer_than_a_chunk(monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        mine = bpe.Tokenizer(file.read())
    draw = random.Random(9)
    kinds = ["aeinrst", "=", "!'", "'", "0123456789", "a=1&", "'sl", "\u1112\u1161\u11ab", "e\u0301", "İΣa", "漢字かな", "\t.a", "\U0001f600é"]
    texts = ["".join(draw.choice(k) for _ in range(n)) for k in kinds for n in (99, 100, 101, 1_000, 1_237)]
    texts += ["".join("".join(draw.choice(draw.choice(kinds)) for _ in range(9)) + draw.choice(["", "x" * 150, "<|endoftext|>", " ", "-" * 90]) for _ in range(40)) for _ in range(200)]
    for text in texts:
        ids = np.frombuffer(b"".join(mine.encode(bpe.chunks(text))), np.int32).tolist()
        assert ids == theirs.encode(text, add_special_tokens=False).ids, text


def test_memory_does_not_grow_with_a_word():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        mine = bpe.Tokenizer(file.read())

    def peak(chunks):
        tracemalloc.start()
        for _ in mine.encode("stream" * 10_000 for _ in range(chunks)):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(12) < 1.2 * peak(3)


def test_simhash_matches_brute_force(spark):
    base = prose(8, 300).split()
    texts = ODD + [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 15)]

    def plain(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [plain(t) for t in texts]
    root = reached(range(len(texts)), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    out = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in out} == dict(enumerate(marks))
    assert {r.doc_id: r.component_id for r in out} == root


def test_mix_reaches_its_targets(spark):
    docs = table(spark, [prose(i, 50 + i) for i in range(60)], "a").union(table(spark, [prose(i, 20) for i in range(30)], "b")).union(table(spark, ODD[:5], None))
    rows = mixing.taken_words(docs).collect()
    by = {s: [r for r in rows if r.source == s] for s in ("a", "b", None)}
    for some in by.values():
        assert abs(sum(r.taken for r in some) - some[0].target) <= 1
        assert all(r.taken <= 2 * r.size for r in some)
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r.size for r in rows)) <= 2
    words = mixing.mixed_documents(docs.where("source = 'b'")).select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == 900


def test_cut_documents_keep_their_lines(spark):
    texts = [f"  {prose(i, 3)}\n\n{prose(i + 50, 4)}\t{prose(i + 99, 3)} \n" for i in range(40)]
    docs = table(spark, texts).union(table(spark, texts[:1]))  # one document twice
    mixed = [(r.doc_id, r.text) for r in mixing.mixed_documents(docs, weights=[1], share=1.37, block_words=7).collect()]
    cut = [(i, text) for i, text in mixed if text != texts[i]]
    assert len(cut) <= 2 and all(texts[i].startswith(text) for i, text in cut)
    assert len(mixed) > 50 and {i for i, _ in mixed} == set(range(40))


def test_licenses_by_dice(spark):
    texts = ["x\nReleased under the MIT License.\ny", "released UNDER the  mit licence", "Licensed under the Apache License, Version 2.0", prose(9, 50), None, ""]
    found = {(r.doc_id, r.passage): (r.license, round(r.similarity, 3)) for r in license_scan.license_notices(table(spark, texts)).collect()}
    # The first text counts by its second line and, just at the threshold, as a whole.
    assert found == {(0, 1): ("MIT", 1.0), (0, 3): ("MIT", 0.8), (2, 0): ("Apache-2.0", 1.0)}


def test_licenses_inside_longer_passages(spark):
    mit = next(text for name, text in license_scan.TEMPLATES if name == "MIT" and len(text) > 100)
    wrapped = "\n".join(" * " + " ".join(mit.split()[i : i + 9]) for i in range(0, len(mit.split()), 9))
    bsd = " ".join((license_scan.BSD, license_scan.BSD_TERMS, license_scan.BSD_NAMES))
    texts = {
        "Copyright 2024 Jane Doe. Released under the MIT License.": {"MIT"},
        f"{prose(10, 300)} released under the MIT License": {"MIT"},
        f"/*\n * {prose(11, 80)}\n{wrapped}\n * {prose(12, 80)}\n */": {"MIT"},
        f"{prose(13, 60)}. This work is licensed under the GNU General Public License. {prose(14, 60)}": {"GPL-2.0"},
        f"Code: released under the MIT License. {prose(15, 20)}. Texts: licensed under CC BY-SA 4.0.": {"MIT", "CC-BY-SA-4.0"},
        license_scan.BSD: {"BSD"},
        f"{prose(16, 90)} {bsd} {prose(17, 90)}": {"BSD-3-Clause"},
        f"{prose(18, 50)} under the license {prose(19, 50)}": set(),
    }
    rows = license_scan.license_notices(table(spark, list(texts))).collect()
    assert [{r.license for r in rows if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_licenses_of_very_long_passages(spark):
    notice = "Released under the MIT License."
    inside = f"{prose(19, 996)} {notice} {prose(20, 3_000)}. Licensed under CC BY-SA 4.0. {prose(21, 500)}"
    start = time.monotonic()
    rows = license_scan.license_notices(table(spark, [f"{notice} " * 31_250, inside, "under the license " * 50_000])).collect()
    assert {(r.doc_id, r.license, r.similarity) for r in rows} == {(0, "MIT", 1.0), (1, "MIT", 1.0), (1, "CC-BY-SA-4.0", 1.0)}
    assert time.monotonic() - start < 90


# Made-up credentials in assignments of several languages.
ASSIGNED = [
    'DB_PASSWORD: str = "f9Xq27LmZt41"',
    'const apiKey: string = "f9Xq27LmZt41"',
    'const password string = "f9Xq27LmZt41"',
    'auth: Optional[str] = "f9Xq27LmZt41"',
    'password = """f9Xq27LmZt41"""',
    'my_secret = (\n  "f9Xq27LmZt41"\n)',
    'pwd_part = "f9Xq27LmZt41"\npwd = pwd_part + x',
]


@pytest.mark.parametrize("code", ASSIGNED)
def test_typed_and_bracketed_assignments(code):
    found = {code[start:end] for kind, start, end, _ in secret_scan.found_secrets(code) if kind == "literal"}
    assert found == {"f9Xq27LmZt41"}


def test_names_are_no_literals_in_code():
    assert [s[0] for s in secret_scan.found_secrets("password = compute_md5_of_user")] == ["assign"]


def test_base_spans_equal_a_plain_search():
    draw = random.Random(8)
    parts = ["token", "PassWD", "api_key", "apikey", "secret", "=", ":", " ", "  ", '"', "'", "abcdefgh", "Zz9/+_.=-", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef", "\n", "é", "ſecret"]
    rules = {
        "assign": (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(60))
        plain = [(m.start(), order, kind, m.end()) for order, (kind, (rule, group, least)) in enumerate(rules.items()) for m in re.finditer(rule, text) if len(m[group]) >= least]
        found = [(kind, start, end) for kind, start, end, _ in secret_scan.found_secrets(text) if kind != "literal"]
        assert found == [(kind, start, end) for start, _, kind, end in sorted(plain)]


@pytest.mark.parametrize("run", ["a=b&", "ab:", "=a", 'a="', 'a="""', "p_", "\t a"])
def test_secrets_of_a_very_long_text_take_linear_time(run):
    def seconds(n):
        text, start = "token " + run * (n // len(run)), time.process_time()
        secret_scan.found_secrets(text)
        return time.process_time() - start

    assert seconds(400_000) < 10 * seconds(50_000) + 3


@pytest.mark.parametrize("texts", [[], ODD], ids=["empty", "odd"])
def test_every_stage_takes_odd_tables(spark, tmp_path, texts):
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    # Further columns with names that the operators use themselves.
    docs = table(spark, texts).withColumns({name: F.lit(1) for name in ("size", "node", "score", "_id", "_source", "_key", "_size", "key", "lap", "Drops", "group", "row")})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() <= 2 * len(texts) + 1, name
        assert name == corpus_pipeline.STAGES[-1][0] or out.columns == docs.columns
    assert license_scan.license_notices(docs).count() == 0
    assert docs.select(F.size(secret_scan.secrets(F.col("text")))).count() == len(texts)
    assert weighted_minhash.fingerprints(docs, "doc_id", ["text"]).count() == len(texts)
    assert embedding_caps.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
