"""Spelling variants against comparing all pairs of words, over texts made up here."""

import random
import re
from collections import Counter

from shelfline.llm import spelling

DOCS = "doc_id long, text string, word string, n long, form string"


def plain_edit(a, b):
    """One inserted, deleted or replaced letter, by trying all of them."""
    if abs(len(a) - len(b)) > 1:
        return False
    shorter = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return replaced or a in shorter(b) or b in shorter(a)


def plain_variants(texts, letters=5, least=3):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if plain_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (n, len(near), form if form and counts[form] >= 2 * n else None)
    for word in out:
        root = word
        while out[root][2]:
            root = out[root][2]
        out[word] += (root,)
    return out


def test_variants_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choice("abnoeé") for _ in range(draw.randint(4, 8))) for _ in range(300)]
    texts = [" ".join(draw.choice(words[: draw.choice((20, 100, 300))]) for _ in range(900)) for _ in range(8)]
    texts += [None, "", "Éabon ÉABON Éabon; ÷×", *["z" * 900] * 3, *["z" * 901] * 6, "1,2"]
    texts += ["chaino " * 3, "chainob " * 7, "chainoba " * 20]
    rows = [(i, t, "w", 1, None) for i, t in enumerate(texts)]
    wanted = plain_variants(texts)
    assert any(v[3] not in (w, v[2]) for w, v in wanted.items())  # a chain of forms
    # Whole, in branches, and in pieces of branches.
    for size in (spelling.BRANCH, 50, 1):
        monkeypatch.setattr(spelling, "BRANCH", size)
        found = spelling.variants(spark.createDataFrame(rows, DOCS)).collect()
        assert len(found) == len(wanted)
        assert {r.word: (r.n, r.n_near, r.form, r.root) for r in found} == wanted


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], DOCS)).collect() == []
    assert spelling.variants(spark.createDataFrame([(1, None, "", 0, ""), (2, "ab ab ab", "", 0, "")], DOCS)).collect() == []
