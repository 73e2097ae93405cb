"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives, all texts of the corpus the unlabelled sample.  A linear
model over measures of the text's form minimises the non-negative unbiased risk with squared
loss, for which the means and second moments of both sets are enough: one pass over the whole
corpus, whatever its size, gives the exact risk of any model.  The share of good texts in the
corpus (the class prior) is estimated from how often scores as high as the best ones occur in
either set, and decides with the scores of both sets how likely a text is good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.layout import saved

MEASURES = 14
# Linear scores are counted between -SPAN and SPAN, in so many bins for each unit.
SPAN, BINS = 3.0, 200
CENTRES = (np.arange(round(2 * SPAN * BINS) + 1) + 0.5) / BINS - SPAN
# Words among which repeats count, as longer texts repeat more words anyway.
STRETCH = 1_000


def variety(words: list[str]) -> float:
    """Mean share of different words over all stretches of STRETCH words.  The last one ends
    with the text and may overlap the one before, so all are equally long."""
    starts = [*range(0, len(words) - STRETCH, STRETCH), max(0, len(words) - STRETCH)]
    return sum(len(set(words[i : i + STRETCH])) for i in starts) / len(starts) / min(len(words), STRETCH)


def measures(text: str | None) -> list[float]:
    """What the form of a text says about its quality, each between 0 and 1.

    Shares of characters and words, so that the length of a text hardly matters; a null or
    empty text has zeros throughout except for the constant.
    """
    words = (text or "").split()
    if not words:
        return [1.0] + [0.0] * (MEASURES - 1)
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(KINDS[raw], minlength=6) / len(raw)
    n = len(words)
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    shouted = sum(map(str.isupper, words)) / n
    bare = sum(not w[0].isalnum() for w in words) / n
    marked = sum(not w[-1].isalnum() for w in words) / n
    length = sum(map(len, words)) / n
    few = math.sqrt(variety(words))
    return [1.0, *(min(1.0, 4 * float(k)) for k in kinds[1:]), repeats, shouted, bare, marked, min(1.0, length / 16), few, min(1.0, 8 * float(kinds[3])), 1 / (1 + n)]


def _kinds() -> np.ndarray:
    """Kind of each byte: 0 small letters and bytes of non-ASCII characters, 1 capitals,
    2 digits, 3 signs that are rare in prose, 4 punctuation, 5 white space."""
    kinds = np.zeros(256, np.int64)
    for kind, signs in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#$%&*+/<=>@[\\]^_`{|}~", "!\"'(),-.:;?", "\t\n\v\f\r "), 1):
        kinds[[ord(c) for c in signs]] = kind
    return kinds


KINDS = _kinds()


def text_measures(text: Column) -> Column:
    """Column form of :func:`measures`."""

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return run(text)


def moments(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows and mean outer product of their measures (column ``x``)."""

    def run(frames):
        total = np.zeros((MEASURES, MEASURES))
        for frame in frames:
            x = np.array(frame["x"].tolist(), dtype=float).reshape(-1, MEASURES)
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    total = np.zeros((MEASURES, MEASURES))
    for i, j, v in rows.select("x").mapInPandas(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        total[i, j] = v
    n = round(total[0, 0])  # the first measure is 1
    return n, total / max(n, 1)


def fitted(positive: np.ndarray, unlabelled: np.ndarray, prior: float, ridge: float = 1e-4) -> np.ndarray:
    """Weights of the linear model g that minimise the non-negative unbiased risk
    prior * P[loss(g, 1)] + max(0, U[loss(g, -1)] - prior * P[loss(g, -1)])
    with loss(g, y) = (1 - y g)^2 / 4, from the moments of positives (P) and unlabelled (U).
    """
    one = np.zeros(MEASURES)
    one[0] = 1.0

    def loss(m, w, y):
        return (m[0, 0] - 2 * y * w @ m[0] + w @ m @ w) / 4

    def slope(m, w, y):
        return (m @ w - y * m[0]) / 2

    # Minimum of the unbiased risk; where its second part is negative there, descend on.
    w = np.linalg.solve(unlabelled + ridge * np.eye(MEASURES), 2 * prior * positive[0] - unlabelled[0])
    step = 1 / (np.linalg.eigvalsh(unlabelled)[-1] + np.linalg.eigvalsh(positive)[-1])
    best, least = w, math.inf
    for _ in range(2000):
        rest = loss(unlabelled, w, -1) - prior * loss(positive, w, -1)
        risk = prior * loss(positive, w, 1) + max(0.0, rest) + ridge * w @ w / 4
        if risk < least:
            best, least = w, risk
        change = prior * slope(positive, w, 1) + ridge * w / 2
        if rest > 0:
            change = change + slope(unlabelled, w, -1) - prior * slope(positive, w, -1)
        w = w - step * change
    return best


@dataclass(frozen=True)
class QualityModel:
    """Weights of the measures, the estimated class prior, and the logistic curve that turns
    the linear score into a probability."""

    weights: tuple[float, ...]
    prior: float
    scale: float
    shift: float

    def linear(self, x: Column) -> Column:
        return linear(x, self.weights)

    def score(self, x: Column) -> Column:
        """Probability, 0 to 1, that the text with these measures is good."""
        return 1 / (1 + F.exp(-(self.linear(x) * self.scale + self.shift)))


def linear(x: Column, weights) -> Column:
    return sum((F.get(x, F.lit(i)) * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, x) of every document, computed once."""
    return saved(docs.select("doc_id", text_measures(F.col("text")).alias("x")), "measures")


def score_shares(rows: DataFrame, weights) -> np.ndarray:
    """Shares of the rows whose linear score lies in each of the bins between -SPAN and SPAN."""
    place = F.floor(F.greatest(F.lit(-SPAN), F.least(F.lit(SPAN), linear(F.col("x"), weights))) * BINS).cast("int")
    counts = np.zeros(len(CENTRES))
    for at, n in rows.groupBy(place.alias("at")).count().collect():
        counts[at + round(SPAN * BINS)] = n
    return counts / max(1, counts.sum())


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.1) -> float:
    """Estimated share of positives among the unlabelled, from the :func:`score_shares` of both.

    Above any score, the unlabelled hold at least the prior times the positives' share, and
    nearly that where hardly any negatives score so high.  So the estimate is the lowest
    ratio over all scores that at least ``least`` of the positives exceed.
    """
    above = np.stack([positive, unlabelled])[:, ::-1].cumsum(axis=1)
    enough = above[0] >= least
    return float(min(0.99, (above[1][enough] / above[0][enough]).min()))


def train(texts: DataFrame, labels: DataFrame, prior: float | None = None) -> QualityModel:
    """Fit a model to ``texts`` (doc_id, x; see :func:`measured`) and ``labels`` (doc_id,
    quality), where quality 1 marks trusted good texts.

    All texts count as unlabelled and all trusted ones as positives; other labels and nulls
    are ignored.  ``prior`` is the share of good texts, estimated where it is not given.
    Without positives every text scores 0.5.
    """
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    positive = saved(texts.join(trusted, "doc_id", "left_semi").select("x"), "trusted")
    n, p = moments(positive)
    if not n:
        return QualityModel((0.0,) * MEASURES, 0.5, 0.0, 0.0)
    _, u = moments(texts)
    if prior is None:
        first = fitted(p, u, 0.5)
        prior = class_prior(score_shares(positive, first), score_shares(texts, first))
    weights = fitted(p, u, prior)
    scale, shift = probability_curve(score_shares(positive, weights), score_shares(texts, weights), prior)
    return QualityModel(tuple(map(float, weights)), prior, scale, shift)


def probability_curve(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float]:
    """Scale and shift of the logistic curve that turns linear scores into probabilities.

    It minimises the unbiased risk with logistic loss, prior * P[-z] + U[log(1 + exp(z))] for
    z = scale * g + shift, over the :func:`score_shares` of positives (P) and unlabelled (U).
    At the minimum the mean probability of all texts is the prior.
    """
    x = np.stack([CENTRES, np.ones_like(CENTRES)], axis=1)
    ridge = np.diag([1e-5, 1e-9])
    risk = lambda w: unlabelled @ np.logaddexp(0, x @ w) - prior * positive @ (x @ w) + w @ ridge @ w / 2
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (unlabelled * p - prior * positive) + ridge @ w
        step = np.linalg.solve((x * (unlabelled * p * (1 - p))[:, None]).T @ x + ridge, slope)
        while risk(w - step) > risk(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def scored(texts: DataFrame, model: QualityModel, accept: float = 0.3) -> DataFrame:
    """doc_id, score and predicted (1 from ``accept`` on) of texts with measures."""
    return texts.select("doc_id", model.score(F.col("x")).alias("score")).withColumn("predicted", (F.col("score") >= accept).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """``docs`` without the documents whose text scores under ``accept``; null and empty texts
    are scored like any other."""
    model = train(measured(docs), labels)
    return docs.where(model.score(text_measures(F.col("text"))) >= accept)
