"""Text quality without hand-made labels.

Several rough labellers look at a text, each at one symptom of junk (symbols,
shouting, repeats, ...), and call it good, bad or stay silent. How far each can be
trusted is unknown, so expectation-maximisation estimates it from how often they
agree over the whole table. The resulting probabilities of being good then serve as
labels for a linear scorer over hashed word shapes, which also judges texts on which
the labellers are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import in_repeated_runs, mix, word_hashes

SCHEMA = "score double, kept boolean"
BUCKETS = 2048

#: Per labeller: the measure it looks at, good up to, bad from, and the fewest words it judges.
LABELLERS = {
    "symbols": (0.01, 0.04, 5),
    "shouting": (0.15, 0.35, 5),
    "exclaims": (0.03, 0.15, 5),
    "stutter": (0.02, 0.08, 20),
    "repeats": (0.10, 0.30, 30),
    "few_letters": (0.08, 0.14, 5),
    "odd_words": (0.08, 0.25, 5),
}

#: What is assumed of a labeller before it is observed: how often it objects to good and to bad
#: texts, and the share of all its votes that this assumption weighs as much as.
OBJECTS_TO_GOOD, OBJECTS_TO_BAD, ASSUMED = 0.01, 0.5, 0.01

#: Capitals, small letters (all bytes beyond ASCII too) and digits become ``A``, ``a`` and ``0``.
_SHAPES = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)
)
#: Shapes of ordinary words: letters, then at most one common punctuation mark.
_PLAIN = word_hashes(" ".join(w + end for w in ("a", "A", "Aa") for end in ("", *".,;:?!")).encode())
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~=_@"))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Reading:
    """The words of one text: their shapes and which of them repeat.

    A shape is a hash of a word's pattern of capitals, small letters, digits and signs.
    """

    def __init__(self, text: str):
        self.data = text.encode("utf-8", "surrogatepass")
        self.codes = np.frombuffer(self.data.translate(_SHAPES), np.uint8)
        words = word_hashes(self.data)
        starts = np.append(True, self.codes[1:] != self.codes[:-1])
        self.shapes = word_hashes(self.codes[starts].tobytes()) if len(words) else words
        self.stutter = np.append(False, words[1:] == words[:-1])[: len(words)]
        self.repeated = in_repeated_runs(words)

    def votes(self) -> str:
        """One vote per labeller: ``+`` good, ``-`` bad, ``.`` silent."""
        n = len(self.shapes)
        if not n:
            return "." * len(LABELLERS)
        counts = np.bincount(self.codes, minlength=256)
        visible = counts[~_SPACES].sum()
        letters = counts[65] + counts[97]
        measures = {
            "symbols": counts[_SYMBOLS].sum() / visible,
            "shouting": counts[65] / max(1, letters),
            "exclaims": counts[33] / n,
            "stutter": self.stutter.mean(),
            "repeats": self.repeated.mean(),
            "few_letters": 1 - letters / visible,
            "odd_words": 1 - np.isin(self.shapes, _PLAIN).mean(),
        }
        return "".join(
            "." if n < least else "+" if measures[name] <= good else "-" if measures[name] >= bad else "."
            for name, (good, bad, least) in LABELLERS.items()
        )

    def vector(self) -> np.ndarray:
        """Square roots of the shares of hashed shapes and shape pairs; short texts have small ones."""
        marked = self.shapes + self.stutter.astype(np.uint64) + np.uint64(2) * self.repeated.astype(np.uint64)
        features = np.concatenate([mix(marked), mix(marked[1:] * np.uint64(3) + marked[:-1])])
        buckets = (features % np.uint64(BUCKETS)).astype(np.intp)
        return np.sqrt(np.bincount(buckets, minlength=BUCKETS) / (len(buckets) + 10))


def label_model(votes: list[str], counts: list[int], rounds: int = 100) -> dict[str, float]:
    """Probability of being good for each pattern of votes, by expectation-maximisation.

    Where a labeller votes, it has its own accuracy on good and on bad texts, and votes
    independently of the others; silence says nothing. Since each knows one symptom
    only, the first guess is that one objection makes a text bad. A prior speaks for
    labellers that object too rarely to be judged by what was observed.
    """
    cast = np.array([["+-.".index(v) for v in pattern] for pattern in votes])
    weight = np.array(counts, float)
    good = np.where((cast == 1).any(1), 0.1, 0.9)
    assumed = ASSUMED * weight.sum() * np.array([[1 - p, p] for p in (OBJECTS_TO_GOOD, OBJECTS_TO_BAD)])
    for _ in range(rounds):
        odds = np.log((good @ weight + 1) / ((1 - good) @ weight + 1)) * np.ones(len(votes))
        for j in range(cast.shape[1]):
            is_vote = cast[:, j, None] == np.arange(2)
            on_good = (good * weight) @ is_vote + assumed[0]
            on_bad = ((1 - good) * weight) @ is_vote + assumed[1]
            evidence = np.log(on_good / on_good.sum() / (on_bad / on_bad.sum()))
            odds += np.append(evidence, 0)[cast[:, j]]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(votes, good))


@dataclass
class QualityModel:
    """A linear scorer over hashed word shapes."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        reading = Reading(text)
        if not len(reading.shapes):
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(reading.vector() @ self.weights + self.bias, -30, 30))))


def train(vectors: np.ndarray, good: np.ndarray, steps: int = 400, decay: float = 1e-4) -> QualityModel:
    """Logistic regression on probabilities as labels, both classes weighing the same.

    The bias is no free parameter: without evidence a text scores the share of good ones.
    """
    share = np.clip(good.mean(), 0.01, 0.99) if len(good) else 0.5
    weights, bias = np.zeros(vectors.shape[1], np.float32), np.float32(np.log(share / (1 - share)))
    good = good.astype(np.float32)
    pull = np.where(good > 0.5, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / max(1, len(good))
    speed = np.zeros_like(weights)
    for _ in range(steps):
        error = pull * (1 / (1 + np.exp(-np.clip(vectors @ weights + bias, -30, 30))) - good)
        speed = 0.9 * speed - 2.0 * (error @ vectors + decay * weights)
        weights = weights + speed
    return QualityModel(weights, float(bias))


def fit_on(docs: DataFrame, text: str = "text", sample: int = 4000, longest: int = 50_000) -> QualityModel:
    """Fit on a table of texts; needs no labels.

    The labellers vote on every text and the label model sees the counts of all vote
    patterns. The linear scorer trains on about ``sample`` texts of at most ``longest``
    characters, which bounds what reaches the Spark driver. An empty table gives a
    model that scores 0.5.
    """

    @F.pandas_udf("string")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: Reading(t).votes())

    texts = docs.select(F.col(text).alias("text")).where(F.length("text") > 0)
    patterns = texts.select(votes("text").alias("votes")).groupBy("votes").count().toPandas()
    if patterns.empty:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    good = label_model(patterns["votes"].tolist(), patterns["count"].tolist())
    share = min(1.0, sample / patterns["count"].sum())
    rows = texts.where(F.length("text") <= longest).sample(share, seed=11).toPandas()["text"]
    vectors, labels = np.zeros((len(rows), BUCKETS), np.float32), np.zeros(len(rows))
    for row, reading in enumerate(map(Reading, rows)):
        vectors[row] = reading.vector()
        labels[row] = good.get(reading.votes(), 0.5)
    return train(vectors, labels)


def judge(model: QualityModel, text: str | Column, least: float = 0.4) -> Column:
    """Score (0 to 1) of each whole text and whether it reaches ``least``, as ``(score, kept)``.

    A null text and a text without words score 0 and are not kept.
    """

    @F.pandas_udf(SCHEMA)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores = np.array([model.score(t) if t else 0.0 for t in texts], float)
            yield pd.DataFrame({"score": scores, "kept": scores >= least})

    return scored(text)
