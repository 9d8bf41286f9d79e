"""Language of a text by a string kernel.

Two texts are alike if they hold the same character n-grams: the kernel counts
the n-grams of one to four characters present in both, divided by the geometric
mean of how many each has. A few labelled texts serve as landmarks (Nyström), and
one ridge regression per language on the landmark kernels tells it from the rest.

Only fitting sees labels, on a bounded sample. Since the regressions are linear in
the kernel, and the kernel in the n-grams present, the fitted model is one weight
per n-gram and language; a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SCHEMA = "lang_pred string, score double"

_LETTER = re.compile(r"[^\W\d_]")
_IS_LETTER = np.array([chr(code).isalpha() for code in range(0x110000)])
_BITS = 18
_ROWS = 64


def gram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the n-grams of one to four characters of the text, repeats included.

    Letters are lower-cased; whatever lies between words counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _IS_LETTER[codes]
    codes = np.where(letter, codes, np.uint32(32))[np.append(letter[1:] | letter[:-1], True)]
    found = []
    grams = np.zeros(len(codes), np.uint32)
    for n in range(1, min(4, len(codes)) + 1):
        grams = grams[: len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1 :] + np.uint32(n)
        found.append((grams * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _BITS))
    return np.concatenate(found).astype(np.intp)


@dataclass
class LanguageModel:
    """``weights[column[bucket]]`` holds one weight per language; column 0 is for unseen n-grams."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Regression value of every text (row) and language (column)."""
        present = np.zeros((len(texts), len(self.weights)), np.float32)
        sizes = np.ones(len(texts), np.float32)
        for row, text in enumerate(texts):
            buckets = gram_buckets(text)
            seen = np.zeros(1 << _BITS, bool)
            seen[buckets] = True
            sizes[row] = np.count_nonzero(seen)
            present[row][self.column[buckets]] = 1
        present[:, 0] = 0
        return (present @ self.weights) / np.sqrt(sizes)[:, None]


def fit(texts: list[str], langs: list[str], landmarks: int = 160, ridge: float = 0.01) -> LanguageModel:
    """Fit on labelled texts; ``landmarks`` of them, spread over the languages and at least one of each, span the kernel."""
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros(1 << _BITS, np.int32), np.zeros((1, 0), np.float32))
    turn = pd.Series(langs).groupby(langs).cumcount().to_numpy()
    marks = np.argsort(turn, kind="stable")[: max(landmarks, len(languages))]
    grams = [np.unique(gram_buckets(text)) for text in texts]

    known = np.unique(np.concatenate([grams[i] for i in marks]))
    column = np.zeros(1 << _BITS, np.int32)
    column[known] = np.arange(1, len(known) + 1)

    def present(rows: list[int] | np.ndarray) -> np.ndarray:
        """The known n-grams of some texts, each text as a vector of length 1 at most."""
        table = np.zeros((len(rows), len(known) + 1), np.float32)
        for row, number in enumerate(rows):
            table[row, column[grams[number]]] = 1 / np.sqrt(len(grams[number]))
        table[:, 0] = 0
        return table

    at_marks = present(marks)
    slices = (range(at, min(at + _ROWS, len(texts))) for at in range(0, len(texts), _ROWS))
    kernel = np.concatenate([present(rows) @ at_marks.T for rows in slices]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[marks])
    keep = values > 1e-6 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ whiten
    targets = (np.array(langs)[:, None] == np.array(languages)).astype(float)
    gram = features.T @ features + ridge * len(texts) / len(marks) * np.eye(features.shape[1])
    by_landmark = whiten @ np.linalg.solve(gram, features.T @ targets)
    return LanguageModel(languages, column, at_marks.T @ by_landmark.astype(np.float32))


def fit_on(
    rows: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 150, longest: int = 50_000,
    most_languages: int = 200, most_texts: int = 3_000,
) -> LanguageModel:
    """Fit on a sample of a table of labelled texts.

    The sample has about ``per_language`` texts of each of the ``most_languages`` most
    frequent languages, fewer if that were over ``most_texts`` together, and none with more
    than ``longest`` characters, so it fits the Spark driver whatever the table's size. Each text also trains as one short passage.
    Rows with a null text or label are ignored; without any labelled row the model
    knows no language.
    """
    rows = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.length("text").between(1, longest)
    )
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    per_language = min(per_language, max(1, most_texts // max(1, len(counts))))
    shares = {r["lang"]: min(1.0, 1.2 * per_language / r["count"]) for r in counts}
    sample = rows.sampleBy("lang", shares, seed=7).toPandas() if shares else pd.DataFrame({"text": [], "lang": []})
    sample = sample[sample["text"].map(lambda t: bool(_LETTER.search(t))).astype(bool)].sort_values(["lang", "text"])
    sample = sample.groupby("lang").head(per_language)
    texts, langs = sample["text"].tolist(), sample["lang"].tolist()
    passages = [t[len(t) // 2 :][:80] for t in texts]
    short = [(p, lang) for p, lang in zip(passages, langs) if _LETTER.search(p)]
    return fit(texts + [p for p, _ in short], langs + [lang for _, lang in short])


def detect(model: LanguageModel, text: str | Column) -> Column:
    """Predicted language and score of each whole text, as a struct ``(lang_pred, score)``.

    ``lang_pred`` is one of the fitted languages, or ``und`` for a null text, a text
    without a letter, and a model that knows no language. ``score`` is the winner's
    share of the positive regression values, 0 for ``und``. Ties go to the language
    that sorts first.
    """

    def one_batch(texts: pd.Series) -> pd.DataFrame:
        langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if t and model.languages and _LETTER.search(t)]
        for at in range(0, len(rows), _ROWS):
            part = rows[at : at + _ROWS]
            values = model.scores([texts.iloc[i] for i in part])
            best = values.argmax(1)
            positive = np.maximum(values, 0)
            langs[part] = np.array(model.languages, object)[best]
            scores[part] = positive.max(1) / np.maximum(positive.sum(1), 1e-9)
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    @F.pandas_udf(SCHEMA)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return map(one_batch, batches)

    return predict(text)
