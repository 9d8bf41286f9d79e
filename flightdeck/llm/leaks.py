"""Benchmark items that training texts give away.

All items go into an inverted index with BM25 weights. Every passage of every text is
then a query: block-max WAND retrieves each item of which the passage holds a large
enough share of the weight, skipping postings whose block maxima cannot reach it. An item
counts as leaked if its question and its answer, word runs compared in order, both stand
around the passage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import shingles, word_hashes

LEAK = "item_id: long, score: double, question_overlap: double, answer_overlap: double"

K1, B = 1.2, 0.75
#: Words per indexed part of an item, the last of which ends where the item ends. A passage has twice as many and starts at every multiple of it.
PART = 64
#: Item parts per block of the index.
BLOCK = 4
#: Bounds of passage and block that are added up at once.
BOUNDS = 4_000_000
#: Words per run when question and answer are compared.
RUN = 3
#: Characters of items in one index, which bounds what the driver collects and broadcasts.
CHARS_PER_INDEX = 20_000_000

#: ASCII characters other than letters and digits separate words.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, regardless of capitals and ASCII punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN))


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item that comes as one text: its last sentence is the answer.

    If that has fewer than three words, or is all there is, the last quarter of the
    words (three at least) is.
    """
    words = text.split()
    last = len(re.split(r"(?<=[.?!])\s+", text.strip())[-1].split())
    if last < RUN or last == len(words):
        last = max(RUN, len(words) // 4)
    return " ".join(words[:-last]), " ".join(words[-last:])


class Index:
    """Postings of item parts; weights are shares of what a part scores against itself."""

    def __init__(self, items: list[tuple[int, str, str]]):
        self.items = [(key, plain_words(question), plain_words(answer)) for key, question, answer in items]
        parts = []
        for number, (_, question, answer) in enumerate(self.items):
            words = np.concatenate([question, answer])
            starts = [*range(0, len(words) - PART, PART), max(0, len(words) - PART)] if len(words) else []
            parts += [(number, words[at : at + PART]) for at in starts]
        self.item_of = [number for number, _ in parts]
        counted = [np.unique(words, return_counts=True) for _, words in parts]
        terms = np.concatenate([t for t, _ in counted] or [np.zeros(0, np.uint64)])
        part = np.repeat(np.arange(len(parts)), [len(t) for t, _ in counted])
        times = np.concatenate([n for _, n in counted] or [np.zeros(0)])
        self.vocabulary, term = np.unique(terms, return_inverse=True)

        frequency = np.bincount(term, minlength=len(self.vocabulary))
        length = np.bincount(part, times, len(parts))
        rarity = np.log(1 + (len(parts) - frequency + 0.5) / (frequency + 0.5))
        norm = K1 * (1 - B + B * length / max(1.0, length.mean() if len(length) else 1.0))
        weight = rarity[term] * times * (K1 + 1) / (times + norm[part])
        weight /= np.bincount(part, weight, len(parts))[part]

        order = np.lexsort([part, term])
        ends = np.cumsum(frequency)
        self.postings = [(part[order[a:b]].tolist(), weight[order[a:b]].tolist()) for a, b in zip(ends - frequency, ends)]
        self.most = [max(weights) for _, weights in self.postings]

        self.block_count = 1 + len(parts) // BLOCK
        keys, cell = np.unique(term * self.block_count + part // BLOCK, return_inverse=True)
        self.block_most = np.zeros(len(keys))
        np.maximum.at(self.block_most, cell, weight)
        block_term, self.block = np.divmod(keys, self.block_count)
        self.blocks_of = np.bincount(block_term, minlength=len(self.vocabulary))
        self.first_block = np.cumsum(self.blocks_of) - self.blocks_of

    def search(self, terms: list[int], blocks: list[int], least: float) -> list[tuple[int, float]]:
        """Parts whose share of weight in ``terms`` is ``least`` or more, by block-max WAND.

        Only ``blocks``, in order, can hold such parts. The cursors' next parts are sorted
        until the terms' maxima add up to ``least``: no part before that pivot can qualify.
        """
        cursors = [(self.postings[term][0][0], 0, term) for term in terms]
        found = []
        while cursors:
            cursors.sort()
            reach = list(accumulate(self.most[term] for _, _, term in cursors))
            pivot = bisect_left(reach, least)
            if pivot == len(cursors):
                break
            target = cursors[pivot][0]
            block = bisect_left(blocks, target // BLOCK)
            if block == len(blocks):
                break
            if blocks[block] > target // BLOCK:
                target = blocks[block] * BLOCK
            elif cursors[0][0] == target:
                score = sum(self.postings[term][1][at] for part, at, term in cursors if part == target)
                if score >= least:
                    found.append((target, min(score, 1.0)))
                target += 1
            moved = []
            for part, at, term in cursors:
                parts = self.postings[term][0]
                at = bisect_left(parts, target, at) if part < target else at
                if at < len(parts):
                    moved.append((parts[at], at, term))
            cursors = moved
        return found

    def passages(self, words: np.ndarray, least: float) -> Iterator[tuple[int, list[int], list[int]]]:
        """Start, known terms and blocks of each passage for which the maxima of some blocks add up to ``least``."""
        size = len(self.vocabulary)
        term = np.minimum(np.searchsorted(self.vocabulary, words), size - 1)
        place = np.flatnonzero(self.vocabulary[term] == words)
        half, term = np.divmod(np.unique(place // PART * size + term[place]), size)
        halves = 1 + len(words) // PART
        step = max(1, BOUNDS // self.block_count)
        for first in range(0, halves, step):
            a, b = np.searchsorted(half, [first, first + step + 1])
            counts = self.blocks_of[term[a:b]]
            cells = np.arange(counts.sum()) + np.repeat(self.first_block[term[a:b]] - np.cumsum(counts) + counts, counts)
            rows = np.repeat((half[a:b] - first) * self.block_count, counts)
            shape = min(step, halves - first) + 1, self.block_count
            bounds = np.bincount(rows + self.block[cells], self.block_most[cells], shape[0] * shape[1]).reshape(shape)
            passage, block = np.divmod(np.flatnonzero(bounds[:-1] + bounds[1:] >= least), self.block_count)
            for number in np.unique(passage):
                a, b = np.searchsorted(half, [first + number, first + number + 2])
                yield int(first + number) * PART, np.unique(term[a:b]).tolist(), block[passage == number].tolist()

    def leaks(self, text: str | None, least: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """``(item_id, score, question_overlap, answer_overlap)`` of each leaked item, with its best score."""
        words = plain_words(text)
        best: dict[int, tuple] = {}
        for start, terms, blocks in self.passages(words, least) if len(words) and len(self.vocabulary) else ():
            for part, score in self.search(terms, blocks, least):
                key, question, answer = self.items[self.item_of[part]]
                margin = len(question) + len(answer)
                around = words[max(0, start - margin) : start + 2 * PART + margin]
                shares = [share_of_runs(side, around) for side in (question, answer)]
                if min(shares) >= overlap:
                    best[key] = max(best.get(key, (0.0,)), (score, *shares))
        return [(key, *values) for key, values in best.items()]


def share_of_runs(side: np.ndarray, around: np.ndarray) -> float:
    """Share of the word runs of a question or answer that also stand in ``around``; 1 for an empty side."""
    size = min(RUN, len(side))
    return float(np.isin(shingles(side, size), shingles(around, size)).mean()) if size else 1.0


def leaks_in(text: str | Column, items: DataFrame, least: float = 0.6, overlap: float = 0.6) -> Column:
    """Benchmark items that each whole text gives away, as an array of structs ``LEAK``.

    ``items`` has ``item_id``, ``question`` and ``answer``. ``least`` is the share of an
    item's BM25 weight that a passage must hold, ``overlap`` the share of word runs of both
    question and answer found around it. Null texts, and items without an id or a word,
    match nothing. Items beyond the size of one index go to further ones, each searched
    with all texts.
    """
    items = items.where("item_id is not null").select("item_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")))
    chars = items.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    indexes = 1 + chars // CHARS_PER_INDEX

    def search(number: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(indexes)) == number).orderBy("item_id").collect()
        shared = items.sparkSession.sparkContext.broadcast(Index([tuple(row) for row in rows]))
        names = [field.split(":")[0].strip() for field in LEAK.split(", ")]

        @F.pandas_udf(f"array<struct<{LEAK}>>")
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                leaks = (shared.value.leaks(t, least, overlap) for t in texts)
                yield pd.Series([[dict(zip(names, leak)) for leak in of_text] for of_text in leaks], dtype=object)

        return found(text)

    return F.concat(*[search(number) for number in range(indexes)])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per text of ``docs (doc_id, text)`` and item it gives away: ``doc_id`` and the fields of ``LEAK``.

    A repeated row gives its pairs again, and a text without leaks gives no row.
    """
    return docs.select("doc_id", F.explode(leaks_in("text", items)).alias("leak")).select("doc_id", "leak.*")


def as_questions(benchmark: DataFrame) -> DataFrame:
    """``(item_id, question, answer)`` of a table of items ``(item_id, text)``."""

    @F.pandas_udf("question string, answer string")
    def split(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([question_and_answer(t or "") for t in texts], columns=["question", "answer"])

    return benchmark.select("item_id", split("text").alias("s")).select("item_id", "s.*")
