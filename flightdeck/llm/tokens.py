"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts each word into the pieces with the best total score. To know
how many there are, it is enough to carry the best score and its number of pieces
through the word (Viterbi). An Aho-Corasick automaton finds all vocabulary pieces that
end at each position in one pass.

Ties follow the tokenizer: of equal totals the one whose last piece is longest stays. A
character that no piece covers costs ten more than the worst piece, and counts as its
UTF-8 bytes if the vocabulary has byte pieces, else once per run of such characters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Scores of the pieces, and whether characters outside them fall back to bytes."""

    scores: dict[str, float]
    bytes_for_unknown: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model file, read on the Spark driver.

    A file trained as a unigram model has log probabilities. One trained by merging
    has minus the rank of each merge instead; Zipf's law turns these into log
    probabilities, up to a constant.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if min(scores.values()) < -1000:
        scores = {piece: -math.log(2 - score) for piece, score in scores.items()}
    return Vocabulary(scores, any(model.is_byte(i) for i in ids))


class Counter:
    """Counts the pieces of texts; words seen lately are remembered."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 1 << 18):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.by_bytes = vocabulary.bytes_for_unknown
        self.unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.of_word = lru_cache(maxsize=remembered)(self._of_word)

    def _of_word(self, word: str) -> int:
        """Carry the best score and its piece count to each position; matches come by their end, longest first."""
        steps = self.automaton.iter(word) if len(self.automaton) else ()
        if not self.single.issuperset(word):
            alone = [(i, (1, None)) for i, char in enumerate(word) if char not in self.single]
            steps = sorted([*steps, *alone], key=lambda step: step[0])
        scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        after_unknown = set()
        for last, (length, score) in steps:
            before, end = last + 1 - length, last + 1
            total = scores[before] + (self.unknown if score is None else score)
            if total > scores[end]:
                scores[end] = total
                if score is not None:
                    counts[end] = counts[before] + 1
                else:
                    size = len(word[last].encode("utf-8", "surrogatepass")) if self.by_bytes else before not in after_unknown
                    counts[end] = counts[before] + size
                    after_unknown.add(end)
        return counts[-1]

    def of_text(self, text: str) -> int:
        """Words start at each space, which belongs to them; the first gets one if it has none."""
        words = text.replace(MARK, " ").split(" ")
        if len(words) > 1 and not words[0]:
            del words[0]
        return sum(map(self.of_word, [MARK + word for word in words])) if text else 0


def count_tokens(vocabulary: Vocabulary, text: str | Column) -> Column:
    """Number of tokens of each whole text; 0 for a null or empty one."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(vocabulary)
        for texts in batches:
            yield texts.map(lambda t: counter.of_text(t) if t else 0).astype("int64")

    return counted(text)
