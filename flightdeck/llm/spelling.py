"""Spelling variants: words that differ by one letter, grouped under the usual spelling.

Of two words that differ by one inserted, deleted or replaced letter, each has letter
pairs that the other has too. Rare pairs tell most. So each word gets two pivots: pairs that
do not overlap, chosen by dynamic programming as the rarest such two among its rarest
pairs, its prefix. One difference spoils at most one of them. The other stands in the prefix
of the other word or, if that word's prefix ends earlier in the order of rarity, a pivot
of the other word stands in this one's. All letters on one side of that pair agree as well,
which limits where it can stand, and leaves few words to compare.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.staging import staged

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: How often the usual spelling must occur for each time that a variant does.
TIMES = 5
#: Distinct words counted in a task before they are passed on.
COUNTED = 500_000


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each word occurs in whole texts, with A-Z as a-z."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def table() -> pd.DataFrame:
            return pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

        for batch in batches:
            for value in batch.iloc[:, 0]:
                counts.update(WORD.findall(lower(value or "")))
                if len(counts) >= COUNTED:
                    yield table()
                    counts.clear()
        if counts:
            yield table()

    parts = docs.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def lower(text: str) -> str:
    """The text with A-Z as a-z and every other letter as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def pivots(word: str, cost: dict[int, int]) -> tuple[int, ...]:
    """Where the cheapest two letter pairs that do not overlap start; ``cost`` has those to choose from.

    ``cheapest[end]`` is the best choice within the first ``end`` letters.
    """
    cheapest: list = [(0, ())] * (len(word) + 1)
    for _ in range(2):
        before, cheapest = cheapest, [(math.inf, ())] * 2
        for at in range(len(word) - 1):
            total, starts = before[at]
            cheapest.append(min(cheapest[-1], (total + cost.get(at, math.inf), (*starts, at))))
    return cheapest[-1][1]


def signature(word: str, frequency: dict[str, int]) -> tuple[list[str], list[str]]:
    """Keys of the word's pivots and of all pairs of its prefix.

    The prefix is the three rarest pairs, one more than one difference can spoil, with any
    others of the same letters. A pair's keys are the word up to its end and from its start.
    """
    pairs = {at: (frequency[word[at : at + 2]], word[at : at + 2]) for at in range(len(word) - 1)}
    last = sorted(pairs.values())[2]
    prefix = {at: often for at, (often, pair) in pairs.items() if (often, pair) <= last}

    def keys(starts: tuple[int, ...]) -> list[str]:
        return [key for at in starts for key in (f"{word[: at + 2]}-", f"-{word[at:]}")]

    return keys(pivots(word, prefix)), keys(tuple(prefix))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, each a struct ``(word, n)``, of the distinct ``words (word, n)`` one difference apart; each once."""
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = words.select(F.explode(F.transform(starts, lambda at: F.substring("word", at, 2))).alias("pair"))
    # Pairs of the letters in WORD: 13,225 at most.
    frequency = dict(map(tuple, pairs.groupBy("pair").count().collect()))

    @F.pandas_udf("pivots array<string>, prefix array<string>")
    def signed(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([signature(word, frequency) for word in batch], columns=["pivots", "prefix"])

    keyed = staged(words.select(F.struct("word", "n").alias("w"), signed("word").alias("s")), "spelling")
    pivot = keyed.select(F.col("w").alias("a"), F.explode("s.pivots").alias("key")).withColumn("key", F.xxhash64("key"))
    index = keyed.select(F.col("w").alias("b"), F.explode("s.prefix").alias("key")).withColumn("key", F.xxhash64("key"))
    met = pivot.join(index, "key").where("a.word <> b.word AND abs(length(a.word) - length(b.word)) <= 1")
    near = met.where(F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1)
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_spellings(docs: DataFrame, text: str = "text", shortest: int = 6, fewest: int = 5) -> DataFrame:
    """The usual spelling of every word of whole texts that has ``shortest`` letters and occurs ``fewest`` times.

    Words are the longest runs of the letters in ``WORD``, with A-Z as a-z. Two are near if
    they differ by one inserted, deleted or replaced letter. Returns ``word``, its ``form``:
    the most frequent near word (the first by code points if several are) if that occurs
    ``TIMES`` times as often, else null; ``root``: where following forms from the word
    ends, itself without a form; and as numbers ``n`` (occurrences), ``n_near`` (near words)
    and ``form_n`` (occurrences of the form, or null).

    Null and empty texts have no words, repeated rows count each, and an empty table gives
    no row. ``shortest`` must be 4 or more, so that a word has three letter pairs.
    """
    words = staged(count_words(docs, text).where((F.length("word") >= shortest) & (F.col("n") >= fewest)), "spelling")
    pairs = near_words(words).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    usual = F.min(F.struct((-F.col("p.b.n")).alias("order"), F.col("p.b.word").alias("word")))
    near = pairs.groupBy(F.col("p.a.word").alias("word")).agg(F.count("*").alias("n_near"), usual.alias("usual"))
    frequent = -F.col("usual.order") >= TIMES * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("usual.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("usual.order")).alias("form_n"),
    )
    formed = staged(formed, "spelling")

    # Each form is TIMES as frequent as the word, which bounds the way; every round doubles the steps taken.
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(max(TIMES, words.agg(F.max("n")).first()[0] or 0), TIMES)
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    found = formed.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
