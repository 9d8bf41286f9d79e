"""How the filters of a corpus act on each other.

Filters are applied one after another, and each removes only what those before it left.
How much a filter removes, how much of that is good or toxic, and which filter could be
spared therefore depends on their order. The audit counts all of it for every order.

Each text is read once by a transducer over its UTF-8 bytes: a table gives the state after
each byte, other tables what the byte adds to the counts. The spans between changes of
state are the words; they go into a hash table that compares the bytes of equal hashes.
From then on only counts of documents with the same failures are handled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCHEMA = "n_words long, n_distinct long, n_chars long, n_capitals long, n_symbols long"

#: Filters on one text by their letter: the condition on which it fails.
RULES = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}
#: Letter of the filter that a text fails if a document with a smaller id has the same one.
COPIES = "E"

_BYTES = np.arange(256)
#: State after each byte, whatever came before: 1 inside a word, 0 between words.
_IN_WORD = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: What each byte adds to code points (every byte but those that continue one), capitals and symbols.
_ADDS = np.stack([(_BYTES & 0xC0) != 0x80, (_BYTES >= 65) & (_BYTES <= 90), np.isin(_BYTES, list(b"#$%&*|"))], axis=1)


def transduce(text: bytes) -> tuple[int, ...]:
    """The counts of ``SCHEMA`` for one text in UTF-8."""
    read = np.frombuffer(text, np.uint8)
    states = np.zeros(len(read) + 2, bool)
    states[1:-1] = _IN_WORD[read]
    changes = np.flatnonzero(states[1:] != states[:-1]).tolist()
    starts, ends = changes[::2], changes[1::2]
    distinct = {text[start:end] for start, end in zip(starts, ends)}
    return len(starts), len(distinct), *map(int, np.bincount(read, minlength=256) @ _ADDS)


def measure(text: str | Column) -> Column:
    """Counts of each whole text as a struct with the fields of ``SCHEMA``; a null text counts as empty."""

    @F.pandas_udf(SCHEMA)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for texts in batches:
            yield pd.DataFrame([transduce(t or b"") for t in texts], columns=names)

    return measured((F.col(text) if isinstance(text, str) else text).cast("binary"))


def failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``(part, failed, docs, good, toxic)``: how many documents fail exactly the filters ``failed``.

    ``failed`` holds their letters in order. ``labels (doc_id, quality, toxic)`` tells which
    documents are good and toxic (1); one that any of its rows calls so counts, once.
    Copies are told by a SHA-256 digest, and copies of any number are first counted where they are read.
    """
    said = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    read = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("print"),
        measure("text").alias("m"),
    )
    failed = F.concat(*[F.when(F.expr(rule), letter).otherwise("") for letter, rule in RULES.items()])
    read = read.select("doc_id", "part", "print", "m.*").select("doc_id", "part", "print", failed.alias("failed"))
    alike = ["part", "print", "failed", "good", "toxic"]
    same_id = read.join(said, "doc_id", "left").groupBy("doc_id", *alike).count()
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count")))
    groups = same_id.groupBy(alike).agg(
        F.sum("count").alias("docs"), first.alias("first"), F.sum(F.when(F.col("doc_id").isNull(), F.col("count")).otherwise(0)).alias("nameless")
    )
    # By now a text has one row for each part and kind of label, however many copies there are.
    least = F.min("first.doc_id").over(Window.partitionBy("print"))
    originals = F.col("nameless") + F.when(F.col("first.doc_id") == least, F.col("first.count")).otherwise(0)
    split = groups.withColumn("originals", originals).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("originals").alias("docs")),
        F.struct(F.concat("failed", F.lit(COPIES)).alias("failed"), (F.col("docs") - F.col("originals")).alias("docs")),
    )).alias("s"))
    return split.groupBy("part", "s.failed").agg(
        F.sum("s.docs").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("s.docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("s.docs")).otherwise(0)).alias("toxic"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter does in every order of ``RULES`` and ``COPIES``, for each value of ``part``.

    ``docs`` has ``doc_id``, ``text`` and ``part``; other columns are not looked at. One row
    per part, ``filter_order`` and ``step`` (from 1), with numbers of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (they fail its filter, but were removed
    earlier), ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed by it), and ``shapley``, what its filter removes summed over all orders.

    A null part counts as the empty one, a null text as an empty text. A row without a
    ``doc_id`` is nobody's copy. Repeated rows count each, but are no copies of each other.
    An empty table gives no row.
    """
    orders = ["".join(order) for order in permutations([*RULES, COPIES])]
    steps = failures(docs, labels, part).select("*", F.explode(F.lit(orders)).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.length("filter_order"))).alias("step"))
    letter = F.expr("substring(filter_order, step, 1)")
    fails = F.contains("failed", letter)
    gone = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') <> failed")

    def total(which: Column, number: str | Column = "docs") -> Column:
        return F.sum(F.when(which, F.col(number) if isinstance(number, str) else number).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        total(fails, F.expr(f"docs * ({len(orders)} div length(failed))")).alias("shapley"),
    )
