"""Passages that an earlier document has already, found by relative Lempel-Ziv parsing.

Every document is parsed into factors: longest runs of words that the reference, all
documents with smaller ids, has as well. Factors of ``SIZE`` words or more are repeats.
Greedy factors hide runs that lie across their boundaries, so the parse starts anew at each
word there.

The reference is cut where the text itself says: each run of ``SIZE`` words belongs to the
least hash among its shorter runs, its anchor. Equal passages have equal anchors, wherever
they stand. So pieces of documents go to the block of their anchor, and each piece needs to
be parsed only against that block to be parsed against the whole reference.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.staging import staged
from flightdeck.llm.words import mix, shingles, word_hashes

#: Words of an anchor.
ANCHOR = 4
#: Documents in a sample that tells which anchors are so common that their block is divided.
SAMPLE = 20_000
#: An anchor is common if it stands in more than this share of documents; no part of its block has more.
COMMON = 1 / 500
#: Runs of words handled together in a task.
RUNS = 1_000_000

PIECE = "anchor long, part int, doc_id long, version int, place int, runs binary"
FACTOR = "doc_id long, version int, place int, length int, open long"
CLEANED = "n_words long, n_removed long, text string"


def pieces_of(text: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor and first word of each piece of a text, and a 32-bit hash of each run of ``size`` words.

    A piece is a stretch of neighbouring runs that share their anchor.
    """
    words = word_hashes(text.encode("utf-8", "surrogatepass"))
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    short = shingles(words, min(ANCHOR, size))
    count = len(words) - size + 1
    least, at = short[:count].copy(), np.arange(count)
    for k in range(1, len(short) - count + 1):
        lower = np.flatnonzero(short[k : k + count] < least)
        least[lower], at[lower] = short[lower + k], lower + k
    places = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return least[places].view(np.int64), places, (shingles(words, size) >> np.uint64(32)).astype(np.uint32)


def pieces(docs: DataFrame, size: int, common: dict[int, int]) -> DataFrame:
    """All pieces of ``docs (doc_id, version, text)`` with the columns ``PIECE``; those with ``common`` anchors dealt to that many parts."""
    anchors = np.array(sorted(common), np.int64)
    parts = np.array([common[a] for a in anchors.tolist()], np.int64)

    def table(cut: list[tuple]) -> pd.DataFrame:
        anchor, place = np.concatenate([c[2] for c in cut]), np.concatenate([c[3] for c in cut])
        counts = [len(c[2]) for c in cut]
        doc_id, version = np.repeat([c[0] for c in cut], counts), np.repeat([c[1] for c in cut], counts)
        part = np.full(len(anchor), -1)
        if len(anchors):
            at = np.minimum(np.searchsorted(anchors, anchor), len(anchors) - 1)
            part = np.where(anchors[at] == anchor, (mix(doc_id.astype(np.uint64)) >> np.uint64(1)).astype(np.int64) % parts[at], -1)
        runs = []
        for _, _, _, places, hashes in cut:
            data, ends = hashes.tobytes(), [*(4 * places).tolist(), 4 * len(hashes)]
            runs += [data[a:b] for a, b in zip(ends, ends[1:])]
        return pd.DataFrame({"anchor": anchor, "part": part, "doc_id": doc_id, "version": version, "place": place, "runs": runs})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = [], 0
        for batch in batches:
            for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"]):
                held.append((doc_id, version, *pieces_of(text, size)))
                total += len(held[-1][-1])
                if total >= RUNS:
                    yield table(held)
                    held, total = [], 0
        if total:
            yield table(held)

    return docs.select("doc_id", "version", "text").mapInPandas(cut, PIECE)


def factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse pieces, sorted by anchor, part and document, against the pieces before them.

    Gives each factor as the ``place`` and number (``length``) of its runs. In a block of
    several parts the runs without an earlier one in theirs are given too, one by one with
    their hash as ``open``. What was seen of an anchor is kept from batch to batch.
    """
    seen, seen_docs, last = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for rows in batches:
        if rows.empty:
            continue
        anchor, part = rows["anchor"].to_numpy(), rows["part"].to_numpy()
        first = np.append((anchor[0], part[0]) != last, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))
        last = anchor[-1], part[-1]
        group = np.cumsum(first)
        # A piece alone with its anchor repeats nothing, unless the next batch or other parts have more.
        met = ~(first & np.append(first[1:], False)) | (part >= 0)
        rows, group = rows[met], group[met]
        counts = np.array([len(r) // 4 for r in rows["runs"]], np.int64)
        codes = np.frombuffer(b"".join(rows["runs"]), np.uint32).astype(np.uint64)
        row = np.repeat(np.arange(len(rows)), counts)
        keys = np.concatenate([seen, group[row].astype(np.uint64) << np.uint64(32) | codes])
        docs = np.concatenate([seen_docs, rows["doc_id"].to_numpy()[row]])
        distinct, at, which = np.unique(keys, return_index=True, return_inverse=True)
        repeated = (docs > docs[at][which])[len(seen) :]

        mine = distinct >> np.uint64(32) == np.uint64(group[-1])
        seen, seen_docs = distinct[mine] & np.uint64(0xFFFFFFFF), docs[at][mine]

        start = np.cumsum(counts) - counts
        edge = np.append(True, row[1:] != row[:-1]) if len(row) else np.zeros(0, bool)
        begins = np.flatnonzero(repeated & (edge | ~np.append(False, repeated[:-1])))
        ends = np.flatnonzero(repeated & (np.append(edge[1:], True) | ~np.append(repeated[1:], False)))
        opened = np.flatnonzero(~repeated & (rows["part"].to_numpy()[row] >= 0))
        begins, lengths = np.append(begins, opened), np.append(ends - begins + 1, np.ones(len(opened), np.int64))
        found = rows[["doc_id", "version", "place"]].take(row[begins])
        found["place"] += begins - start[row[begins]]
        found["length"] = lengths
        names = mix(rows["anchor"].to_numpy().view(np.uint64)[row[opened]] + codes[opened]).view(np.int64)
        found["open"] = pd.array([None] * (len(begins) - len(opened)) + names.tolist(), "Int64")
        yield found


def repeats(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, version, place, length)``: which runs of ``size`` words of ``docs (doc_id, version, text)`` an earlier document has."""
    share = min(1.0, SAMPLE / max(1, docs.count()))
    sample = docs.sample(share, seed=3)
    often = F.count("*") / F.lit(max(1, sample.count()) * COMMON)
    counted = pieces(sample, size, {}).select("anchor", "doc_id").distinct().groupBy("anchor").agg(F.ceil(often).alias("parts"), F.count("*").alias("found"))
    common = dict(map(tuple, counted.where("parts > 1 AND found >= 10").select("anchor", "parts").collect()))

    dealt = pieces(docs, size, common).repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc_id")
    found = staged(dealt.mapInPandas(factors, FACTOR), "repeats")
    # What no earlier document in its part has may stand in another part: one document for each of them is left.
    left = found.where("open IS NOT NULL").groupBy("open", "doc_id", "version").agg(F.collect_list("place").alias("places"))
    late = left.withColumn("least", F.min("doc_id").over(Window.partitionBy("open"))).where("doc_id > least")
    late = late.select("doc_id", "version", F.explode("places").alias("place"), F.lit(1).alias("length"))
    return found.where("open IS NULL").drop("open").unionByName(late)


def drop_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Whole texts without the passages of ``size`` words or more that a document with a smaller id has.

    A word goes if any run of ``size`` words around it also stands in an earlier document,
    whether or not that document keeps it. ``docs`` has ``doc_id`` (a whole number) and
    ``text``; other columns are not looked at. Returns a row for each of its rows:
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by one
    space. Words are runs of characters other than ASCII white space, capitals matter.

    A null text has no words and becomes an empty one. A row without ``doc_id`` keeps its
    words and is no reference. Rows with the same ``doc_id`` are no repeats of each other.
    """
    docs = docs.select("doc_id", F.hash("text").alias("version"), "text")
    factor = F.flatten(F.collect_list(F.array("place", "length")))
    found = repeats(docs.where("doc_id IS NOT NULL AND text IS NOT NULL"), size)
    found = found.groupBy("doc_id", "version").agg(factor.alias("factors"))

    def clean(text: str | None, places: np.ndarray | None) -> tuple[int, int, str]:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        kept = np.ones(len(words), bool)
        for place, length in np.reshape([] if places is None else places, (-1, 2)).astype(int):
            kept[place : place + length + size - 1] = False
        return len(words), int(np.count_nonzero(~kept)), b" ".join(compress(words, kept)).decode("utf-8", "surrogatepass")

    @F.pandas_udf(CLEANED)
    def cleaned(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([clean(*row) for row in zip(texts, places)], columns=["n_words", "n_removed", "text"])

    joined = docs.join(found, ["doc_id", "version"], "left")
    return joined.select("doc_id", cleaned("text", "factors").alias("c")).select("doc_id", "c.*")
