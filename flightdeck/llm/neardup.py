"""Groups of near-duplicate texts by MinHash.

Each text is the set of its runs of a few words. The minima of many universal hash
functions over the set make up its signature: two sets share a minimum as often as they
share members. Texts that agree in a whole band of minima meet in a bucket, signatures
tell which of them may be alike, and the full sets decide. Groups are the connected
components of the links so confirmed.

Equal sets are folded into one before anything else, so a text with a million copies
costs no more than one. Buckets and groups of any size are compared in blocks of bounded
size, and what leaves a block is one row per text, never a row per pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.components import connected_components
from flightdeck.llm.staging import in_blocks, staged, whole_groups
from flightdeck.llm.words import mix, shingles, word_hashes

#: Minima per band, and the chance to miss a pair exactly at the threshold in all bands.
ROWS_PER_BAND = 5
MISSED = 1e-6
#: Texts compared by signature, and set members compared in full, in one block.
TEXTS_PER_BLOCK = 4_000
MEMBERS_PER_BLOCK = 2_000_000
#: A text is common if more than one in so many rows holds it.
OFTEN = 1_000


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; A-Z count as a-z."""
    return np.unique(shingles(word_hashes((text or "").encode("utf-8", "surrogatepass").lower()), size))


def bands_for(percent: int) -> int:
    """Bands needed to miss a pair at the threshold with chance ``MISSED`` at most."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS_PER_BAND))


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of ``count`` universal hash functions, always the same ones."""
    random = np.random.default_rng(42)
    factors = random.integers(0, 1 << 31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, random.integers(0, 1 << 32, (count, 1), np.uint32)


def minima(members: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Least value of each hash function over a set."""
    factors, shifts = functions
    values = (members >> np.uint64(32)).astype(np.uint32)
    parts = (values[at : at + 2048] for at in range(0, len(values), 2048))
    return np.min([(part * factors + shifts).min(1) for part in parts], axis=0)


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, print, signature, bands)``: set size, digest of the set, minima cut to a byte, bucket keys."""
    bands = bands_for(percent)
    functions = hash_functions(bands * ROWS_PER_BAND)
    powers = mix(np.arange(1, ROWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(text: str | None) -> tuple:
        members = shingle_set(text, size)
        if not len(members):
            return 0, None, None, None
        least = minima(members, functions)
        keys = mix((least.reshape(bands, -1) * powers).sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
        return len(members), hashlib.md5(members.tobytes()).digest(), least.astype(np.uint8).tobytes(), keys.view(np.int64)

    @F.pandas_udf("n_shingles long, print binary, signature binary, bands array<long>")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sketch(t) for t in texts], columns=["n_shingles", "print", "signature", "bands"])

    return docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")


def groups_in(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Component number of each of ``count`` items, where ``alike(i, others)`` tells which others i is linked to.

    Each item is compared only with items that no link has reached yet.
    """
    group = np.full(count, -1)
    left = np.arange(count)
    while len(left):
        start = left[0]
        group[start], left, reached = start, left[1:], [start]
        while reached and len(left):
            linked = alike(reached.pop(), left)
            group[left[linked]] = start
            reached.extend(left[linked])
            left = left[~linked]
    return group


def _links(blocks: DataFrame, values: str, prepare: Callable) -> DataFrame:
    """Join each item of a block to the least item of its group there, as ``(a, b)``.

    ``prepare`` turns the column ``values`` of one block into the test for ``groups_in``.
    """

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "block"):
            ids, column, block = rows["node"].to_numpy(), rows[values].to_numpy(), rows["block"].to_numpy()
            edges = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            found = []
            for start, end in zip(edges, np.append(edges[1:], len(block))):
                if end - start > 1:
                    own = ids[start:end]
                    group = groups_in(end - start, prepare(column[start:end]))
                    least = np.full(end - start, own.max())
                    np.minimum.at(least, group, own)
                    found.append(np.stack([own, least[group]], 1)[own != least[group]])
            yield pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    rows = blocks.select("block", "node", values).repartition("block").sortWithinPartitions("block")
    return rows.mapInPandas(joined, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate group of every row of ``docs (doc_id, text)``.

    Two texts are linked if their sets of ``size``-word runs have ``percent`` per cent of
    their union in common. A text with fewer words is one run; one without words has an
    empty set and no links. Returns ``doc_id``, ``n_shingles`` (the set's size),
    ``component_id`` (least ``doc_id`` reachable by links) and ``kept`` (whether it is the
    row's own). Rows with the same ``doc_id`` count as one document. A row without one
    links nothing and is kept. Other columns of ``docs`` are not looked at.
    """
    sketches = staged(_sketches(docs, size, percent), "near_duplicates")
    first = F.min(F.struct("doc_id", "n_shingles", "signature", "bands"))
    sets = sketches.where("doc_id is not null and n_shingles > 0").groupBy("print").agg(first.alias("first"), F.count("*").alias("copies"))
    sets = staged(sets.select("print", "copies", F.col("first.doc_id").alias("node"), "first.*").drop("doc_id"), "near_duplicates")

    count = bands_for(percent) * ROWS_PER_BAND
    share = percent / 100
    least = count * (share - 4.5 * math.sqrt(share * (1 - share) / count))

    def by_signature(signatures: np.ndarray) -> Callable:
        table = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
        return lambda i, others: np.count_nonzero(table[others] == table[i], axis=1) >= least

    met = in_blocks(sets.select("node", F.explode("bands").alias("bucket")), "bucket", "node", F.lit(1), TEXTS_PER_BLOCK)
    maybe = connected_components(_links(met.join(sets.select("node", "signature"), "node"), "signature", by_signature))

    def by_set(texts: np.ndarray) -> Callable:
        members = [shingle_set(text, size) for text in texts]
        sizes = np.array([len(m) for m in members])
        number = np.unique(np.concatenate(members), return_inverse=True)[1]
        ends = np.cumsum(sizes)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            own = np.zeros(number.max() + 1, bool)
            own[number[ends[i] - sizes[i] : ends[i]]] = True
            common = np.array([np.count_nonzero(own[number[ends[j] - sizes[j] : ends[j]]]) for j in others])
            return (common > 0) & (100 * common >= percent * (sizes[i] + sizes[others] - common))

        return alike

    sized = maybe.join(sets.select("node", "n_shingles"), "node")
    close = in_blocks(sized, "component", "node", F.col("n_shingles"), MEMBERS_PER_BLOCK)
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    linked = connected_components(_links(close.join(texts, "node"), "text", by_set))

    groups = sets.select("print", "copies", "node").join(linked, "node", "left")
    groups = staged(groups.select("print", "copies", F.coalesce("component", "node").alias("component_id")), "near_duplicates")
    rows = sketches.select("doc_id", "n_shingles", "print")
    # Fewer than OFTEN texts have so many copies, so these are broadcast and their rows stay where they are.
    often = F.broadcast(groups.where(F.col("copies") * OFTEN > sketches.count()).drop("copies"))
    alone = rows.where("print is null").withColumn("component_id", F.lit(None).cast(rows.schema["doc_id"].dataType))
    found = (
        rows.join(often, "print")
        .unionByName(rows.join(often, "print", "left_anti").where("print is not null").join(groups.drop("copies"), "print", "left"))
        .unionByName(alone)
    )
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
