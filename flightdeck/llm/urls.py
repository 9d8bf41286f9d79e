"""URL filter: configured rules first, then a list of blocked URLs.

The list may be far larger than any task's memory. A blocked Bloom filter, in which all
bits of a URL lie in one small block, rules out most page URLs with one lookup. Only
possible hits are shuffled to an exact join with the list, which removes false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter per listed URL, bits of a block, and bits set per URL.
BITS_PER_URL = 12
BLOCK_BITS = 512
HASHES = 6
#: The filter is sent to every executor up to this many blocks (about 10 MB), and joined by shuffle beyond.
BROADCAST_BLOCKS = 100_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path: ``example.com/en/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, below = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + below)


def host_of(url: str | Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``. A-Z become small."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for the usual variants of a URL.

    The scheme, the query, the fragment, a leading ``www.`` or ``m.``, a port, and a
    trailing slash or ``.html`` make no difference.
    """
    return F.concat(F.regexp_replace(host, r"^(www|m)\.|:\d*$", ""), F.regexp_replace(path, r"(/|/index\.html?|\.html?)$", ""))


def _word(bits: Column, word: int) -> Column:
    """The ``word``-th 64 bits of a block with the bits numbered in the array ``bits`` set."""
    here = F.filter(bits, lambda bit: F.shiftright(bit, 6) == word)
    one = F.lit(1).cast("long")
    return F.aggregate(here, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", one, bit % 64)))


def _placed(urls: DataFrame, blocks: int) -> DataFrame:
    """Add the filter block of each ``key`` and the masks of its bits there."""
    spread = F.xxhash64("key", F.lit("bits"))
    bits = F.array(*[F.shiftrightunsigned(spread, 9 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int") for i in range(HASHES)])
    placed = urls.withColumns({"block": F.pmod(F.xxhash64("key"), F.lit(blocks)), "bits": bits})
    return placed.withColumns({f"mask{w}": _word(F.col("bits"), w) for w in range(BLOCK_BITS // 64)}).drop("bits")


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Filter over the column ``key``: ``block`` and its 64-bit words ``word0``, ``word1``, ..."""
    words = [F.bit_or(f"mask{w}").alias(f"word{w}") for w in range(BLOCK_BITS // 64)]
    return _placed(listed, blocks).groupBy("block").agg(*words)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """Verdict on the URL of every row of ``pages (page_id, url)``.

    The longest rule that fits decides; for URLs that no rule fits, being in ``listed
    (url)`` under any spelling means ``block``, otherwise ``allow``. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (its pattern, or null) and ``verdict``. A null URL and one
    without ``://`` have an empty host and path, and are allowed. Null and repeated URLs in
    the list make no difference.
    """
    host, path = F.col("host"), F.col("path")
    ordered = sorted(rules, key=lambda rule: (-len(rule.pattern), rule.pattern))
    rule = F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(host, path), F.lit(r.pattern)) for r in ordered])
    verdict = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("rule") == r.pattern, F.lit(r.verdict)) for r in ordered])
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = urls.withColumn("rule", rule).withColumn("verdict", verdict).withColumn("key", canonical(host, path))

    keys = listed.select(host_of("url").alias("host"), path_of("url").alias("path")).where("host <> ''")
    keys = keys.select(canonical(host, path).alias("key")).distinct()
    blocks = 1 + keys.count() * BITS_PER_URL // BLOCK_BITS
    words = bloom_filter(keys, blocks)
    if blocks <= BROADCAST_BLOCKS:
        words = F.broadcast(words)
    open_urls = _placed(urls.where("rule IS NULL"), blocks).join(words, "block", "left")
    all_set = " AND ".join(f"mask{w} & word{w} = mask{w}" for w in range(BLOCK_BITS // 64))
    possible = open_urls.withColumn("possible", F.coalesce(F.expr(all_set), F.lit(False)))

    columns = ["page_id", "host", "path", "rule"]
    hits = possible.where("possible").join(keys.withColumn("found", F.lit(True)), "key", "left")
    return (
        urls.where("rule IS NOT NULL").select(*columns, "verdict")
        .unionByName(possible.where("NOT possible").select(*columns, F.lit("allow").alias("verdict")))
        .unionByName(hits.select(*columns, F.when(F.col("found"), "block").otherwise("allow").alias("verdict")))
    )
