"""Quality rules by compressibility.

Ordinary prose shrinks to about half its size, a little more the longer it is.
Text that repeats itself shrinks far more, and random or encoded text hardly at all.
A text passes if the ratio of its size to its zstandard size lies in the band for its
length, and so does that of most of its chunks of fixed size; the chunks show junk that
a long clean text around it would hide. The last chunk ends where the text ends and
counts for the part that no chunk before it covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from flightdeck.llm.words import in_repeated_runs, word_hashes

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, chunks_outside double"
)

#: Up to how many UTF-8 bytes a text may have, and its least and greatest ratio of size to compressed size.
BANDS = [
    (256, 0.9, 2.3),
    (512, 1.1, 2.5),
    (1_024, 1.2, 2.8),
    (2_048, 1.25, 3.1),
    (4_096, 1.35, 3.4),
    (16_384, 1.4, 3.8),
    (65_536, 1.4, 4.2),
    (float("inf"), 1.4, 5.0),
]
CHUNK = 4_096
#: Share of a text that may lie in chunks outside their band.
CHUNKS_OUTSIDE = 0.25

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def outside(size: int, compressed: int) -> bool:
    """Whether the ratio lies outside the band for this size."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return not low <= size / compressed <= high


def measure(text: str) -> tuple:
    """The values of ``SCHEMA`` for one whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words = word_hashes(data)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    repeated = int(np.count_nonzero(in_repeated_runs(words)))
    base_failed = len(words) < FEWEST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)

    zstd = zstandard.ZstdCompressor(level=3)
    compressed = len(zstd.compress(data))
    ends = [*range(CHUNK, len(data), CHUNK), len(data)] if len(data) >= CHUNK else []
    strange = sum(
        end - before for before, end in zip([0, *ends], ends) if outside(CHUNK, len(zstd.compress(data[end - CHUNK : end])))
    ) / max(1, len(data))
    kept = not base_failed and not outside(len(data), compressed) and strange <= CHUNKS_OUTSIDE
    return (
        len(words),
        int(counts[~_SPACES & ~_CONTINUES].sum()),
        int(counts[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated,
        base_failed,
        kept,
        len(data) / compressed,
        strange,
    )


def check(text: str | Column) -> Column:
    """Counts, ratios and verdict of each whole text, as a struct with the fields of ``SCHEMA``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` words in runs of
    three that occur twice or more. ``base_failed`` is set below 50 words and when more
    than half the words are repeated; ``kept`` also asks for ratios inside the bands. A
    null text counts as empty, and an empty text fails.
    """

    @F.pandas_udf(SCHEMA)
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(t or "") for t in texts], columns=names)

    return checked(text)
