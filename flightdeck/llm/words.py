"""Hashes of the words of a text, computed with numpy over its UTF-8 bytes.

A word is a longest run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). The hashes depend on nothing
but the bytes, so every executor and every retry computes the same ones.
"""

from __future__ import annotations

import numpy as np

#: Digit of each byte in its word's polynomial; 0 for white space, which ends words.
_DIGIT = np.arange(1, 257, dtype=np.uint64)
_DIGIT[[9, 10, 11, 12, 13, 32]] = 0

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used alone."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    digits = _DIGIT[np.frombuffer(text, np.uint8)]
    first = digits != 0
    first[1:] &= ~first[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    digits *= _powers_of(_BASE, len(digits))
    return mix(np.add.reduceat(digits, starts) * _powers_of(_INVERSE, len(digits))[starts])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; of the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    last = len(hashes) - size + 1
    total = hashes[:last].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[k : last + k]
    return mix(total)


def in_repeated_runs(hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Which words stand in a run of ``size`` words that occurs twice or more in the text."""
    marked = np.zeros(len(hashes), bool)
    if len(hashes) > size:
        runs = shingles(hashes, size)
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        again = np.zeros(len(runs), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        for k in range(size):
            marked[k : k + len(runs)] |= again
    return marked
