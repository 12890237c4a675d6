"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scattered over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64, kept for the longest text so far."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, 2 * len(_powers[0]))
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, dtype=np.uint64)])) for base in (_BASE, _INVERSE))
    return _powers


def changes(x: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first always does."""
    new = np.ones(len(x), dtype=bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return new


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word: what stands between ASCII white space, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(_LOWER), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.not_equal(data, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * powers[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * inverses[begins])


def shingle_hashes(text: str, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words; a text with fewer words has one run, one without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs *= _BASE
        runs += words[i:len(words) - width + 1 + i]
    runs = mixed(runs)
    runs.sort()
    return runs[changes(runs)]
