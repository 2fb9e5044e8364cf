"""Words and their hashes, computed on whole arrays instead of word by word.

A word's hash is a difference of two entries of a prefix sum, so a text of n
characters takes a fixed number of passes over its character codes, however
many words it has. Hashes depend on the word alone: every machine and every
run gives the same value.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MASK = (1 << 64) - 1
_PIECE = 1 << 15  # characters handled at once; keeps the work in the CPU's cache


@cache
def letters_and_digits() -> np.ndarray:
    """For each code point, whether it belongs to a word: letters, marks and numbers of any script."""
    return np.fromiter((unicodedata.category(chr(i))[0] in "LMN" for i in range(0x110000)), bool, 0x110000)


@cache
def not_ascii_space() -> np.ndarray:
    """For each code point, whether it is anything but a space, tab, line end, vertical tab or form feed."""
    table = np.ones(0x110000, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, _PIECE + 64)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                p = np.full(size, base & _MASK, np.uint64)
                p[0] = 1
                setattr(cls, name, np.multiply.accumulate(p))
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def codes(text: str | None) -> np.ndarray:
    """The text's code points."""
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def spans(points: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of code points that ``table`` marks."""
    inside = np.zeros(len(points) + 2, np.int8)
    inside[1:-1] = table[points]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; spans are in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    found = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _PIECE, "right")))
        s, e = starts[at:to] - low, ends[at:to] - low
        up, down = _Powers.get(int(e[-1]) + 1)
        sums = np.zeros(int(e[-1]) + 1, np.uint64)
        np.cumsum((points[low : ends[to - 1]].astype(np.uint64) + np.uint64(0x51ED)) * up[: e[-1]], out=sums[1:])
        found[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(found)


def word_hashes(text: str | None, table: np.ndarray | None = None) -> np.ndarray:
    """The hashes of a text's words, in order. Without a table: letters and digits, in lower case."""
    if table is None:
        text, table = (text or "").lower(), letters_and_digits()
    points = codes(text)
    return span_hashes(points, *spans(points, table))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` successive words (none if there are fewer words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = hashes[:n].copy()
    for k in range(1, size):
        h = h * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mix(h)


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Windows of ``size`` words; a shorter text has one window of all its words, an empty text none."""
    return windows(hashes, min(size, len(hashes))) if len(hashes) else hashes
