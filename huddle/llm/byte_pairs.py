"""Byte-level BPE: text to token ids and back, for vocabularies given as ranked byte strings.

A text is cut into words by a pattern, and each word becomes tokens by itself.
Words that are a token already are found all at once: a minimal perfect hash
gives the one token that a word could be, and a comparison of their bytes
decides. The other words are merged pair by pair, lowest rank first, with a heap
over linked bytes. Ids are exactly those of the tiktoken library.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from huddle.llm.columns import texts_function

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 20  # characters; longer texts are cut into words a part at a time
WORDS_AT_ONCE = 1 << 17
REMEMBERED = 1 << 19  # merged words that a process keeps

_STEP = 0x9E3779B97F4A7C15
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Token ids by token from a rank file: a base64 token and its id on every line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, file.splitlines()))}


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHash:
    """Hashes of any spans of a byte string, from one running sum over it."""

    def __init__(self, seed: int):
        r = np.random.default_rng(seed)
        self.bytes = r.integers(1, 1 << 64, 256, np.uint64)
        self.base = int(r.integers(1, 1 << 62)) * 4 + 3
        self.powers = self.inverse = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            n = 2 * len(data) + 1
            for name, factor in (("powers", self.base), ("inverse", pow(self.base, -1, 1 << 64))):
                all_factors = np.full(n, factor, np.uint64)
                all_factors[0] = 1
                setattr(self, name, np.cumprod(all_factors, dtype=np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.bytes[data] * self.powers[: len(data)], out=sums[1:])
        return _mixed((sums[ends] - sums[starts]) * self.inverse[starts])


class PerfectHash:
    """Gives each of n known 64-bit hashes its own place below n; any other hash gets some place too.

    Hashes fall into buckets of about three. The largest buckets first, each takes
    the first shift that moves its members to free places; single members then take what is left.
    """

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.shifts = np.zeros(self.size // 3 + 1, np.int64)
        free = np.ones(self.size, bool)
        buckets = hashes % np.uint64(len(self.shifts))
        order = np.argsort(buckets, kind="stable")
        found, firsts, counts = np.unique(buckets[order], return_index=True, return_counts=True)
        for i in np.argsort(-counts, kind="stable").tolist():
            if counts[i] == 1:
                break
            members, tried, width = hashes[order[firsts[i] : firsts[i] + counts[i]]], 0, 8
            while True:
                places = self._shifted(members[None, :], np.arange(tried, tried + width)[:, None])
                fits = free[places].all(1)
                for k in np.flatnonzero(fits).tolist():
                    if len(set(places[k].tolist())) == len(members):
                        break
                else:
                    tried, width = tried + width, min(2 * width, 1024)
                    continue
                free[places[k]] = False
                self.shifts[found[i]] = tried + k
                break
        single = found[counts == 1]
        self.shifts[single] = -1 - np.flatnonzero(free)

    def _shifted(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (_mixed(hashes + shifts.astype(np.uint64) * np.uint64(_STEP)) % np.uint64(self.size)).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        shifts = self.shifts[hashes % np.uint64(len(self.shifts))]
        return np.where(shifts < 0, -1 - shifts, self._shifted(hashes, shifts))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of a byte string on, as one number; none are copied."""
    return np.ndarray(len(data) - 7, "<u8", data.tobytes() if not data.flags.c_contiguous else data, strides=(1,))


class ByteEncoder:
    """Encodes and decodes with one vocabulary of ranked byte strings.

    Numbers below the size of the vocabulary stand for its tokens, higher ones for merged words that it remembers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.cut = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        known = list(ranks)
        self.lengths = np.array([len(t) for t in known], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        data = np.frombuffer(b"".join(known), np.uint8)
        for seed in range(100):
            self.hash = SpanHash(seed)
            hashes = self.hash(data, self.starts, self.starts + self.lengths)
            if len(np.unique(hashes)) == len(hashes):
                break
        self.places = PerfectHash(hashes)
        self.at = np.empty(len(known), np.int64)
        self.at[self.places(hashes)] = np.arange(len(known))
        self.data = np.append(data, np.zeros(8, np.uint8))
        self.known = known
        self._forget()

    def _forget(self) -> None:
        self.merged: dict[str, int] = {}
        self.ids = array("I", [self.ranks[t] for t in self.known])
        self.begins = array("q", range(len(self.known)))
        self.counts = array("q", [1] * len(self.known))

    def _whole(self, words: list[str]) -> np.ndarray:
        """For each word the number of the token with the same bytes, or -1."""
        data = np.frombuffer("".join(words).encode() + bytes(8), np.uint8)
        letters = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
        edges = letters[np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])]
        starts, lengths = edges[:-1], np.diff(edges)
        number = self.at[self.places(self.hash(data[:-8], starts, edges[1:]))]
        text, vocabulary = _eights(data), _eights(self.data)
        same = self.lengths[number] == lengths
        open_, done = np.flatnonzero(same), 0
        while len(open_):
            left = np.minimum(lengths[open_] - done, 8)
            differ = (text[starts[open_] + done] ^ vocabulary[self.starts[number[open_]] + done]) & _MASKS[left]
            same[open_[differ != 0]] = False
            done += 8
            open_ = open_[(differ == 0) & (lengths[open_] > done)]
        return np.where(same, number, -1)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: neighbours are joined, the pair of lowest rank first and the leftmost of equals."""
        n, rank = len(word), self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))  # where the next and the previous part begin
        pairs = [rank(word[i : i + 2], -1) for i in range(n - 1)]  # the rank of the pair whose first part begins here
        pairs.append(-1)
        heap = [r * n + i for i, r in enumerate(pairs) if r >= 0]
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), n)
            if pairs[i] != r:
                continue  # one of the two has been joined to another part meanwhile
            middle = after[i]
            end = after[middle]
            after[i], before[end], pairs[middle] = end, i, -1
            pairs[i] = r = rank(word[i : after[end]], -1) if end < n else -1
            if r >= 0:
                heappush(heap, r * n + i)
            left = before[i]
            if left >= 0:
                pairs[left] = r = rank(word[left:end], -1)
                if r >= 0:
                    heappush(heap, r * n + left)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[word[i : after[i]]])
            i = after[i]
        return ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after the other, and how many each has."""
        if len(self.merged) > REMEMBERED:
            self._forget()
        number = self._whole(words)
        missing = np.flatnonzero(number < 0)
        others = [words[i] for i in missing.tolist()]
        for word in set(others).difference(self.merged):
            ids = self.merge(word.encode())
            self.merged[word] = len(self.begins)
            self.begins.append(len(self.ids))
            self.counts.append(len(ids))
            self.ids.extend(ids)
        number[missing] = np.fromiter(map(self.merged.__getitem__, others), np.int64, len(others))
        counts = np.frombuffer(self.counts, np.int64)[number]
        ends = np.cumsum(counts)
        shifts = np.frombuffer(self.begins, np.int64)[number] - (ends - counts)
        return np.frombuffer(self.ids, np.uint32)[np.repeat(shifts, counts) + np.arange(ends[-1])], counts

    def _encode_long(self, text: str) -> np.ndarray:
        words: Iterator[str] = (m.group() for m in self.cut.finditer(text))
        parts = []
        while some := list(islice(words, WORDS_AT_ONCE)):
            parts.append(self._encode_words(some)[0])
        return np.concatenate(parts)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; a null text is an empty one."""
        words, edges = [], [0]
        for t in texts:
            if t and len(t) <= LONG_TEXT:
                words += self.cut.findall(t)
            edges.append(len(words))
        if words:
            ids, counts = self._encode_words(words)
            edges = np.concatenate([[0], np.cumsum(counts)])[edges]
        else:
            ids = np.zeros(0, np.uint32)
        return [self._encode_long(t) if t and len(t) > LONG_TEXT else ids[a:b] for t, a, b in zip(texts, edges, edges[1:], strict=False)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder_of(ranks: bytes, pattern: str) -> ByteEncoder:
    """One encoder a process, with the merged words it remembers."""
    return ByteEncoder(read_ranks(ranks), pattern)


def byte_pair_column(
    ranks: bytes, result: Callable[[ByteEncoder, np.ndarray], tuple], fields: str, pattern: str = PATTERN,
) -> Callable[[Column], Column]:
    """A column function from a text to what ``result`` makes of its ids; ``ranks`` is the content of a rank file."""

    def build() -> Callable[[list[str | None]], list[tuple]]:
        encoder = encoder_of(ranks, pattern)
        return lambda texts: [result(encoder, ids) for ids in encoder.encode(texts)]

    return texts_function(build, fields)


def byte_pairs(ranks: bytes, text: Column | str = "text", pattern: str = PATTERN) -> Column:
    """``ids``: the token ids of a text, empty for a null text."""
    column = byte_pair_column(ranks, lambda _, ids: (ids.astype(np.int32),), "ids array<int>", pattern)
    return column(F.col(text) if isinstance(text, str) else text)["ids"]
