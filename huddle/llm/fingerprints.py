"""Document fingerprints from prefix polynomial hashes.

The hash of a span of text is the difference of two entries of the text's
prefix array, so after one pass over a text any of its spans can be hashed and
compared at once, and the longest common extension of two positions is found by
binary search. A fingerprint keeps, for each of 64 classes of span hashes, the
smallest hash of a window of five words: texts that share most windows share
most of these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm import words
from huddle.llm.columns import each_text
from huddle.llm.ordered import ABOVE, in_order

PRIME = (1 << 31) - 1
BASES = (1_000_003_931 % PRIME, 1_812_433_253 % PRIME)  # two bases, together 62 bits
SLOTS = 64
WINDOW = 5


def _reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the Mersenne prime, for x below 2**62."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


class _Powers:
    """Powers of each base and its inverse; doubled in length when a longer text comes."""

    up = [np.ones(1, np.uint64) for _ in BASES]
    down = [np.ones(1, np.uint64) for _ in BASES]

    @classmethod
    def reach(cls, n: int) -> None:
        for table, bases in ((cls.up, BASES), (cls.down, [pow(b, -1, PRIME) for b in BASES])):
            for k, b in enumerate(bases):
                while len(table[k]) < n:
                    table[k] = np.concatenate([table[k], _reduced(table[k] * np.uint64(pow(b, len(table[k]), PRIME)))])


class PrefixHashes:
    """Prefix arrays of one text (as code points)."""

    def __init__(self, points: np.ndarray, sums: list[np.ndarray] | None = None, known: int = 0):
        """sums: prefix arrays of which the first ``known`` characters hold for this text too."""
        self.points, self.sums = points, []
        _Powers.reach(len(points) + 1)
        tail = points[known:].astype(np.uint64) + np.uint64(1)
        for k in range(len(BASES)):
            s = np.zeros(len(points) + 1, np.uint64)
            if known:
                s[: known + 1] = sums[k][: known + 1]
            added = np.cumsum(_reduced(tail * _Powers.up[k][known : len(points)]))
            s[known + 1 :] = _reduced(added + s[known])
            self.sums.append(s)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 62-bit hash of each span; equal strings have equal hashes wherever they stand."""
        found = np.zeros(len(starts), np.uint64)
        for s, down in zip(self.sums, _Powers.down, strict=True):
            found = (found << np.uint64(31)) | _reduced(_reduced(s[ends] + np.uint64(PRIME) - s[starts]) * down[starts])
        return found

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``at`` on."""
        low, high = 0, min(len(self.points) - start, len(other.points) - at)
        while low < high:
            mid = (low + high + 1) // 2
            if self.span(start, start + mid) == other.span(at, at + mid):
                low = mid
            else:
                high = mid - 1
        return low

    def spliced(self, cut: int, tail: np.ndarray) -> PrefixHashes:
        """The hashes of the first ``cut`` characters followed by ``tail``; only the tail is hashed anew."""
        return PrefixHashes(np.concatenate([self.points[:cut], tail]), self.sums, cut)

    def fingerprint(self) -> str:
        """16 hex digits of the whole text's hash and length, then four for each slot (``0000``: no window there).

        A text of fewer than five words has one window of all of them; without any word all slots are empty.
        """
        n = len(self.points)
        whole = int(words.mix(np.array([self.span(0, n) ^ (n << 40 & (1 << 64) - 1)], np.uint64))[0])
        starts, ends = words.spans(self.points, words.letters_and_digits())
        slots = np.full(SLOTS, 1 << 58, np.uint64)
        if len(starts):
            size = min(WINDOW, len(starts))
            h = words.mix(self.spans(starts[: len(starts) - size + 1], ends[size - 1 :]))
            np.minimum.at(slots, (h & np.uint64(SLOTS - 1)).astype(np.int64), h >> np.uint64(6))
        short = np.where(slots == 1 << 58, 0, 1 + words.mix(slots) % np.uint64(0xFFFF)).astype(">u2")
        return f"{whole:016x}{short.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Share of equal slots among those that either fingerprint fills; 1 for equal texts.

    It estimates the share of five-word windows that two texts have in common.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[16:]), ">u2") for f in (a, b))
    filled = int(np.count_nonzero(x | y))
    return int(np.count_nonzero((x == y) & (x > 0))) / filled if filled else 0.0


EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, common_start long"
)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document (``doc_id, text``) and of an edited text made from it and its neighbour.

    The last third of the text (``floor(n_chars / 3)`` code points) gives way to
    as many from the start of the next document, by descending ``doc_id``; the
    first document follows the last. ``common_start`` is how far the two texts
    agree from the start. A null text is an empty one, a null id the lowest of
    all; documents with one id follow each other by text. Other columns are
    ignored.
    """
    kind = docs.schema["doc_id"].dataType
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Keys rise as ids fall, so that the next document is the one above.
    dealt = in_order(rows, -F.coalesce("doc_id", F.lit(-(2**63) + 1)), sides=[ABOVE], ties=["text"], ring=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, side in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                hashes = PrefixHashes(words.codes(text))
                mark = hashes.fingerprint()
                if last is not None:
                    out.append(edit(*last, hashes, mark))
                last = None if side == ABOVE else (doc_id, hashes, mark)
            yield pa.RecordBatch.from_pylist(out, schema)

    def edit(doc_id: int, own: PrefixHashes, mark: str, following: PrefixHashes, next_mark: str) -> dict:
        n = len(own.points)
        edited = own.spliced(n - n // 3, following.points[: n // 3])
        edited_mark = edited.fingerprint()
        text = edited.points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        return {
            "doc_id": doc_id, "n_chars": n, "edited_sha256": hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": mark, "edited_fingerprint": edited_mark, "near_edited": likeness(mark, edited_mark),
            "near_next": likeness(mark, next_mark), "common_start": own.common_extension(0, edited, 0),
        }

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("common_start", pa.int64()),
    ])
    found = dealt.select("doc_id", "text", "_side").mapInArrow(compare, EDITED)
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))
