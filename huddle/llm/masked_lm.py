"""Scoring documents by masked pseudo-likelihood.

A small network sees the two words on either side of a hidden word and predicts
that word; summing the log-probabilities over every position of a text scores
it from both sides at once. The probabilities of all words in one place add up
to 1.

The vocabulary is a table of every word of the corpus with its count. Words
with at least 2**-13 of all occurrences (so at most 8,192) have a number of
their own. The others share 256 numbers by their hash, and a shared number's
probability goes to its words by their counts. The network predicts a number in
two steps, its class and then its place there, and the context decides both.

Counts of words with at least 2**-22 of all occurrences (at most some four
million) go to the tasks. The words of a document that are rarer still are
joined with the table; none of them is frequent enough to make a hot key.

Training is data-parallel: each task trains a copy of the network on its part
of the documents, and the copies are averaged, weighted by the words they saw.
Each round hides other words, and all rounds together hide every word once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm import words
from huddle.llm.columns import slices, summed, texts_function
from huddle.session import ensure_checkpoint_dir

OWN_NUMBER = 2.0**-13
SENT_TO_TASKS = 2.0**-22
SHARED_BITS = 8
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
BATCH = 8192
COUNTED_AT_ONCE = 1 << 20


def find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def shared_slot(hashes: np.ndarray) -> np.ndarray:
    """Which of the shared numbers a word has, if it has none of its own."""
    return (hashes >> np.uint64(64 - SHARED_BITS)).astype(np.int64)


@dataclass
class Vocabulary:
    """Word numbers from 1, by falling count; 0 stands for beyond the text.

    common: hashes of the words with their own number, sorted, and their numbers.
    known: hashes of other words whose counts are at hand, sorted, and the logarithms of these counts.
    slots: the shared numbers, and the logarithm of one more than the count of their words (the one is for unseen words).
    counts: how often each number occurs, from number 1 on.
    table: ``word, n`` of the words whose counts are not at hand.
    """

    common: np.ndarray
    common_numbers: np.ndarray
    known: np.ndarray
    known_logs: np.ndarray
    slot_numbers: np.ndarray
    slot_logs: np.ndarray
    counts: np.ndarray
    table: DataFrame | None = None

    @staticmethod
    def build(hashes: np.ndarray, n: np.ndarray, total: int, slot_counts: np.ndarray, table: DataFrame | None = None) -> Vocabulary:
        """From the words sent to tasks, the size of the corpus and the count of all words in each shared slot."""
        order = np.argsort(hashes)
        hashes, n = hashes[order], n[order]
        own = n >= total * OWN_NUMBER
        counts = np.concatenate([n[own], slot_counts]).astype(np.float64)
        by_count = np.argsort(-counts, kind="stable")
        numbers = np.empty(len(counts), np.int64)
        numbers[by_count] = np.arange(1, len(counts) + 1)
        k = int(own.sum())
        return Vocabulary(
            hashes[own], numbers[:k], hashes[~own], np.log(n[~own]), numbers[k:], np.log(slot_counts + 1.0), counts[by_count], table,
        )

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, and whether it is the word's own."""
        at, own = find(self.common, hashes)
        found = self.slot_numbers[shared_slot(hashes)]
        found[own] = self.common_numbers[at[own]]
        return found, own

    def shares(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words with a shared number: the log-probability among its words, and whether the count is known.

        Where it isn't, the count is taken as 1; the logarithm of the true one must be added.
        """
        at, known = find(self.known, hashes)
        logs = -self.slot_logs[shared_slot(hashes)]
        logs[known] += self.known_logs[at[known]]
        return logs, known


def fit_vocabulary(docs: DataFrame) -> Vocabulary:
    """The vocabulary of all of ``docs.text``."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.record_batch({"word": pa.array(found.view(np.int64)), "n": pa.array(n.astype(np.int64))})

        for batch in batches:
            for texts in slices(batch.column(0)):
                waiting.append(np.concatenate([words.word_hashes(t) for t in texts]))
                if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
                    yield counted()
        if waiting:
            yield counted()

    ensure_checkpoint_dir(docs.sparkSession)
    table = docs.select("text").mapInArrow(of_task, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sent = table.where(F.col("n") >= total * SENT_TO_TASKS).toArrow()
    slot_counts = np.zeros(1 << SHARED_BITS)
    slot = F.shiftrightunsigned("word", 64 - SHARED_BITS)
    for s, n in table.where(F.col("n") < total * OWN_NUMBER).groupBy(slot).agg(F.sum("n")).collect():
        slot_counts[s] = n
    hashes, n = (sent[c].to_numpy() for c in ("word", "n"))
    return Vocabulary.build(hashes.view(np.uint64), n, total, slot_counts, table.where(F.col("n") < total * SENT_TO_TASKS))


def contexts(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers around each position of texts that stand one after another; ``sizes`` are their lengths."""
    at = np.arange(len(numbers)) + 2 * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    padded = np.zeros(len(numbers) + 2 * len(sizes) + 2, np.int64)
    padded[at] = numbers
    return np.stack([padded[at + o] for o in OFFSETS], axis=1)


def hidden_places(numbers: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The positions that round ``turn`` of ``rounds`` predicts: each position has one round."""
    drawn = words.mix(numbers.astype(np.uint64) * np.uint64(1 << 32) + np.arange(len(numbers), dtype=np.uint64))
    return np.flatnonzero(drawn % np.uint64(rounds) == turn)


def softmax(weights: np.ndarray, bias: np.ndarray, h: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of each column's chosen row; all rows' probabilities before division, and the divisors."""
    scores = weights @ h.T + bias[:, None]
    scores -= scores.max(axis=0)
    picked = scores[chosen, np.arange(len(h))]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    return picked - np.log(total), scores, total


@dataclass
class WindowNetwork:
    """inputs: a vector for each offset and number; classes and places: from the hidden layer to classes and to numbers.

    starts: the first number of each class, and one more than the last number.
    """

    inputs: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    places: np.ndarray
    place_bias: np.ndarray
    starts: np.ndarray
    class_of: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.class_of = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @staticmethod
    def start(counts: np.ndarray) -> WindowNetwork:
        """An untrained network, which predicts every number by its count; classes have about equal counts."""
        smooth = counts + 1.0
        middle = (np.cumsum(smooth) - smooth / 2) / smooth.sum()
        _, starts = np.unique((middle * np.ceil(np.sqrt(len(counts)))).astype(np.int64), return_index=True)
        rng = np.random.default_rng(3)
        return WindowNetwork(
            rng.normal(0, 0.1, (len(OFFSETS), len(counts) + 1, WIDTH)).astype(np.float32), np.zeros(WIDTH, np.float32),
            np.zeros((len(starts), WIDTH), np.float32), np.log(np.add.reduceat(smooth, starts) / smooth.sum()).astype(np.float32),
            np.zeros((len(counts), WIDTH), np.float32), np.log(smooth / smooth.sum()).astype(np.float32), np.append(starts, len(counts)),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.hidden, self.classes, self.class_bias, self.places, self.place_bias]

    def flat(self) -> np.ndarray:
        """All parameters, end to end."""
        return np.concatenate([p.ravel() for p in self.parameters()])

    def replaced(self, flat: np.ndarray) -> WindowNetwork:
        """The same network with other parameters, given end to end."""
        ends = np.cumsum([p.size for p in self.parameters()])[:-1]
        new = [f.reshape(p.shape).astype(np.float32) for f, p in zip(np.split(flat, ends), self.parameters(), strict=True)]
        return WindowNetwork(*new, self.starts)

    def visit(self, around: np.ndarray, numbers: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each number, given those around it; with a ``rate``, also one step of gradient descent."""
        order = np.argsort(numbers.astype(np.uint16), kind="stable")  # a radix sort; there are fewer than 2**16 numbers
        around, places = around[order], numbers[order] - 1
        chosen = self.class_of[places]
        h = np.tanh(self.hidden + sum(table.take(around[:, o], axis=0) for o, table in enumerate(self.inputs)))
        back = np.zeros_like(h)

        def level(weights: np.ndarray, bias: np.ndarray, rows: slice, target: np.ndarray) -> np.ndarray:
            logs, error, total = softmax(weights, bias, h[rows], target)
            if rate:
                error /= total
                error[target, np.arange(len(target))] -= 1
                back[rows] += error.T @ weights
                step = np.float32(rate / np.sqrt(len(target)))
                weights -= step * (error @ h[rows])
                bias -= step * error.sum(axis=1)
            return logs

        logs = level(self.classes, self.class_bias, slice(None), chosen)
        edges = np.searchsorted(chosen, np.arange(len(self.starts)))
        for c in np.flatnonzero(np.diff(edges)):
            low, high = self.starts[c], self.starts[c + 1]
            if high - low > 1:
                rows = slice(edges[c], edges[c + 1])
                logs[rows] += level(self.places[low:high], self.place_bias[low:high], rows, places[rows] - low)
        if rate:
            back *= 1 - h * h
            self.hidden -= np.float32(rate / len(h)) * back.sum(axis=0)
            for o, table in enumerate(self.inputs):
                cells = (around[:, o, None] * WIDTH + np.arange(WIDTH)).ravel()
                times = np.sqrt(np.maximum(np.bincount(around[:, o], minlength=len(table)), 1))
                table -= (rate * np.bincount(cells, back.ravel(), table.size).reshape(table.shape) / times[:, None]).astype(np.float32)
        found = np.empty(len(order))
        found[order] = logs
        return found

    def log_probabilities(self, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-probability of every number of texts that stand one after another."""
        around = contexts(numbers, sizes)
        parts = [self.visit(around[i : i + 2 * BATCH], numbers[i : i + 2 * BATCH]) for i in range(0, len(numbers), 2 * BATCH)]
        return np.concatenate([np.zeros(0), *parts])


@dataclass
class MaskedModel:
    vocabulary: Vocabulary
    network: WindowNetwork

    def column(self, text: Column) -> Column:
        """struct<n_tokens long, log_likelihood double, rare array<long>> of a text.

        ``rare`` are the words whose counts the model doesn't hold; the
        logarithms of their counts are still to be added. 0, 0 and null for null
        and for texts without a word.
        """
        v = self.vocabulary
        vocabulary = Vocabulary(v.common, v.common_numbers, v.known, v.known_logs, v.slot_numbers, v.slot_logs, v.counts)
        network = self.network

        def build() -> Callable[[list[str | None]], list[tuple]]:
            def score(texts: list[str | None]) -> list[tuple]:
                each = [words.word_hashes(t) for t in texts]
                sizes, hashes = np.array([len(h) for h in each]), np.concatenate(each)
                numbers, own = vocabulary.numbers(hashes)
                logs = network.log_probabilities(numbers, sizes)
                shared = np.flatnonzero(~own)
                among, known = vocabulary.shares(hashes[shared])
                logs[shared] += among
                text_of = np.repeat(np.arange(len(texts)), sizes)
                rare = shared[~known]
                parts = np.split(hashes[rare].view(np.int64), np.searchsorted(text_of[rare], np.arange(1, len(texts))))
                return list(zip(sizes.tolist(), np.bincount(text_of, logs, len(texts)).tolist(), [p if len(p) else None for p in parts], strict=True))

            return score

        return texts_function(build, "n_tokens long, log_likelihood double, rare array<long>")(text)


def train_model(docs: DataFrame, rounds: int = 2, rate: float = 0.1) -> MaskedModel:
    """A model trained on every document of ``docs`` (``text``); ``rounds`` times the tasks' copies are averaged.

    How documents are split over tasks changes the result a little. An empty
    table gives an untrained network.
    """
    vocabulary = fit_vocabulary(docs)
    network = WindowNetwork.start(vocabulary.counts)
    common, numbers, slots = vocabulary.common, vocabulary.common_numbers, vocabulary.slot_numbers
    for turn in range(rounds):

        def of_task(batches: Iterator[pa.RecordBatch], begun: WindowNetwork = network, turn: int = turn) -> np.ndarray | None:
            own, seen = begun.replaced(begun.flat()), 0
            small = Vocabulary(common, numbers, *[np.zeros(0)] * 2, slots, *[np.zeros(0)] * 2)
            for batch in batches:
                for texts in slices(batch.column(0)):
                    each = [words.word_hashes(t) for t in texts]
                    found, _ = small.numbers(np.concatenate(each))
                    at = hidden_places(found, turn, rounds)
                    around = contexts(found, np.array([len(h) for h in each]))[at]
                    for i in range(0, len(at), BATCH):
                        own.visit(around[i : i + BATCH], found[at[i : i + BATCH]], rate)
                    seen += len(at)
            return np.append(own.flat() * np.float32(seen), np.float32(seen)) if seen else None

        total = summed(docs.select("text"), of_task, reducers=8)
        if not len(total):
            break
        network = network.replaced(total[:-1] / total[-1])
    return MaskedModel(vocabulary, network)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, per_token`` of every document; per_token is null without a word.

    Repeated rows and null ids keep a row each. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scored = docs.select("doc_id", model.column(F.col("text")).alias("s")).select("doc_id", "s.*")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # saved, so that rows keep their numbers
    counts = model.vocabulary.table.where("n > 1")
    added = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(F.log("n")).alias("added"))
    whole = scored.join(added, "row", "left").withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("added", F.lit(0.0)))
    per_token = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    return whole.select("doc_id", "n_tokens", "log_likelihood", per_token.alias("per_token"))
