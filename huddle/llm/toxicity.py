"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features of a text are its words, word beginnings, pairs of neighbouring words
and pairs with one word between them, each hashed to one of a million numbers
and counted once. The L1 penalty leaves few of them with a weight, so the
model that is sent to every task is small.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm import words
from huddle.llm.columns import held_out, share_of, text_function
from huddle.llm.linear import Rates, train

BUCKETS = 1 << 20
STEM = 4  # letters of a word's beginning; catches inflected forms


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text, with repeats."""
    points = words.codes((text or "").lower())
    starts, ends = words.spans(points, words.letters_and_digits())
    w = words.span_hashes(points, starts, ends)
    stems = words.span_hashes(points, starts, np.minimum(ends, starts + STEM))
    kinds = [w, stems + np.uint64(1), w[:-1] * np.uint64(3) + w[1:], w[:-2] * np.uint64(5) + w[2:]]
    return (words.mix(np.concatenate(kinds)) >> np.uint64(44)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """at, weights: the features with a weight, and these."""

    at: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str | None], tuple[float]]:
        dense = np.zeros(BUCKETS, np.float32)
        dense[self.at] = self.weights

        def score(text: str | None) -> tuple[float]:
            found = features(text)
            found = np.unique(found[dense[found] != 0])
            return (float(1 / (1 + np.exp(-np.clip(self.bias + float(dense[found].sum()), -40, 40)))),)

        return score

    def column(self, text: Column) -> Column:
        """The score of a text, 0 to 1; a text without words gets that of the share of toxic labels alone."""
        return text_function(self.scorer, "score double")(text)["score"]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000, rates: Rates | None = None, passes: int = 4) -> ToxicityModel:
    """Learns ``labels.toxic`` (``doc_id, toxic``) from the text of the labelled documents.

    Documents that :func:`held_out` keeps for testing and null labels are left
    out; of several labels of a document the highest counts. ``per_label``
    bounds the sample: about so many documents with either label, chosen by a
    hash of their id. The bias is corrected for the labels' true shares.
    Without labelled documents every score is 0.5.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("y"))
    sizes = {r.y: r["n"] for r in usable.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = F.lit(False)
    for y, n in sizes.items():
        chosen |= (F.col("y") == y) & (share_of(F.col("doc_id"), 13) < per_label / n)

    def unique() -> Callable[[str | None], tuple[bytes]]:
        return lambda t: (np.unique(features(t)).tobytes(),)

    # About 2 * per_label rows of two numbers, whatever the size of the tables: small enough to broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(usable.where(chosen)), "doc_id")
    sample = sample.select("doc_id", "y", text_function(unique, "at binary")(F.col("text"))["at"].alias("at")).collect()
    if not sample:
        return ToxicityModel(np.zeros(0, int), np.zeros(0), 0.0)
    sample.sort(key=lambda r: (r.doc_id, r["at"]))
    rows = [np.frombuffer(r["at"], np.int32) for r in sample]
    y = np.array([r.y for r in sample], int)
    w, b = train([(r, np.ones(len(r))) for r in rows], y, BUCKETS, 2, rates or Rates(alpha=1.0, l1=3.0, l2=0.0), passes)
    shares = np.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)) - np.log((np.sum(y == 1) + 1) / (np.sum(y == 0) + 1))
    w = w[:, 1] - w[:, 0]
    at = np.flatnonzero(w)
    return ToxicityModel(at, w[at].astype(np.float32), float(b[1] - b[0] + shares))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; other columns of ``docs`` are ignored."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below 0.5."""
    return docs.where(model.column(docs["text"]) < 0.5)
