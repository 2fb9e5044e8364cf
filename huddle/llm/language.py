"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over every document one may learn from; the
regression is fitted on a bounded, hash-chosen sample of them, and its
probabilities are made honest by one temperature, fitted on sampled documents
that the regression did not see.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm import words
from huddle.llm.columns import each_text, held_out, share_of, summed, text_function
from huddle.llm.linear import Rates, softmax, train

BUCKETS = 1 << 15
UNKNOWN = "und"


def ngram_counts(text: str | None, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 1 to ``longest`` characters and how often each occurs; all that isn't a letter counts as a space."""
    points = words.codes((text or "").lower())
    points = np.where(words.letters_and_digits()[points], points, 32).astype(np.uint64)
    gram, counts = np.zeros(len(points), np.uint64), np.zeros(BUCKETS, np.int64)
    for n in range(longest):
        if len(points) <= n:
            break
        gram = gram[: len(points) - n] * np.uint64(0x10001F5) + points[n:] + np.uint64(n + 1)
        counts += np.bincount((gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at]


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many documents each hashed n-gram occurs; the last entry is the number of documents."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros(BUCKETS + 1)
        for batch in batches:
            for t in each_text(batch.column(0)):
                found[ngram_counts(t)[0]] += 1
                found[-1] += 1
        return found

    return summed(docs.select(text), of_task)


@dataclass(frozen=True)
class LanguageModel:
    """languages: the learned values, in order; idf: by n-gram; at, weights: the n-grams with a weight, and these."""

    languages: tuple[str, ...]
    idf: np.ndarray
    at: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predictor(self) -> Callable[[str | None], tuple[str, float]]:
        """The function from a text to its language and the calibrated probability of that language."""
        dense = np.zeros((BUCKETS, len(self.languages)))
        dense[self.at] = self.weights

        def predict(text: str | None) -> tuple[str, float]:
            if not self.languages or not any(map(str.isalpha, text or "")):
                return UNKNOWN, 0.0
            at, x = tf_idf(*ngram_counts(text), self.idf)
            p = softmax((x @ dense[at] + self.bias) / self.temperature)
            return self.languages[int(p.argmax())], float(min(1.0, p.max()))

        return predict

    def column(self, text: Column) -> Column:
        """struct<lang string, score double> for a text column: ``und`` and 0 for null and for texts without a letter."""
        return text_function(self.predictor, "lang string, score double")(text)


def tf_idf(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: damped counts times idf, scaled to length 1."""
    x = np.log1p(counts) * idf[at]
    return at, x / max(float(np.sqrt(x @ x)), 1e-12)


def fit_languages(docs: DataFrame, per_language: int = 1500, rates: Rates | None = None, passes: int = 4) -> LanguageModel:
    """Learns from the text and ``lang`` of documents (``doc_id, text, lang``).

    Documents that :func:`held_out` keeps for testing and those without a
    ``lang`` or text are left out. ``per_language`` bounds the sample that the
    regression is fitted on: about so many documents of each language, chosen
    by a hash of their id. Without any such document the model knows no
    language and calls every text ``und``.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    sizes = {r.lang: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros(BUCKETS), np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), 1.0)
    df = document_frequencies(known)
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 1
    chosen = F.lit(False)
    for lang in languages:
        chosen |= (F.col("lang") == lang) & (share_of(F.col("doc_id"), 11) < per_language / sizes[lang])

    def features() -> Callable[[str | None], tuple[bytes, bytes]]:
        return lambda t: tuple(x.astype(np.int32).tobytes() for x in ngram_counts(t))

    sample = known.where(chosen).select("doc_id", "lang", text_function(features, "at binary, n binary")(F.col("text")).alias("f")).collect()
    sample.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.lang, r.f.at))
    rows = [tf_idf(np.frombuffer(r.f["at"], np.int32), np.frombuffer(r.f["n"], np.int32), idf) for r in sample]
    y = np.array([languages.index(r.lang) for r in sample], int)
    check = np.random.default_rng(5).random(len(rows)) < 0.2
    fitted = [i for i in range(len(rows)) if not check[i]] or list(range(len(rows)))
    w, bias = train([rows[i] for i in fitted], y[fitted], BUCKETS, len(languages), rates or Rates(alpha=1.0, l1=0.1, l2=0.01), passes)
    unseen = [i for i in range(len(rows)) if check[i]] or fitted
    logits = np.array([rows[i][1] @ w[rows[i][0]] + bias for i in unseen]).reshape(-1, len(languages))
    at = np.flatnonzero(w.any(axis=1))
    return LanguageModel(languages, idf, at, w[at], bias, temperature(logits, y[unseen]))


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits, from 0.05 to 20, under which the labels are likeliest.

    One label in ``len(labels) + 2`` counts as unsure, so that a small sample
    without mistakes doesn't claim certainty.
    """
    if not len(labels):
        return 1.0
    unsure = 1 / (len(labels) + 2)

    def loss(log_t: float) -> float:
        log_p = np.log(np.maximum(softmax(logits / np.exp(log_t)), 1e-30))
        return -float(((1 - unsure) * log_p[np.arange(len(labels)), labels] + unsure * log_p.mean(axis=1)).mean())

    low, high = np.log(0.05), np.log(20.0)
    while high - low > 1e-3:
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document; other columns of ``docs`` are ignored."""
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column(F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.4) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is known with a probability of ``least`` or more."""
    found = model.column(docs["text"])
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least))
