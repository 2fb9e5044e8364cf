"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

Each rule rejects a document when a measure passes a cutoff. Cutoffs are tried
from lenient to strict on the labelled documents of a stratum (a language). A
cutoff is allowed while the exact binomial (Clopper-Pearson) upper bound of its
share of rejected good documents stays within the rule's part of the limit.
Strata and rules share the error probability (Bonferroni); cutoffs of one rule
are tested in a fixed order that stops at the first failure, which needs no
further correction.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import lgamma

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm import words
from huddle.llm.columns import text_function
from huddle.session import ensure_checkpoint_dir

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

#: Measure (higher is worse; null for a text without words) and cutoffs from lenient to strict.
RULES: dict[str, tuple[Column | str, tuple[float, ...]]] = {
    "symbols per word": ("try_divide(n_symbols, n_words)", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1)),
    "long words": ("try_divide(word_chars, n_words)", (30.0, 20.0, 15.0, 12.0, 10.0, 9.0)),
    "short words": ("try_divide(n_words, word_chars)", (0.8, 0.6, 0.5, 0.4, 0.33)),
    "repeated lines": ("try_divide(n_dup_lines, n_lines)", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)),
}


def repeated_words(hashes: np.ndarray, size: int = 5) -> int:
    """How many words lie in a window of ``size`` words that the text has more than once."""
    found = words.windows(hashes, size)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(found, twice))
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def _measurer() -> Callable[[str | None], tuple]:
    spaces = SPACES.decode()

    def measure(text: str | None) -> tuple:
        text = text or ""
        data = text.encode("utf-8", "surrogatepass")
        hashes = words.word_hashes(text, words.not_ascii_space())
        lines = [x for x in text.split("\n") if x.strip(spaces)]
        n_spaces = len(data) - len(data.translate(None, SPACES))
        n_symbols = len(data) - len(data.translate(None, SYMBOLS))
        return len(hashes), len(text) - n_spaces, n_symbols, len(lines) - len(set(lines)), repeated_words(hashes), len(lines)

    return measure


def measures(text: Column) -> Column:
    """Counts of a text (null: an empty one) as a struct: words, characters in words, symbols, repeats of earlier
    lines, words in repeated five-word windows, lines with a word. Words are parted by ASCII white space."""
    return text_function(_measurer, MEASURES)(text)


def upper_bound(rejected: int, n: int, error: float) -> float:
    """The Clopper-Pearson upper bound of a share, of which ``rejected`` in ``n`` were seen; wrong with probability ``error``."""
    if rejected >= n:
        return 1.0
    k = np.arange(rejected + 1)
    ways = np.array([lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) for i in k])
    low, high = rejected / n, 1.0
    while high - low > 1e-9:
        p = (low + high) / 2
        logs = ways + k * np.log(p) + (n - k) * np.log1p(-p)
        if np.exp(logs.max()) * np.exp(logs - logs.max()).sum() > error:
            low = p
        else:
            high = p
    return high


def choose_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05,
) -> dict[tuple[str, str], float]:
    """The cutoff of each stratum and rule that has one.

    labelled: ``stratum, good`` and the measures of labelled documents that pass
    the base rules. With a probability of ``1 - error``, no stratum loses more
    than ``max_false_rejection`` of its good documents. Of the allowed cutoffs
    the most lenient of those that reject most bad documents is taken; a rule
    that rejects none has no cutoff.
    """
    hits = [
        F.sum(F.when((F.col("good") == good) & (F.expr(measure) > cutoff), 1).otherwise(0)).alias(f"{name}|{i}|{good}")
        for name, (measure, cutoffs) in RULES.items() for i, cutoff in enumerate(cutoffs) for good in (0, 1)
    ]
    strata = labelled.groupBy("stratum").agg(F.sum("good").alias("n"), *hits).collect()
    chosen = {}
    for s in strata:
        for name, (_, cutoffs) in RULES.items():
            best = 0
            for i, cutoff in enumerate(cutoffs):
                bound = upper_bound(s[f"{name}|{i}|1"], s["n"], error / (len(RULES) * len(strata)))
                if bound > max_false_rejection / len(RULES):
                    break
                if s[f"{name}|{i}|0"] > best:
                    best, chosen[s["stratum"], name] = s[f"{name}|{i}|0"], cutoff
    return chosen


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept`` of every document.

    docs: ``doc_id, text, lang``; labels: ``doc_id, quality`` (1: good). A
    document fails the base rules with fewer than 10 words or with over 20 % of
    them in repeated windows; others are kept unless a rule of their language
    rejects them. Languages are the strata, null being one of them. Without
    labels only the base rules hold. Of several labels of a document the lowest
    counts. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), measures(F.col("text")).alias("m"))
    counted = counted.select("doc_id", "stratum", "m.*").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    ).checkpoint()
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).cast("int").alias("good"))
    cutoffs = choose_cutoffs(counted.where("NOT base_failed").join(known, "doc_id"))
    rejected = [
        (F.col("stratum") == stratum) & ~F.col("base_failed") & F.coalesce(F.expr(RULES[name][0]) > cutoff, F.lit(False))
        for (stratum, name), cutoff in cutoffs.items()
    ]
    bad = reduce(Column.__or__, rejected, F.col("base_failed"))
    return counted.withColumn("kept", ~bad).drop("stratum", "n_lines")
