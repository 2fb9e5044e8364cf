"""Licence notices in documents, found with Spark's built-in functions alone.

A document's passages (the whole text, its paragraphs, lines and sentences) are
normalised and compared with licence templates by the Dice coefficient of their
sets of word pairs. Two cheap tests that can't lose a match come first. A
passage similar enough to a template holds most of its word pairs, so it holds
at least one of a few chosen words of it; and the two sets must be of similar
size. For long licence texts such words would be everyday ones, so their size
alone decides.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.licence_templates import TEMPLATES

LONG = 400  # templates of more word pairs are found by size alone


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _pairs(text: str) -> set[str]:
    w = _words(text)
    return {f"{a} {b}" for a, b in zip(w, w[1:], strict=False)}


def _least_length(template: str, similarity: float) -> int:
    """Characters that a passage has at least if it reaches ``similarity``: the first words of the pairs it must share, and a space each."""
    lengths = sorted(p.index(" ") + 1 for p in _pairs(template))
    return sum(lengths[: ceil(similarity / (2 - similarity) * len(lengths) - 1e-9)])


def cue_words(templates: Sequence[tuple[str, str]], similarity: float) -> list[str]:
    """Words of which every passage that reaches ``similarity`` with a template holds at least one.

    Such a passage shares at least ``s / (2 - s)`` of the template's pairs. So it
    can't avoid a set of words that together touch more pairs than the rest.
    Words that many templates use are taken first, the common English ones last.
    """
    common = {"the", "of", "to", "and", "a", "is", "this", "in", "or", "be", "that", "under", "with", "as", "are", "by", "it", "you", "at", "an"}
    uses = {w: sum(w in _words(t) for _, t in templates) for _, t in templates for w in _words(t)}
    cues: list[str] = []
    for _, text in templates:
        pairs = _pairs(text)
        avoidable = len(pairs) - ceil(similarity / (2 - similarity) * len(pairs) - 1e-9)
        touched = {p for p in pairs if set(p.split()) & set(cues)}
        while len(touched) <= avoidable:
            left = {w for p in pairs - touched for w in p.split()} - set(cues)
            best = max(left, key=lambda w: (w not in common, len(w) > 2, uses[w], sum(w in p.split() for p in pairs - touched), w))
            cues.append(best)
            touched |= {p for p in pairs if best in p.split()}
    return cues


def licence_matches(text: Column, similarity: float = 0.8, templates: Sequence[tuple[str, str]] = TEMPLATES) -> Column:
    """array<struct<dice double, licence string, passage string>>: the best template of each passage that reaches ``similarity``.

    Passages are in normal form (lower case, words parted by one space) and each
    counts once. Null and empty texts have no matches.
    """
    sizes = [len(_pairs(t)) for _, t in templates]
    ratio = (2 - similarity) / similarity
    cues = "|".join(sorted(cue_words([t for t, n in zip(templates, sizes, strict=True) if n <= LONG], similarity))) or "(?!)"
    least = min((_least_length(t, similarity) for (_, t), n in zip(templates, sizes, strict=True) if n > LONG), default=(1 << 31) - 1)
    has_cue = rf"(?i)(?<![\p{{L}}\p{{N}}])({cues})(?![\p{{L}}\p{{N}}])"
    known = F.array(*[
        F.struct(F.lit(name).alias("licence"), F.lit(len(p)).alias("n"), F.split(F.lit("|".join(sorted(p))), r"\|").alias("pairs"))
        for name, p in ((name, _pairs(t)) for name, t in templates)
    ])

    def may_match(p: Column) -> Column:
        return p.rlike(has_cue) | (F.length(p) >= least)

    cut = F.concat(F.array(text), *[F.split(text, p) for p in (r"\n\s*\n", r"\n", r"(?<=[.!?;:])\s+")])
    passages = F.filter(F.array_distinct(cut), may_match)
    plain = F.array_distinct(F.transform(passages, lambda p: F.trim(F.regexp_replace(F.lower(p), r"[^\p{L}\p{N}]+", " "))))

    def pairs_of(passage: Column) -> Column:
        w = F.split(passage, " ")
        return F.struct(passage.alias("passage"), F.array_distinct(
            F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))).alias("pairs"))

    def best(p: Column) -> Column:
        n = F.size(p["pairs"])
        near = F.filter(known, lambda t: (t["n"] <= n * ratio + 1e-9) & (n <= t["n"] * ratio + 1e-9))
        scored = F.transform(near, lambda t: F.struct(
            (2.0 * F.size(F.array_intersect(p["pairs"], t["pairs"])) / (t["n"] + n)).alias("dice"), t["licence"].alias("licence"), p["passage"].alias("passage")))
        return F.array_max(scored)

    # A passage of too few words is out before its pairs are made; repeats make sets smaller, so long ones stay.
    long_enough = F.filter(plain, lambda p: F.size(F.split(p, " ")) - 1 >= min(sizes) / ratio - 1e-9)
    found = F.filter(F.transform(F.transform(long_enough, pairs_of), best), lambda m: m["dice"] >= similarity - 1e-9)
    none = F.array().cast("array<struct<dice:double,licence:string,passage:string>>")
    return F.when(F.coalesce(may_match(text), F.lit(False)), found).otherwise(none)


def scan_licences(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_notices, licences, licence, dice, notices`` of every document (``doc_id, text``; other columns are ignored).

    licences: the distinct licences found, sorted; licence and dice: the
    best match (null without one); notices: all matches with their passages.
    """
    found = docs.select("doc_id", licence_matches(F.col("text"), similarity).alias("notices"))
    # The BSD licences open with the same words; the third clause tells which it is.
    third = F.array_contains("notices.licence", "BSD-3-Clause")
    named = F.transform("notices", lambda m: F.when(m["licence"] == "BSD-2-Clause", m.withField("licence", F.lit("BSD-3-Clause"))).otherwise(m))
    found = found.select("doc_id", F.when(third, named).otherwise(F.col("notices")).alias("notices"))
    best = F.array_max("notices")
    return found.select(
        "doc_id", F.size("notices").alias("n_notices"), F.array_sort(F.array_distinct(F.col("notices.licence"))).alias("licences"),
        best["licence"].alias("licence"), best["dice"].alias("dice"), "notices",
    )
