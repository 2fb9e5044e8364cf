"""Draft-board queries: SQL agreement, an all-pairs fuzzy link and the board's laws.

The fuzzy link is checked against a plain all-pairs computation with a Jaro
similarity written here from its textbook definition, so the pruning done by
the Spark job is tested rather than assumed.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

import compare as C
from conftest import data_dir
from huddle.functions.jaro import with_jaro_similarity

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = data_dir(request.param)
    return root, C.duck(root)


def textbook_jaro(s1: str, s2: str) -> float:
    if not s1 and not s2:
        return 1.0
    if not s1 or not s2:
        return 0.0
    reach = max(len(s1), len(s2)) // 2 - 1
    taken = set()
    hits1 = []
    for i, c in enumerate(s1):
        lo, hi = max(0, i - reach), min(len(s2) - 1, i + reach)
        for j in range(lo, hi + 1):
            if j not in taken and s2[j] == c:
                taken.add(j)
                hits1.append(c)
                break
    if not hits1:
        return 0.0
    hits2 = [s2[j] for j in sorted(taken)]
    half = sum(a != b for a, b in zip(hits1, hits2)) // 2
    m = len(hits1)
    return (m / len(s1) + m / len(s2) + (m - half) / m) / 3


@pytest.mark.parametrize(
    "a,b,distance",
    [("MARTHA", "MARHTA", 0.0556), ("DIXON", "DICKSONX", 0.2333), ("", "", 0.0), ("A", "", 1.0),
     ("José Núñez", "José Núñez", 0.0), ("AB", "BA", 1.0)],
)
def test_jaro_distance_examples(spark, a, b, distance):
    row = with_jaro_similarity(spark.createDataFrame([(a, b)], "a string, b string"), "a", "b", "s").first()
    assert round(1 - row.s, 4) == distance
    assert round(1 - textbook_jaro(a, b), 4) == distance


def test_jaro_expression_equals_textbook_on_random_names(spark):
    import random

    rnd = random.Random(3)
    alpha = "abcAB éü -'."
    pairs = [("".join(rnd.choice(alpha) for _ in range(rnd.randint(0, 12))),
              "".join(rnd.choice(alpha) for _ in range(rnd.randint(0, 12)))) for _ in range(2000)]
    got = with_jaro_similarity(spark.createDataFrame(pairs, "a string, b string"), "a", "b", "s").collect()
    assert all(abs(r.s - textbook_jaro(r.a, r.b)) < 1e-12 for r in got)


def _surname(n: str):
    m = re.match(r"^[^\W_]*[\W_]+(.*)$", n, re.S)
    return m.group(1) if m else None


def all_pairs_fuzzy(prefix_rows):
    left = [r for r in prefix_rows if r.side == "left"]
    right = defaultdict(list)
    for r in prefix_rows:
        if r.side == "right":
            right[r.season].append(r)
    out = []
    for lr in left:
        sims = [(round(textbook_jaro(lr.full_name, rr.rank_name), 12), rr) for rr in right[lr.season]]
        if not sims:
            continue
        best = max(s for s, _ in sims)
        for s, rr in sims:
            sl, sr = _surname(lr.full_name), _surname(rr.rank_name)
            if s == best and lr.full_name[:4] == rr.rank_name[:4] and sl is not None and sr is not None \
                    and sl[:2] == sr[:2]:
                out.append((lr.season, lr.player_id, lr.full_name, rr.rank_name, rr.rank, rr.tier, round(1 - s, 9)))
    return out
