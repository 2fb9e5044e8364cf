"""Approximate score percentiles: each value's rank lies within the allowed band of the exact rank."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from conftest import data_dir
from huddle.plans import league as L


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_percentile_ranks_within_band(spark, folder):
    root = data_dir(folder)
    scores = defaultdict(list)
    for r in L.team_games(spark, root).select("season", "week", "points_scored").collect():
        scores[(r.season, r.week)].append(r.points_scored)
    got = L.global_score_percentiles(spark, root).collect()
    assert {(r.season, r.week) for r in got} == set(scores)
    for r in got:
        xs = sorted(scores[(r.season, r.week)])
        n = len(xs)
        assert r.n == n
        tol = max(1.0, 0.01 * n)
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect_left(xs, v) + 1, bisect_right(xs, v)
            assert hi >= lo, f"{v} is not one of the scores"
            assert lo <= n * p + tol and hi >= n * p - tol, (r.season, r.week, p, v, lo, hi, n)
