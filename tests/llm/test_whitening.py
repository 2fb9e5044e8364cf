"""Whitening against plain linear algebra and exact integers. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from huddle.llm.whitening import fixed_point, whiten


def test_equals_plain_components(spark):
    r = np.random.default_rng(5)
    x = (r.normal(size=(300, 6)) * [90, 50, 30, 20, 9, 4] + 1e6).astype(int).tolist()
    x += [x[0]] * 150  # a third of all rows are copies
    df = spark.createDataFrame(list(enumerate(x)), "id long, x array<long>").withColumns({c: F.lit("x") for c in ("v", "same", "times", "n", "place")})
    found = {(row.id, row.component): row for row in whiten(df, "id", "x", components=4).collect()}
    a, n = np.array(x), len(x)
    variances, directions = np.linalg.eigh(np.cov(a.T, bias=True))
    whitened = (a - a.mean(0)) @ directions[:, ::-1] / np.sqrt(variances[::-1])
    assert len(found) == 4 * n
    for i in range(n):
        for c in range(4):
            row = found[i, c + 1]
            assert math.isclose(abs(row.whitened), abs(whitened[i, c]), abs_tol=1e-7)
            assert row.n == n and int(row.deviation) == int(((n * a[i] - a.sum(0)) ** 2).sum())
    assert math.isclose(found[0, 1].explained, variances[-1] / variances.sum(), rel_tol=1e-9)
    assert found[0, 1].identity_error < 1e-8


def test_sums_stay_exact_beyond_64_bits(spark):
    x = [[2**40, -5], [-(2**40), 6], [3, 7]]
    found = {row.id: int(row.deviation) for row in whiten(spark.createDataFrame(list(enumerate(x)), "id long, x array<long>"), "id", "x").collect()}
    sums = [sum(v) for v in zip(*x, strict=True)]
    assert found == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (None, [2.5, -1.0]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [1.0, -math.inf]), (6, []), (7, [1.0]), (8, [1.0, 2.0]), (8, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "id long, e array<double>").select("id", fixed_point(F.col("e"), 10).alias("x"))
    assert [r.x for r in df.collect()][:7] == [[10, 20], [25, -10], None, None, None, None, []]
    found = whiten(df, "id", "x").collect()  # four rows on one line: one component
    assert sorted((r.id or 0, r.component, r.n) for r in found) == [(0, 1, 4), (1, 1, 4), (8, 1, 4), (8, 1, 4)]
    for nothing in (df.limit(0), df.filter("id = 8"), df.filter("id = 6"), df.filter("id in (2, 3)")):
        assert whiten(nothing, "id", "x").collect() == []
