"""Numbering and ranks over a group far larger than any one task's share."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from huddle.functions.groups import number_by_id, number_within, rank_within, spread, with_group_stats


def _rows():
    rnd = random.Random(7)
    rows = [(1, i, float(rnd.randint(0, 40))) for i in range(3000)]          # one hot group with many ties
    rows += [(g, i, float(rnd.randint(0, 5))) for g in range(2, 40) for i in range(rnd.randint(1, 6))]
    rows += [(1, 5000, None), (3, 5001, None)]                                # unranked rows
    return rows


def test_number_and_rank_match_a_plain_sort(spark):
    df = spark.createDataFrame(_rows(), "g int, id int, v double").repartition(8)
    numbered = number_within(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], "n")
    ranked = rank_within(numbered, ["g"], "v", "r", tiebreak=["id"])
    got = {(r.g, r.id): (r.n, r.r) for r in ranked.collect()}
    assert len(got) == len(_rows())
    by_group = {}
    for g, i, v in _rows():
        by_group.setdefault(g, []).append((i, v))
    for g, members in by_group.items():
        order = sorted(members, key=lambda m: (m[1] is None, -(m[1] or 0), m[0]))
        for pos, (i, v) in enumerate(order, start=1):
            better = sum(1 for _, w in members if w is not None and v is not None and w > v)
            assert got[(g, i)] == (pos, None if v is None else better + 1)


def test_group_stats_equal_per_group_values(spark):
    df = spark.createDataFrame(_rows(), "g int, id int, v double")
    out = with_group_stats(df, ["g"], mean=F.avg("v"), n=F.count(F.lit(1))).collect()
    sums, counts, sizes = {}, {}, {}
    for g, _, v in _rows():
        sizes[g] = sizes.get(g, 0) + 1
        if v is not None:
            sums[g] = sums.get(g, 0.0) + v
            counts[g] = counts.get(g, 0) + 1
    for r in out:
        assert r.n == sizes[r.g]
        assert abs(r.mean - sums[r.g] / counts[r.g]) < 1e-9


def test_numbering_by_id_spans_tasks(spark):
    ids = {1: random.Random(3).sample(range(-500, 50_000), 4000), 2: [7], 3: [8191, 8192, 16384]}
    df = spark.createDataFrame([(g, i) for g, some in ids.items() for i in some], "g int, id long")
    got = {(r.g, r.id): r.n for r in number_by_id(df, ["g"], "id", "n", span=1000).collect()}
    assert got == {(g, i): n for g, some in ids.items() for n, i in enumerate(sorted(some), 1)}


def test_tasks_are_sized_by_rows(spark):
    df = spark.range(1000).select((F.col("id") % 100).alias("team"), "id")
    for rows, tasks in ((20_000_000, 81), (100_000_000, 200)):
        dealt = spread(df, ["team"], rows).groupBy("team", "id").count()
        assert dealt.rdd.getNumPartitions() == tasks and dealt.count() == 1000
