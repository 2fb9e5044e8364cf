"""Pickups from two streams, and score percentiles for ranges of weeks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from huddle.operators import trends as T
from huddle.schemas import ROSTER_ENTRIES, ROSTER_MOVES
from huddle.streaming import league as SL


def at(day):
    return dt.datetime(2021, 10, day, tzinfo=dt.timezone.utc)


def move(txn, player, team, status="EXECUTED"):
    return (txn, 7, 2021, 5, at(4), "WAIVER", status, [("DROP", 99, team, None), ("ADD", player, None, team), ("ADD", None, None, team)])


def entry(player, team, points, day, slot=2, week=5):
    return (7, 2021, week, team, player, "Player", "RB", slot, None, None, points, None, None, None, at(day))


@pytest.mark.parametrize("within", [None, "30 days"])
def test_either_side_can_come_first_and_corrections_replace(spark, tmp_path, within):
    folders = [str(tmp_path / n) for n in ("moves", "entries", "table", "checkpoint")]
    steps = [
        ([move(1, 10, 1), move(4, 13, 1, "CANCELED")], [entry(11, 2, 8.0, 6), entry(12, 1, 3.0, 6), entry(13, 1, 9.0, 6)]),
        ([move(2, 11, 2), move(3, 12, 2)], [entry(10, 1, 5.0, 7), entry(10, 1, 4.0, 6, 20), entry(10, 1, 50.0, 9, week=6)]),
        ([move(1, 10, 1)], [entry(11, 2, None, 8, 20), entry(10, 1, 5.0, 7)]),
    ]
    for moves, entries in steps:
        for rows, schema, folder in ((moves, ROSTER_MOVES, folders[0]), (entries, ROSTER_ENTRIES, folders[1])):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        SL.start_pickups(spark, *folders, within=within, state_partitions=2).awaitTermination()
    found = sorted(map(tuple, SL.stream_pickups(spark, folders[2]).collect()))
    assert found == [(1, 2, 7, 2021, 5, 1, 10, 2, 5.0), (2, 2, 7, 2021, 5, 2, 11, 20, None)]
    # Without a limit in time every row stays, so rows are kept as files and not as streaming state.
    assert (tmp_path / "checkpoint" / "state").exists() == (within is not None)


def test_new_arrivals_only_read_their_own_weeks(spark, tmp_path):
    folders = [str(tmp_path / n) for n in ("moves", "entries", "table", "checkpoint")]
    steps = [([], [entry(10, 1, 50.0, 6, week=4), entry(10, 1, 5.0, 6)]), ([move(1, 10, 1)], [entry(10, 1, 6.0, 7)])]
    for step, (moves, entries) in enumerate(steps):
        for rows, schema, folder in ((moves, ROSTER_MOVES, folders[0]), (entries, ROSTER_ENTRIES, folders[1])):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        SL.start_pickups(spark, *folders).awaitTermination()
        if step == 0:
            # Made up for the test: a file that can't be read, so reading week 4 again would fail.
            (tmp_path / "table" / "arrived" / "batch=0" / "side=roster" / "season=2021" / "week=4" / "part-damaged.parquet").write_text("not a table")
    assert [tuple(r) for r in SL.stream_pickups(spark, folders[2]).collect()] == [(1, 2, 7, 2021, 5, 1, 10, 2, 6.0)]


def test_ranges_come_from_weekly_summaries(spark):
    r = random.Random(6)
    scores = {w: [round(r.gauss(12, 6), 2) for _ in range(n)] for w, n in {1: 4000, 2: 1, 4: 9000, 5: 3000}.items()}
    rows = [(2021, w, "RB", p, 2) for w, some in scores.items() for p in some] + [(2021, 3, "RB", None, 2), (2021, 3, "RB", 99.0, 20), (2021, 6, "RB", 99.0, 21)]
    summaries = T.position_summaries(spark.createDataFrame(rows, "season int, week int, position string, points double, slot_id int").repartition(5))
    found = T.position_score_ranges(summaries).collect()
    assert {(x.from_week, x.to_week) for x in found} == {(a, b) for a in scores for b in scores if a <= b}
    for x in found:
        group = sorted(p for w, some in scores.items() if x.from_week <= w <= x.to_week for p in some)
        assert x.n == len(group)
        for share, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), (x.p10, x.p25, x.p50, x.p75, x.p90), strict=True):
            ranks = [i for i, p in enumerate(group, 1) if p == value]
            assert ranks[0] - max(1, 0.01 * x.n) <= share * x.n <= ranks[-1] + max(1, 0.01 * x.n)
