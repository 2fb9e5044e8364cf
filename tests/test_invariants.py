"""Laws the league tables keep whatever the data: balances, complements, and independence from layout."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import compare as C
from conftest import data_dir
from huddle.operators import draft as D
from huddle.operators import standings as S
from huddle.plans import league as L
from huddle.plans.league import LeagueTables
from huddle.sources.tables import LeagueData

FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_points_scored_and_allowed_balance(spark, folder):
    tg = L.team_games(spark, data_dir(folder))
    rows = tg.groupBy("league_id", "season").agg(
        F.sum(F.col("points_scored").cast("decimal(22,2)")).alias("s"),
        F.sum(F.col("points_allowed").cast("decimal(22,2)")).alias("a"),
    ).collect()
    assert rows and all(r.s == r.a for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_drafted_plus_pickup_is_every_starting_point(spark, folder):
    t = LeagueTables(spark, data_dir(folder))
    drafted = {(r.league_id, r.season, r.team_id): r.drafted_points for r in D.drafted_points(t.starter_sources).collect()}
    starters = t.rosters.filter(F.col("slot_id") != 20).groupBy("league_id", "season", "team_id").agg(
        F.coalesce(F.sum(F.col("points").cast("decimal(22,2)")), F.lit(0)).alias("p")
    )
    total = {(r.league_id, r.season, r.team_id): float(r.p) for r in starters.collect()}
    for r in D.pickup_points(t.starter_sources).collect():
        k = (r.league_id, r.season, r.team_id)
        assert abs(drafted.get(k, 0.0) + r.pickup_points - total.get(k, 0.0)) < 1e-6


@pytest.mark.parametrize("folder", FOLDERS)
def test_running_differences_sum_to_zero_each_week(spark, folder):
    sums = defaultdict(float)
    for r in L.cumulative_vs_mean(spark, data_dir(folder)).collect():
        sums[(r.league_id, r.season, r.week)] += r.diff
    assert sums and all(abs(v) <= 1e-7 for v in sums.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_slot_shares_sum_to_100(spark, folder):
    sums = defaultdict(float)
    for r in L.slot_share(spark, data_dir(folder)).collect():
        if r.share is not None:
            sums[(r.league_id, r.season, r.team_id)] += r.share
    assert sums and all(abs(v - 100.0) < 1e-6 for v in sums.values())


def test_standings_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            t = LeagueTables(spark, root)
            tg = t.team_games.repartition(int(n) * 2)
            df = S.league_standings(tg, t.teams, 10)
            results.append(Counter(C.rows_of_spark(df, df.columns)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


class _WithCopy(LeagueData):
    """The folder's tables plus a second copy of every league under new ids (made up for the test)."""

    SHIFT = 10**12

    def __getattr__(self, table):
        df = super().__getattr__(table)
        if "league_id" not in df.columns:
            return df
        copy = df.withColumn("league_id", F.col("league_id") + self.SHIFT)
        if "matchup_id" in df.columns:
            copy = copy.withColumn("matchup_id", F.col("matchup_id") + self.SHIFT)
        return df.unionByName(copy)


def test_adding_leagues_changes_no_existing_league(spark):
    root = data_dir("odd")
    alone = LeagueTables(spark, root)
    together = LeagueTables(spark, root, raw=_WithCopy(spark, root))
    a = S.league_standings(alone.team_games, alone.teams, 10)
    b = S.league_standings(together.team_games, together.teams, 10)
    cols = a.columns
    base = Counter(C.rows_of_spark(a, cols))
    both = C.rows_of_spark(b, cols)
    assert Counter(r for r in both if r[0] < _WithCopy.SHIFT) == base
    shifted = Counter((r[0] - _WithCopy.SHIFT,) + r[1:] for r in both if r[0] >= _WithCopy.SHIFT)
    assert shifted == base
