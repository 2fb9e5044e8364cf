"""Other lineup rules against all lineups, and built cases for audits, clinching and corrected scores. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from huddle.operators import audit as A
from huddle.operators import lineups as LU
from huddle.operators import published as P
from huddle.operators import rules as RL
from huddle.operators import standings as S
from huddle.schemas import MATCHUPS

ROSTER = "league_id long, season int, week int, team_id long, player_id long, position string, points double, slot_id int"
DRAFT = "league_id long, season int, team_id long, player_id long"
MOVES = "league_id long, season int, week int, player_id long, from_team_id long, to_team_id long"


def best_of_all(players, places):
    """Tries every way to put players into places; most places filled first, then most points."""
    for n in range(min(len(places), len(players)), 0, -1):
        totals = [
            sum(p[1] for p in some) for some in combinations(players, n)
            if any(all(p[0] in accepted for p, accepted in zip(some, order, strict=True)) for order in permutations(places, n))
        ]
        if totals:
            return max(totals)
    return 0


def test_best_totals_equal_trying_all_lineups(spark):
    rules = {"overlap": (("QB",), ("RB", "WR"), ("WR", "TE"), ("RB", "WR", "TE")), "plain": (("QB",), ("RB",))}
    r, teams = random.Random(4), {}
    for team in range(60):
        teams[team] = [(r.choice(["QB", "RB", "WR", "TE", "K"]), r.choice([-3, 0, 1, 5, 8, 8, 20, 31]) / 4) for _ in range(r.randint(0, 6))]
    rows = [(1, 2021, 1, team, i, *player, 0) for team, players in teams.items() for i, player in enumerate(players)] + [(1, 2021, 1, 99, 1, "RB", None, 0)]
    found = {row.team_id: [float(b) for b in row.best] for row in RL.best_totals(spark.createDataFrame(rows, ROSTER), rules).collect()}
    assert found == {team: [best_of_all(players, places) for places in rules.values()] for team, players in teams.items() if players}


def test_standard_totals_equal_the_optimal_lineup(spark):
    r = random.Random(8)
    rows = [(1, 2021, w, t, i, r.choice(["QB", "RB", "WR", "TE", "K", "DST"]), r.randint(-5, 300) / 10, 20) for w in (1, 2) for t in range(9) for i in range(14)]
    roster = spark.createDataFrame(rows, ROSTER)
    optimal = LU.optimal_lineup(roster).groupBy("week", "team_id").agg(F.round(F.sum("points"), 2).alias("p")).collect()
    standard = RL.best_totals(roster, {"standard": RL.LINEUP_RULES["standard"]}).collect()
    assert {(x.week, x.team_id): x.p for x in optimal} == {(x.week, x.team_id): float(x.best[0]) for x in standard}


def test_replay_counts_games_won_under_each_rule(spark):
    rows = [(1, 2021, 1, 1, 1, "QB", 10.0, 20), (1, 2021, 1, 1, 2, "QB", 9.0, 0), (1, 2021, 1, 2, 3, "QB", 12.0, 0)]
    games = spark.createDataFrame(
        [(1, 2021, 1, 5, 1, 2, "L", "W"), (1, 2021, 2, 6, 1, 2, "W", "L")],
        "league_id long, season int, week int, matchup_id long, home_team_id long, away_team_id long, home_result string, away_result string",
    )
    found = {(r.rule, r.team_id): (r.best_points, r.wins, r.actual_wins) for r in RL.replay_rules(spark.createDataFrame(rows, ROSTER), games).collect()}
    assert found == {
        ("standard", 1): (10.0, 0, 1), ("standard", 2): (12.0, 1, 1), ("superflex", 1): (19.0, 1, 1), ("superflex", 2): (12.0, 0, 1),
        ("mixed", 1): (10.0, 0, 1), ("mixed", 2): (12.0, 1, 1),
    }


def test_audit_rebuilds_rosters_from_draft_and_moves(spark):
    weeks = [(1, 2021, w, t, p, "RB", 1.0, 0) for w, t, p in [(1, 1, 10), (1, 1, 11), (2, 1, 11), (2, 1, 12), (1, 2, 20), (3, 2, 10)]]
    draft = [(1, 2021, 1, 10), (1, 2021, 1, 10), (1, 2021, 2, 20), (1, 2021, 2, None), (1, 2021, None, 30)]
    moves = [(1, 2021, 2, 10, 1, None), (1, 2021, 2, 12, None, 1), (1, 2021, 3, 10, None, 2), (1, 2021, 3, 20, 2, None), (1, 2021, 1, None, None, 1)]
    differences = A.roster_differences(spark.createDataFrame(weeks, ROSTER), spark.createDataFrame(draft, DRAFT), spark.createDataFrame(moves, MOVES))
    assert {(r.week, r.team_id): tuple(r)[4:] for r in A.roster_audit(differences).collect()} == {
        (1, 1): (2, 1, 1, 0, 1), (2, 1): (2, 1, 1, 0, 1), (1, 2): (1, 1, 1, 0, 0), (3, 2): (1, 1, 1, 0, 0),
    }


def test_equal_points_settle_no_playoff_place(spark):
    points = spark.createDataFrame([(1, 2021, t, p) for t, p in enumerate([20, 16, 16, 12, 12, 8])], "league_id long, season int, team_id long, team_points int")
    pairs = [(0, 1), (2, 3), (4, 5)]
    games = [(1, 2021, w, 10 * w + i, a, b) for w in (13, 14, 16) for i, (a, b) in enumerate(pairs)]
    current = spark.createDataFrame(games, "league_id long, season int, week int, matchup_id long, home_team_id long, away_team_id long")
    played = current.filter("week = 13").select("league_id", "season", "week", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    teams = spark.createDataFrame([(1, 2021, 0, "Owls")], "league_id long, season int, team_id long, team_name string")
    found = {r.team_id: (r.team_name, r.games_left, r.max_points, r.clinched, r.eliminated) for r in S.playoff_clinch(points, current, played, teams, 13).collect()}
    assert found == {
        0: ("Owls", 1, 22, True, False), 1: (None, 1, 18, True, False), 2: (None, 1, 18, True, False),
        3: (None, 1, 14, False, False), 4: (None, 1, 14, False, False), 5: (None, 1, 10, False, True),
    }


@pytest.fixture(scope="module")
def corrected(spark):
    at = lambda day, hour=12: dt.datetime(2021, 9, day, hour, tzinfo=dt.timezone.utc)
    rows = [
        (7, 2021, 1, at(14), 1, 1, 10, 90.0, 20, 80.0), (7, 2021, 1, at(14, 20), 1, 1, 10, 91.0, 20, 80.0),
        (7, 2021, 2, at(21), 1, 1, 10, 79.5, 20, 80.0), (7, 2021, 2, at(21), 1, 1, 10, 79.5, 20, 80.0),
        (7, 2021, 1, at(14), 2, 2, 10, 0.0, 20, 0.0), (7, 2021, 2, at(22), 2, 2, 10, 60.0, 20, 50.0),
    ]
    return spark.createDataFrame(rows, MATCHUPS)


def test_standings_as_they_were_known(spark, corrected):
    teams = spark.createDataFrame([(7, 2021, 10), (7, 2021, 20)], "league_id long, season int, team_id long")
    calendar = spark.createDataFrame([(2021, w, dt.date(2021, 9, d)) for w, d in [(1, 7), (2, 14), (3, 20), (4, 21), (5, 28)]], "season int, week int, week_date date")
    now = spark.createDataFrame([(1, 10, 20, 79.5, 80.0), (2, 10, 20, 60.0, 50.0)], "matchup_id long, home_team_id long, away_team_id long, home_points double, away_points double")
    found = {(r.week, r.team_id): tuple(r)[4:] for r in P.standings_as_published(corrected, teams, calendar, now).collect()}
    assert found == {
        (2, 10): (1, 0, 91.0, 80.0, 1, 79.5), (2, 20): (0, 1, 80.0, 91.0, 2, 80.0), (3, 10): (1, 0, 91.0, 80.0, 1, 79.5), (3, 20): (0, 1, 80.0, 91.0, 2, 80.0),
        (4, 10): (0, 1, 79.5, 80.0, 2, 79.5), (4, 20): (1, 0, 80.0, 79.5, 1, 80.0),
        (5, 10): (1, 1, 139.5, 130.0, 1, 139.5), (5, 20): (1, 1, 130.0, 139.5, 2, 130.0),
    }


def test_every_correction_is_listed(corrected):
    found = {(r.team_id, r.old_points, r.new_points, r.replaced_at.day) for r in P.score_corrections(corrected).collect()}
    assert found == {(10, 90.0, 91.0, 14), (10, 91.0, 79.5, 21)}
