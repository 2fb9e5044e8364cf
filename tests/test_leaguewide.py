"""Ownership, schedule strength, source accuracy and the score audit on built rows, with results worked out by hand. All rows are made up."""

from __future__ import annotations

from huddle.operators import audit as A
from huddle.operators import leaguewide as LW
from huddle.operators import strength as SG

ROSTER = "league_id long, season int, week int, team_id long, player_id long, points double, slot_id int"
GAME = "league_id long, season int, week int, matchup_id long, team_id long, is_home boolean, points_scored double, result string"


def test_a_league_counts_once_for_ownership(spark):
    rows = [(1, 2021, 1, 1, 10, 1.0, 20), (1, 2021, 1, 2, 10, 1.0, 0), (2, 2021, 1, 1, 11, 1.0, 21), (1, 2021, 2, 1, 10, 1.0, 20), (1, 2021, 2, 1, 12, 1.0, 2), (1, 2021, 4, 1, 10, 1.0, 2)]
    moves = spark.createDataFrame([(2021, 2, 12, "ADD"), (2021, 2, 12, "DROP"), (2021, 2, 12, "ADD"), (2021, 1, 12, "ADD")], "season int, week int, player_id long, item_type string")
    found = {(r.week, r.player_id): tuple(r)[3:] for r in LW.player_ownership(spark.createDataFrame(rows, ROSTER), moves).collect()}
    assert found == {
        (1, 10): (2, 50.0, 50.0, None, 0, 0), (1, 11): (2, 50.0, 0.0, None, 0, 0),
        (2, 10): (1, 100.0, 0.0, 50.0, 0, 0), (2, 12): (1, 100.0, 100.0, 0.0, 2, 1), (4, 10): (1, 100.0, 100.0, None, 0, 0),
    }


def test_sources_are_compared_with_what_most_leagues_say(spark):
    rows = [(league, 2021, w, 1, 10, p, 0) for w in range(1, 18) for league, p in ((1, 2.0), (2, 2.0), (3, 9.0), (4, None))]
    rows += [(1, 2021, 18, 1, 10, 50.0, 0)] + [(1, 2021, w, 1, 11, 5.0, 0) for w in range(1, 17)] + [(league, 2021, w, 1, 12, p, 0) for w in range(1, 18) for league, p in ((1, 1.0), (2, 3.0))]
    scored = spark.createDataFrame([(2021, "a", p, "QB", 40.0) for p in (10, 11, 12)] + [(2021, "b", 10, "QB", 30.0), (2025, "b", 10, "QB", 1.0)], "season int, source string, player_id long, position string, points double")
    found = {r.source: tuple(r)[3:] for r in LW.source_accuracy(scored, spark.createDataFrame(rows, ROSTER), 2025).collect()}
    assert found == {"a": (2, 40.0, 42.5, 8.5), "b": (1, 30.0, 34.0, 4.0)}


def test_expected_wins_do_not_depend_on_the_pairing(spark):
    scores = {1: [10.0, 20.0, 20.0, 40.0], 2: [5.0, 5.0, 30.0, 1.0]}

    def run(pairs):
        sides, games = [], []
        for w, some in scores.items():
            for i, (a, b) in enumerate(pairs):
                games.append((7, 2021, w, 10 * w + i, a, b))
                sides += [(7, 2021, w, 10 * w + i, t, t == a, some[t], "W" if some[t] > some[o] else "L") for t, o in ((a, b), (b, a))]
        games = spark.createDataFrame(games, "league_id long, season int, week int, matchup_id long, home_team_id long, away_team_id long")
        ahead = spark.createDataFrame([(7, 2021, 3, 31, 0, 3), (7, 2021, 4, 41, 0, 9), (7, 2021, 16, 42, 1, 2)], games.schema)
        return {r.team_id: tuple(r)[2:] for r in SG.strength_of_schedule(games, spark.createDataFrame(sides, GAME), games.union(ahead), 2).orderBy("team_id").collect()}

    found = run([(0, 1), (2, 3)])
    assert [(r[1], round(r[2], 6)) for r in found.values()] == [(0, 0.333333), (1, 0.666667), (1, 1.333333), (1, 1.0)]
    assert found[0][3:] == (12.5, 20.5) and found[1][3:] == (7.5, None) and found[3][3:] == (25.0, 7.5)
    assert [round(r[2], 9) for r in run([(0, 2), (1, 3)]).values()] == [round(r[2], 9) for r in found.values()]


def test_score_audit_names_the_first_reason(spark):
    games = spark.createDataFrame([(7, 2021, 1, i, i, True, 30.3, "W") for i in range(1, 5)], GAME)
    rows = [(7, 2021, 1, 1, 1, 10.1, 0), (7, 2021, 1, 1, 2, 20.2, 23), (7, 2021, 1, 1, 3, 9.0, 20), (7, 2021, 1, 2, 4, None, 0), (7, 2021, 1, 3, 5, 9.0, 21), (7, 2021, 1, 4, 6, 30.0, 0)]
    found = {r.team_id: tuple(r)[7:] for r in A.score_audit(games, spark.createDataFrame(rows, ROSTER)).collect()}
    assert found == {1: (2, 0, 30.3, 0.0, "match"), 2: (1, 1, 0.0, 30.3, "incomplete"), 3: (0, 0, 0.0, 30.3, "no_roster"), 4: (1, 0, 30.0, 0.3, "differs")}
