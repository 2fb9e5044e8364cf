"""Means are rounded once: built rows whose exact mean lies close to a rounding border."""

from __future__ import annotations

from huddle.operators import rosters, standings, trends


def test_experience_is_rounded_once(spark):
    # 1063 years over 254 players are 4.18504, so 4.19; rounding to 4 places first would give 4.18.
    years = [5] * 47 + [4] * 207
    roster = spark.createDataFrame([(1, 2021, 3, 8, i) for i in range(254)], "league_id long, season int, week int, team_id long, player_id long")
    players = spark.createDataFrame([(2021, i, y) for i, y in enumerate(years)], "season int, player_id long, years_exp int")
    teams = spark.createDataFrame([(1, 2021, 8, "Owls")], "league_id long, season int, team_id long, team_name string")
    assert sum(years) == 1063
    assert [r.experience for r in rosters.roster_experience(roster, players, teams).collect()] == [4.19]


def test_differences_sum_to_zero_in_a_league_of_thousands(spark):
    games = spark.createDataFrame([(1, 2021, 1, i, i % 7 + 0.01) for i in range(5000)], "league_id long, season int, week int, team_id long, points_scored double")
    assert abs(sum(r["diff"] for r in trends.cumulative_vs_mean(games).collect())) < 1e-7


def test_mean_margin_keeps_its_places(spark):
    games = spark.createDataFrame([(1, 2021, 1, i, 10.0 + m, 10.0) for i, m in enumerate((1, 0, 0))], "league_id long, season int, week int, matchup_id long, home_points double, away_points double")
    assert {r.week_mean_margin for r in standings.victory_margins(games).collect()} == {1 / 3}
