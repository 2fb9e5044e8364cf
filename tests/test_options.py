"""Options of the league operators on built rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date

from huddle.operators import  rosters, standings


def test_division_winners_come_before_better_placed_teams(spark):
    table = [(1, 2024, i, f"t{i}", 30 - i, 100.0, i) for i in range(1, 8)]
    ranked = spark.createDataFrame(table, "league_id long, season int, team_id long, team_name string, team_points int, points_scored double, standing int")
    places = {1: "East", 2: "East", 3: None, 4: "East", 5: "East", 6: "West", 7: "West"}
    teams = spark.createDataFrame([(1, 2024, i, d) for i, d in places.items()], "league_id long, season int, team_id long, division string")
    found = {r.team_id: r.berth for r in standings.division_playoffs(ranked, teams).collect()}
    assert found == {1: "division winner", 2: "wild card", 3: "wild card", 4: None, 5: None, 6: "division winner", 7: None}
    only = {r.team_id for r in standings.division_playoffs(ranked, teams, places=1).collect() if r.berth}
    assert only == {1, 6}


def test_adds_can_end_before_a_date(spark):
    adds = [(1, 2024, 10, 5, i, "p", date(2024, 11, 10 + i), 1.0) for i in range(3)]
    roster = spark.createDataFrame(adds, "league_id long, season int, week int, team_id long, player_id long, player_name string, add_date date, points double")
    calendar = spark.createDataFrame([(2024, 10, date(2024, 11, 12))], "season int, week int, week_date date")
    assert rosters.recent_adds(roster, calendar).count() == 3
    found = rosters.recent_adds(roster, calendar, before=date(2024, 11, 12)).collect()
    assert {(r.player_id, r.n_adds) for r in found} == {(0, 2), (1, 2)}
