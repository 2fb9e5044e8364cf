"""Games whose teams are not listed for the league-season are set aside with a reason, not counted."""

from __future__ import annotations

import datetime as dt

from huddle.operators import ingest as I
from huddle.schemas import MATCHUPS, TEAMS


def test_unknown_teams_go_to_quarantine(spark):
    # Made-up league: teams 1 and 2 are listed; 3 and 4 are not.
    teams = spark.createDataFrame(
        [(5, 2024, 1, 1, "A", "Oak", "Owls", None), (5, 2024, 2, 2, "B", "Elm", "Elks", None)], TEAMS
    )
    at = dt.datetime(2024, 9, 10)
    games = spark.createDataFrame([
        (5, 2024, 1, at, 100, 1, 1, 90.5, 2, 80.25),
        (5, 2024, 1, at, 101, 1, 3, 70.0, 2, 60.0),
        (5, 2024, 1, at, 102, 1, 1, 70.0, 4, 60.0),
        (5, 2024, 1, at, 103, 1, 3, 0.0, 4, 0.0),
    ], MATCHUPS)
    good, bad = I.results_and_quarantine(I.current_matchups(games), I.teams(teams))
    assert [r.matchup_id for r in good.collect()] == [100]
    reasons = {r.matchup_id: r.reason for r in bad.collect()}
    assert reasons == {101: "unknown home team", 102: "unknown away team", 103: "unknown home and away team"}
