"""Checks of the saved tables against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, POINTS_SUM, is_bench, pts, to_double
from huddle.functions.groups import spread

TEAM_WEEK = [*LEAGUE_KEY, "week", "team_id"]


def expected_rosters(rosters: DataFrame, draft: DataFrame, moves: DataFrame) -> DataFrame:
    """The players that the draft and the moves put on each team in every week that it has a roster for.

    A player is on a team while arrivals outnumber departures; being drafted is
    one arrival, before any week, however many picks name the player.
    """
    player = [*LEAGUE_KEY, "team_id", "player_id"]
    drafted = draft.select(*player, F.lit(None).cast("int").alias("week"), F.lit(1).alias("change")).distinct()
    sides = F.array(*[F.struct(F.col(f"{side}_team_id").alias("team_id"), F.lit(change).alias("change")) for side, change in (("to", 1), ("from", -1))])
    moved = moves.select(*LEAGUE_KEY, "player_id", "week", F.inline(sides)).select(*player, "week", "change")
    changes = (
        drafted.unionByName(moved).filter("team_id is not null and player_id is not null")
        .groupBy(*player).agg(F.collect_list(F.struct("week", "change")).alias("changes"))
    )
    weeks = rosters.groupBy(*LEAGUE_KEY, "team_id").agg(F.collect_set("week").alias("weeks"))
    balance = "aggregate(filter(changes, c -> c.week is null or c.week <= w), 0, (sum, c) -> sum + c.change)"
    return changes.join(weeks, [*LEAGUE_KEY, "team_id"]).select(*player, F.explode(F.expr(f"filter(weeks, w -> {balance} > 0)")).alias("week"))


def roster_differences(rosters: DataFrame, draft: DataFrame, moves: DataFrame, rows: int = 0) -> DataFrame:
    """Every player who is rostered, expected or both, per team and week: flags ``rostered`` and ``expected``.

    Both sides are stacked and grouped, so one shuffle compares them in both directions. ``rows``
    is about how many roster rows there are, if known; it sizes the tasks of that shuffle.
    """
    flags = [*TEAM_WEEK, "player_id", "rostered", "expected"]
    found = rosters.withColumns({"rostered": F.lit(True), "expected": F.lit(False)}).select(*flags)
    due = expected_rosters(rosters, draft, moves).withColumns({"rostered": F.lit(False), "expected": F.lit(True)}).select(*flags)
    return spread(found.unionByName(due), TEAM_WEEK, 2 * rows).groupBy(*TEAM_WEEK, "player_id").agg(F.max("rostered").alias("rostered"), F.max("expected").alias("expected"))


def roster_audit(differences: DataFrame) -> DataFrame:
    """Counts per team and week over :func:`roster_differences`."""
    r, e = F.col("rostered"), F.col("expected")
    return differences.groupBy(*TEAM_WEEK).agg(
        F.count_if(r).alias("rostered"), F.count_if(e).alias("expected"), F.count_if(r & e).alias("matched"),
        F.count_if(e & ~r).alias("missing"), F.count_if(r & ~e).alias("unexplained"),
    )


def score_audit(team_games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Every official score beside the points of the players the team started that week, and whether they agree."""
    zero = F.lit(0).cast(POINTS_SUM)
    lineups = rosters.filter(~is_bench("BE_IR")).groupBy(*TEAM_WEEK).agg(
        F.count("*").alias("starters"), F.count_if(F.col("points").isNull()).alias("unknown"), F.sum(pts("points")).cast(POINTS_SUM).alias("_sum"),
    )
    total = F.coalesce("_sum", zero)
    difference = pts("points_scored") - total
    status = F.when(F.col("starters") == 0, "no_roster").when(F.col("unknown") > 0, "incomplete").when(difference == 0, "match").otherwise("differs")
    counted = team_games.join(lineups, TEAM_WEEK, "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("starters", "unknown")})
    return counted.select(
        *LEAGUE_KEY, "week", "matchup_id", "is_home", "team_id", F.col("points_scored").alias("official_points"), "starters", "unknown",
        to_double(total).alias("lineup_points"), to_double(difference).alias("difference"), status.alias("status"),
    )
