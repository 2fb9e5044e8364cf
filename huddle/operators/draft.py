"""Draft value: what teams got from the players they drafted and picked up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, POINTS_SUM, is_bench, pts, to_double
from huddle.functions.ranking import best_per_group

TEAM_KEY = [*LEAGUE_KEY, "team_id"]


def _own_picks(draft: DataFrame) -> DataFrame:
    """Distinct (league, season, team, player) of every pick with a known player."""
    return (
        draft.filter(F.col("player_id").isNotNull())
        .select(*TEAM_KEY, "player_id")
        .distinct()
        .withColumn("_own_pick", F.lit(True))
    )


def starter_sources(roster: DataFrame, draft: DataFrame, rule: str = "BE") -> DataFrame:
    """Per team: points and player-weeks of non-bench rows, split by whether the team drafted the player.

    One pass over the roster: each row is flagged by a left join to the
    team's own picks (aggregated to one row per pick key first), then a single
    conditional aggregate yields both totals.
    """
    flagged = roster.select(*TEAM_KEY, "player_id", "slot_id", "points").join(
        _own_picks(draft), [*TEAM_KEY, "player_id"], "left"
    )
    starter = ~is_bench(rule)
    drafted = starter & F.col("_own_pick").isNotNull()
    picked_up = starter & F.col("_own_pick").isNull()
    zero = F.lit(0).cast(POINTS_SUM)
    return flagged.groupBy(*TEAM_KEY).agg(
        F.count_if(drafted).alias("_drafted_rows"),
        to_double(F.coalesce(F.sum(F.when(drafted, pts("points"))).cast(POINTS_SUM), zero)).alias("drafted_points"),
        to_double(F.coalesce(F.sum(F.when(picked_up, pts("points"))).cast(POINTS_SUM), zero)).alias("pickup_points"),
        F.count_if(picked_up).alias("player_weeks"),
    )


def drafted_points(sources: DataFrame) -> DataFrame:
    """Season points from non-bench players the team drafted itself; teams with none are absent."""
    return sources.filter(F.col("_drafted_rows") > 0).select(*TEAM_KEY, "drafted_points")


def pickup_points(sources: DataFrame) -> DataFrame:
    """Season points and player-weeks from non-bench players the team did not draft (zeros allowed)."""
    return sources.select(*TEAM_KEY, "pickup_points", "player_weeks")


def best_holders(totals: DataFrame) -> DataFrame:
    """The team(s) for which each player scored most in a season; ties each stay."""
    return best_per_group(totals, [*LEAGUE_KEY, "player_id"], "total_points")


def draft_value(draft: DataFrame, totals: DataFrame) -> DataFrame:
    """Each pick with the season total of every team that held the player (null if never rostered)."""
    held = totals.select(*LEAGUE_KEY, "player_id", F.col("team_id").alias("holding_team_id"), "total_points")
    return draft.join(held, [*LEAGUE_KEY, "player_id"], "left").select(
        "draft_id", "pick", *LEAGUE_KEY, "round", "team_id", "player_id", "holding_team_id", "total_points"
    )


def undrafted_points(roster: DataFrame, draft: DataFrame, draft_days: DataFrame) -> DataFrame:
    """Totals of players added strictly after draft day whom no team of the league-season drafted."""
    later = roster.join(draft_days, LEAGUE_KEY, "inner").filter(F.col("add_date") > F.col("draft_day"))
    drafted = draft.filter(F.col("player_id").isNotNull()).select(*LEAGUE_KEY, "player_id").distinct()
    return (
        later.join(drafted, [*LEAGUE_KEY, "player_id"], "left_anti")
        .groupBy(*TEAM_KEY, "player_id")
        .agg(to_double(F.coalesce(F.sum(pts("points")).cast(POINTS_SUM), F.lit(0).cast(POINTS_SUM))).alias("total_points"))
    )


def best_pick_per_round(value: DataFrame) -> DataFrame:
    """The highest-scoring pick(s) of each draft round; null totals are skipped."""
    best = best_per_group(value.withColumn("_p", pts("total_points")), ["draft_id", "round"], "_p")
    return best.select(
        "draft_id", "round", "pick", *LEAGUE_KEY, "team_id", "player_id", "holding_team_id", "total_points"
    )
