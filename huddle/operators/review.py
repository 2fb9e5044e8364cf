"""The end-of-season review: one row per team of every completed season.

Everything here is keyed by team (league, season, team id). The best and the
worst player of a team come out of a single grouped aggregate over the
player totals: ``max``/``min`` over a struct whose first field is the total
picks the extreme, and the second field breaks ties towards the smallest
player id, so no ranking window or second pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY

TEAM_KEY = [*LEAGUE_KEY, "team_id"]
WORST_MIN_WEEKS = 8

REVIEW_COLUMNS = [
    "league_id", "season", "team_id", "team_name", "best_player_id", "best_points", "worst_player_id",
    "worst_points", "mean_points", "sd_points", "drafted_points", "pickup_points",
]


def extreme_players(totals: DataFrame, min_weeks: int = WORST_MIN_WEEKS) -> DataFrame:
    """Per team: the best player (highest total) and the worst held at least ``min_weeks`` weeks.

    Ties go to the smallest player id; null totals are not ranked; the worst is
    null when no player was held long enough.
    """
    ranked = F.col("total_points").isNotNull()
    best = F.max(F.when(ranked, F.struct("total_points", (-F.col("player_id")).alias("neg_id"))))
    worst = F.min(
        F.when(ranked & (F.col("weeks_held") >= min_weeks), F.struct("total_points", "player_id"))
    )
    return totals.groupBy(*TEAM_KEY).agg(best.alias("b"), worst.alias("w")).select(
        *TEAM_KEY,
        (-F.col("b.neg_id")).alias("best_player_id"),
        F.col("b.total_points").alias("best_points"),
        F.col("w.player_id").alias("worst_player_id"),
        F.col("w.total_points").alias("worst_points"),
    )


def season_review(
    teams: DataFrame,
    totals: DataFrame,
    volatility: DataFrame,
    sources: DataFrame,
    before_season: int,
) -> DataFrame:
    """Best and worst player, scoring mean and spread, drafted and picked-up points of every team.

    ``teams`` are the clean teams, ``totals`` the player totals, ``volatility``
    the per-team scoring mean and spread and ``sources`` the per-team split of
    starting points into drafted and picked up. Seasons from ``before_season``
    on are still running and are left out. A team with no drafted starters
    gets 0 drafted points; other measures are null where the team has no rows.
    """
    done = F.col("season") < before_season
    return (
        teams.filter(done).select(*TEAM_KEY, "team_name")
        .join(extreme_players(totals.filter(done)), TEAM_KEY, "left")
        .join(volatility.filter(done).select(*TEAM_KEY, "mean_points", "sd_points"), TEAM_KEY, "left")
        .join(sources.filter(done).select(*TEAM_KEY, "drafted_points", "pickup_points"), TEAM_KEY, "left")
        .withColumn("drafted_points", F.coalesce("drafted_points", F.lit(0.0)))
        .select(*REVIEW_COLUMNS)
    )
