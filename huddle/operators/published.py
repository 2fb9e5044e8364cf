"""Standings as they were known at the time, although scores were corrected later.

Every saved version of a game is valid from the day it was fetched until the next
version replaced it. Joining these intervals with the days on which weeks closed gives
each week's knowledge in one pass, without going through the snapshots day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, POINTS_SUM, pts, to_double, utc_date
from huddle.functions.groups import number_within
from huddle.operators.ingest import results


def _versions() -> WindowSpec:
    return Window.partitionBy("matchup_id").orderBy("fetched_at", "snapshot_week")


def game_versions(matchups: DataFrame) -> DataFrame:
    """Saved versions of every game with the days ``known_from`` and ``known_until`` (not included; null: still valid).

    A version replaced on the day it was fetched is left out: no day ended with it.
    """
    until = utc_date(F.lead("fetched_at").over(_versions()))
    dated = matchups.withColumnRenamed("matchup_period_id", "week").withColumns({"known_from": utc_date("fetched_at"), "known_until": until})
    return dated.filter("known_until is null or known_until > known_from")


def standings_as_published(matchups: DataFrame, teams: DataFrame, calendar: DataFrame, current: DataFrame) -> DataFrame:
    """The record standings known at the end of each week's closing day, and what the same games count now.

    ``current`` holds the current results; a game that is no longer there, or no longer lists the team, counts 0 now.
    """
    played = results(game_versions(matchups), teams, ("known_from", "known_until"))
    now = current.select("matchup_id", *[F.col(f"{side}_{c}").alias(f"_{side}_{c}") for side in ("home", "away") for c in ("team_id", "points")])
    days = calendar.filter("week_date is not null").select("season", F.col("week").alias("as_of"), "week_date")
    known = (F.col("week_date") >= F.col("known_from")) & (F.col("known_until").isNull() | (F.col("week_date") < F.col("known_until")))
    games = played.join(now, "matchup_id", "left").join(days, "season").filter(known)

    def side(own: str, other: str) -> F.Column:
        team = F.col(f"{own}_team_id")
        today = F.when(F.col("_home_team_id") == team, pts("_home_points")).when(F.col("_away_team_id") == team, pts("_away_points"))
        return F.struct(
            team.alias("team_id"), F.col(f"{own}_result").alias("result"), pts(f"{own}_points").alias("scored"),
            pts(f"{other}_points").alias("allowed"), today.alias("now"),
        )

    group = [*LEAGUE_KEY, "as_of"]
    lines = games.select(*group, F.inline(F.array(side("home", "away"), side("away", "home")))).groupBy(*group, "team_id").agg(
        F.count_if(F.col("result") == "W").cast("int").alias("wins"), F.count_if(F.col("result") == "L").cast("int").alias("losses"),
        *[F.sum(c).cast(POINTS_SUM).alias(c) for c in ("scored", "allowed")], F.coalesce(F.sum("now"), F.lit(0)).alias("now"),
    )
    ranked = number_within(lines, group, [F.col("wins").desc(), F.col("scored").desc(), F.col("team_id")], "playoff_rank")
    return ranked.select(
        *LEAGUE_KEY, F.col("as_of").alias("week"), "team_id", "wins", "losses", to_double("scored").alias("points_scored"),
        to_double("allowed").alias("points_allowed"), "playoff_rank", to_double("now").alias("points_now"),
    )


def score_corrections(matchups: DataFrame) -> DataFrame:
    """Every score of a played game that a later snapshot changed: its old and new value, and when it was replaced."""
    before = F.lag(F.struct("home_team_id", "home_total", "away_team_id", "away_total")).over(_versions())

    def side(name: str) -> F.Column:
        return F.struct(
            F.col(f"{name}_team_id").alias("team_id"), F.col(f"_old.{name}_team_id").alias("old_team_id"),
            pts(f"_old.{name}_total").alias("old_points"), pts(f"{name}_total").alias("new_points"),
        )

    changed = matchups.withColumn("_old", before).filter("_old.home_total > 0 and _old.away_total > 0")
    return changed.select(
        *LEAGUE_KEY, F.col("matchup_period_id").alias("week"), "matchup_id", F.col("fetched_at").alias("replaced_at"), F.inline(F.array(side("home"), side("away"))),
    ).filter("team_id = old_team_id and old_points <> new_points").select(
        *LEAGUE_KEY, "week", "matchup_id", "team_id", to_double("old_points").alias("old_points"), to_double("new_points").alias("new_points"), "replaced_at",
    )
