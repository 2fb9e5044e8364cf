"""The tables a weekly recap shows, labelled and sorted, for every league at once.

A recap for week ``W`` shows the standings, the week's results, its best
players, bench points, recent pickups, drafted-versus-pickup points, the
season's top scores, next week's match-ups and the playoff field "if the
season ended today". Each table here is built from the league operators as
of week ``W`` (nothing after ``W`` is used), gets its display labels, and a
``row`` number giving its display order within each league-season.

:func:`recap_table_set` returns the tables by name, ready to render one
league at a time. :func:`recap_tables` stacks them into one long table,
``league_id, season, week, table, row, cells`` where ``cells`` is the list of
(label, text) pairs of the row in column order, so one job produces every
recap of every league.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, short_number
from huddle.functions.groups import number_within
from huddle.operators import draft as D
from huddle.operators import matchups as M
from huddle.operators import rosters as R
from huddle.operators import standings as S
from huddle.plans.league import DEFAULT_WEEK, LeagueTables
from huddle.plans.refresh import StagedTables
from huddle.session import work_dir

TEAM_KEY = [*LEAGUE_KEY, "team_id"]
NULL_TEXT = "NA"


def _num(col: str) -> Column:
    return F.coalesce(short_number(F.col(col)), F.lit(NULL_TEXT))


def _txt(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(NULL_TEXT))


def _flag(col: str) -> Column:
    return F.when(F.col(col), F.lit("yes")).otherwise(F.lit(""))


def _labelled(
    df: DataFrame, cells: list[tuple[str, Column]], *order: Column, numbered_by: str | None = None,
    small: bool = False,
) -> DataFrame:
    """``df`` reduced to its display cells, numbered 1..n in display order per league-season.

    A table that already carries its 1..n order (``numbered_by``) reuses it.
    A top-k table is small after its limit and is numbered by a window; any
    other table can be as large as a league, so it is numbered by
    :func:`number_within`, which spreads a large league over several tasks.
    """
    if numbered_by is not None:
        numbered = df.withColumn("row", F.col(numbered_by))
    elif small:
        numbered = df.withColumn("row", F.row_number().over(Window.partitionBy(*LEAGUE_KEY).orderBy(*order)))
    else:
        numbered = number_within(df, LEAGUE_KEY, list(order), "row")
    return numbered.select(
        *LEAGUE_KEY, "row",
        F.array(*[F.struct(F.lit(label).alias("label"), value.alias("text")) for label, value in cells]).alias("cells"),
    )


def _name_of(teams: DataFrame, prefix: str) -> DataFrame:
    return teams.select(
        *LEAGUE_KEY, F.col("team_id").alias(f"{prefix}_team_id"), F.col("team_name").alias(f"{prefix}_name")
    )


def recap_table_set(t: LeagueTables, week: int = DEFAULT_WEEK) -> dict[str, DataFrame]:
    """The recap tables of every league-season as of ``week``, by table name."""
    teams = t.teams
    games = t.team_games.filter(F.col("week") <= week)
    rosters = t.rosters.filter(F.col("week") <= week)
    standings_w = S.league_standings(games, teams, week)
    record = S.record_standings(games, teams, ("playoff_rank",))
    tables: dict[str, DataFrame] = {}

    tables["standings"] = _labelled(
        standings_w,
        [("Rank", _txt("standing")), ("Team", _txt("team_name")), ("League Pts", _txt("team_points")),
         ("W", _txt("wins")), ("L", _txt("losses")), ("Points For", _num("points_scored")),
         ("Avg", _num("average")), ("Avg Last 3", _num("last3_average"))],
        numbered_by="standing",
    )

    results = (
        M.winners_and_losers(games, week)
        .join(_name_of(teams, "winner"), [*LEAGUE_KEY, "winner_team_id"], "left")
        .join(_name_of(teams, "loser"), [*LEAGUE_KEY, "loser_team_id"], "left")
    )
    tables["results"] = _labelled(
        results,
        [("Winner", _txt("winner_name")), ("Score", _num("winner_points")),
         ("Loser", _txt("loser_name")), ("Score", _num("loser_points"))],
        F.col("winner_points").desc_nulls_last(), F.col("matchup_id"), F.col("loser_team_id"),
    )

    best = R.top_players(rosters, week).join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left")
    tables["top_players"] = _labelled(
        best,
        [("Player", _txt("player_name")), ("Team", _txt("team_name")), ("Points", _num("points")),
         ("Bench", _flag("bench"))],
        F.col("rank"), F.col("player_id"), F.col("team_id"), small=True,
    )

    tables["bench_points"] = _labelled(
        R.bench_points(rosters, teams, week),
        [("Team", _txt("team_name")), ("Bench Pts", _num("bench_points"))],
        F.col("bench_points").desc(), F.col("team_id"),
    )

    adds = R.recent_adds(rosters, t.calendar, week).join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left")
    tables["recent_adds"] = _labelled(
        adds,
        [("Team", _txt("team_name")), ("Player", _txt("player_name")), ("Added", _txt("add_date")),
         ("Days", _txt("stay")), ("Points", _num("points"))],
        F.col("add_date").desc(), F.col("team_id"), F.col("player_id"),
    )

    sources = D.starter_sources(rosters, t.draft).join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left")
    tables["draft_vs_pickup"] = _labelled(
        sources,
        [("Team", _txt("team_name")), ("Drafted Pts", _num("drafted_points")),
         ("Pickup Pts", _num("pickup_points")), ("Transactions", _txt("player_weeks"))],
        F.col("drafted_points").desc(), F.col("team_id"),
    )

    tables["top_scores"] = _labelled(
        S.top_scores(games, teams),
        [("Team", _txt("team_name")), ("Week", _txt("week")), ("Points", _num("points_scored")),
         ("Result", _txt("result"))],
        F.col("rank"), F.col("week"), F.col("team_id"), small=True,
    )

    tables["next_week"] = _labelled(
        M.matchup_cards(t.schedule, standings_w, teams, week),
        [("Team 1", _txt("team_1")), ("Team 2", _txt("team_2"))],
        F.col("game"), F.col("matchup_id"),
    )

    field = (
        S.playoff_field(record)
        .join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left")
        .join(_name_of(teams, "opponent"), [*LEAGUE_KEY, "opponent_team_id"], "left")
    )
    tables["playoff_field"] = _labelled(
        field,
        [("Seed", _txt("seed")), ("Team", _txt("team_name")), ("Opponent", _txt("opponent_name")),
         ("In Field", _flag("in_field")), ("Last Place", _flag("last_place"))],
        numbered_by="seed",
    )
    return tables


def stack_tables(tables: dict[str, DataFrame], week: int) -> DataFrame:
    """All recap tables as one long table: league-season, week, table name, display row, cells."""
    parts = [
        df.select(*LEAGUE_KEY, F.lit(week).alias("week"), F.lit(name).alias("table"), "row", "cells")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recap_tables(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """Every league's recap tables for ``week``, stacked.

    Current games and rosters are saved first, so that the tables don't each derive them anew.
    """
    return stack_tables(recap_table_set(StagedTables(spark, root, work_dir(spark, "recap")), week), week)
