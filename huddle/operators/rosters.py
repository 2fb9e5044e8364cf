"""Weekly roster views, player totals, pickups and roster make-up.

Input is the canonical roster table of :func:`huddle.operators.ingest.rosters`:
one row per league, season, week, team and player. It is the largest table,
so every operator filters on week first (pushed into the scan when the table
is read from its season/week partitioned copy) and aggregates before joining
the small dimension tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.columns import (
    LEAGUE_KEY, POINTS_SUM, attach_week, exact_mean, is_bench, pts, round_half_even, to_double,
)
from huddle.functions.groups import rank_within, with_group_stats
from huddle.functions.ranking import best_per_group, top_k_with_ties
from huddle.session import ensure_checkpoint_dir

TEAM_KEY = [*LEAGUE_KEY, "team_id"]
PLAYER_KEY = [*TEAM_KEY, "player_id"]


def _computed_once(df: DataFrame) -> DataFrame:
    """A few rows picked from the roster table, saved so that listing and counting them scans it once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _points_total(col: str = "points") -> F.Column:
    """Sum of points with nulls skipped; 0 when every value is null."""
    return to_double(F.coalesce(F.sum(pts(col)).cast(POINTS_SUM), F.lit(0).cast(POINTS_SUM)))


def _in_week(roster: DataFrame, week) -> DataFrame:
    return attach_week(roster, week).filter(F.col("week") == F.col("_W")).drop("_W")


def _through_week(roster: DataFrame, week) -> DataFrame:
    return attach_week(roster, week).filter(F.col("week") <= F.col("_W")).drop("_W")


def _with_team_name(df: DataFrame, teams: DataFrame) -> DataFrame:
    return df.join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left")


def roster_history(roster: DataFrame, teams: DataFrame, week=10) -> DataFrame:
    """All teams' weekly rosters for weeks 1..week, with team names."""
    r = _through_week(roster, week)
    return _with_team_name(r, teams).select(
        "league_id", "season", "week", "team_id", "team_name", "player_id", "player_name", "position",
        "slot_id", "slot", "bench", "pro_team", "points", "add_date",
    )


def week_lineups(roster: DataFrame, teams: DataFrame, week=10) -> DataFrame:
    """Every team's full lineup of one week, bench and injured reserve included."""
    return _with_team_name(_in_week(roster, week), teams).select(
        *TEAM_KEY, "team_name", "player_id", "player_name", "slot", "pro_team", "points"
    )


def recent_adds(roster: DataFrame, calendar: DataFrame, week=10, days: int = 7, before: date | None = None) -> DataFrame:
    """Players joined less than ``days`` days before the week's closing date, and the count per league.

    ``before`` leaves out players who joined on or after that date.
    """
    r = attach_week(roster, week).filter((F.col("week") == F.col("_W")) & F.col("add_date").isNotNull())
    cal = calendar.select("season", F.col("week").alias("_W"), F.col("week_date").alias("_as_of"))
    kept = (
        r.join(cal, ["season", "_W"], "inner")
        .withColumn("stay", F.datediff(F.col("_as_of"), F.col("add_date")))
        .filter(F.col("stay") < days)
    )
    if before is not None:
        kept = kept.filter(F.col("add_date") < F.lit(before))
    kept = _computed_once(kept)
    counts = kept.groupBy(*LEAGUE_KEY).agg(F.count("*").alias("n_adds"))
    return kept.join(counts, LEAGUE_KEY, "inner").select(
        *PLAYER_KEY, "player_name", "add_date", "stay", "points", "n_adds"
    )


def best_new_additions(roster: DataFrame, calendar: DataFrame, teams: DataFrame, days: int = 7) -> DataFrame:
    """The best scorer(s) among the players who joined in the ``days`` days up to a week's closing date.

    ``n_adds`` counts all who joined then; a week in which none of them has points gives no row.
    """
    stay = F.datediff(F.col("week_date"), F.col("add_date"))
    added = roster.join(calendar, ["season", "week"]).filter((stay >= 0) & (stay < days))
    compared = with_group_stats(added, [*LEAGUE_KEY, "week"], n_adds=F.count(F.lit(1)), _best=F.max(pts("points")))
    return _with_team_name(compared.filter(pts("points") == F.col("_best")), teams).select(
        *LEAGUE_KEY, "week", "team_id", "team_name", "player_id", "player_name", "add_date", "points", "n_adds"
    )


def waiver_week_adds(roster: DataFrame, calendar: DataFrame, week=10) -> DataFrame:
    """Players acquired strictly between the closing dates of weeks ``week - 1`` and ``week``, best first."""
    r = attach_week(roster, week).filter(F.col("week") == F.col("_W"))
    hi = calendar.select("season", F.col("week").alias("_W"), F.col("week_date").alias("_hi"))
    lo = calendar.select("season", (F.col("week") + 1).alias("_W"), F.col("week_date").alias("_lo"))
    kept = (
        r.join(hi, ["season", "_W"], "inner").join(lo, ["season", "_W"], "inner")
        .filter((F.col("add_date") > F.col("_lo")) & (F.col("add_date") < F.col("_hi")))
    )
    ranked = rank_within(kept.withColumn("_p", pts("points")), LEAGUE_KEY, "_p", "rank", tiebreak=PLAYER_KEY)
    return ranked.select(*PLAYER_KEY, "player_name", "add_date", "points", "rank")


def bench_points(roster: DataFrame, teams: DataFrame, week=10, rule: str = "BE") -> DataFrame:
    """Each team's points left on the bench in one week; teams without bench rows are absent."""
    b = _in_week(roster, week).filter(is_bench(rule))
    agg = b.groupBy(*TEAM_KEY).agg(_points_total().alias("bench_points"))
    return _with_team_name(agg, teams).select(*TEAM_KEY, "team_name", "bench_points")


def season_bench_points(roster: DataFrame, teams: DataFrame, week=10, rule: str = "BE") -> DataFrame:
    """Each team's bench points for weeks 1..week."""
    b = _through_week(roster, week).filter(is_bench(rule))
    agg = b.groupBy(*TEAM_KEY).agg(_points_total().alias("bench_points"))
    return _with_team_name(agg, teams).select(*TEAM_KEY, "team_name", "bench_points")


def player_totals(roster: DataFrame) -> DataFrame:
    """Season points (bench weeks included) and weeks held, per player and team.

    The name shown is the one from the player's latest week with the team.
    """
    return roster.groupBy(*PLAYER_KEY).agg(
        F.max_by("player_name", "week").alias("player_name"),
        _points_total().alias("total_points"),
        F.count("*").alias("weeks_held"),
    )


def season_best_player(totals: DataFrame) -> DataFrame:
    """Each team's highest season total; tied players each give a row."""
    return best_per_group(totals, TEAM_KEY, "total_points").select(
        *PLAYER_KEY, "player_name", "total_points", "weeks_held"
    )


def season_worst_player(totals: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Each team's lowest season total among players held at least ``min_weeks`` weeks."""
    held = totals.filter(F.col("weeks_held") >= min_weeks)
    return best_per_group(held, TEAM_KEY, "total_points", descending=False).select(
        *PLAYER_KEY, "player_name", "total_points", "weeks_held"
    )


def _starters(roster: DataFrame, week, rule: str = "BE") -> DataFrame:
    return _in_week(roster, week).filter(~is_bench(rule) & F.col("points").isNotNull())


def top_players(roster: DataFrame, week=10, k: int = 10, starters_only: bool = False) -> DataFrame:
    """The week's best player scores per league-season, ties kept, with a bench flag."""
    r = _in_week(roster, week).filter(F.col("points").isNotNull())
    if starters_only:
        r = r.filter(~is_bench("BE"))
    ranked = top_k_with_ties(r.withColumn("_p", pts("points")), LEAGUE_KEY, "_p", k)
    return ranked.select(
        *PLAYER_KEY, "player_name", "points", (F.col("slot_id") == 20).alias("bench"), "rank"
    )


def worst_starters(roster: DataFrame, week=10, k: int = 5, rule: str = "BE") -> DataFrame:
    """The week's lowest-scoring non-bench players per league-season, ties kept."""
    ranked = top_k_with_ties(_starters(roster, week, rule).withColumn("_p", pts("points")), LEAGUE_KEY, "_p", k, descending=False)
    return ranked.select(*PLAYER_KEY, "player_name", "slot", "points", "rank")


def best_starter_per_team(roster: DataFrame, teams: DataFrame, week=10, rule: str = "BE") -> DataFrame:
    """Each team's top non-bench player of the week; tied players each give a row."""
    best = best_per_group(_starters(roster, week, rule).withColumn("_p", pts("points")), TEAM_KEY, "_p")
    return _with_team_name(best, teams).select(*TEAM_KEY, "team_name", "player_id", "player_name", "points")


def top_pro_teams(roster: DataFrame, week=10, k: int = 10) -> DataFrame:
    """Pro teams with the most rostered players in the week, ties kept."""
    counts = (
        _in_week(roster, week).filter(F.col("pro_team").isNotNull())
        .groupBy(*LEAGUE_KEY, "pro_team").agg(F.count("*").alias("players"))
    )
    return top_k_with_ties(counts, LEAGUE_KEY, "players", k).select(*LEAGUE_KEY, "pro_team", "players", "rank")


def _with_player_info(roster: DataFrame, players: DataFrame, *cols: str) -> DataFrame:
    info = players.select("season", "player_id", *cols)
    return roster.join(info, ["season", "player_id"], "inner")


def top_colleges(roster: DataFrame, players: DataFrame, k: int = 10, week=None) -> DataFrame:
    """Colleges with the most rostered player-weeks (or players of one week), ties kept."""
    r = roster if week is None else _in_week(roster, week)
    counts = (
        _with_player_info(r.select(*LEAGUE_KEY, "player_id"), players, "college")
        .filter(F.col("college").isNotNull())
        .groupBy(*LEAGUE_KEY, "college").agg(F.count("*").alias("count"))
    )
    return top_k_with_ties(counts, LEAGUE_KEY, "count", k).select(*LEAGUE_KEY, "college", "count", "rank")


def roster_experience(roster: DataFrame, players: DataFrame, teams: DataFrame, week=None) -> DataFrame:
    """Mean pro experience of each team's rostered player-weeks, unknowns dropped, to 2 places."""
    r = roster if week is None else _in_week(roster, week)
    known = _with_player_info(r.select(*TEAM_KEY, "player_id"), players, "years_exp").filter(
        F.col("years_exp").isNotNull()
    )
    agg = known.groupBy(*TEAM_KEY).agg(
        to_double(round_half_even(exact_mean(F.col("years_exp").cast("decimal(10,0)")), 2)).alias("experience")
    )
    return _with_team_name(agg, teams).select(*TEAM_KEY, "team_name", "experience")


def free_agent_adds(moves: DataFrame, roster: DataFrame, week=10) -> DataFrame:
    """Free-agent ADD items of the week matched to every roster row of that player in that week."""
    adds = attach_week(moves, week).filter(
        (F.col("txn_type") == "FREEAGENT") & (F.col("item_type") == "ADD") & (F.col("week") == F.col("_W"))
    ).select(*LEAGUE_KEY, "week", "txn_id", "item_index", F.col("to_team_id").alias("team_id"), "player_id")
    on_roster = _in_week(roster, week).select(
        *LEAGUE_KEY, "week", "player_id", F.col("team_id").alias("roster_team_id"), "slot", "points"
    )
    matched = _computed_once(adds.join(on_roster, [*LEAGUE_KEY, "week", "player_id"], "inner"))
    counts = matched.groupBy(*LEAGUE_KEY).agg(F.count("*").alias("n_adds"))
    return matched.join(counts, LEAGUE_KEY, "inner").select(
        *LEAGUE_KEY, "txn_id", "item_index", "team_id", "player_id", "roster_team_id", "slot", "points", "n_adds"
    )


def record_book(roster: DataFrame) -> DataFrame:
    """Each team's player totals by week, by season and for all time, in one pass, with each player's place on the team.

    ``level`` is ``week``, ``season`` or ``all_time``; the season and week that a level adds up over are null.
    """
    player = ["league_id", "team_id", "player_id"]
    totals = roster.groupingSets([[*player, "season", "week"], [*player, "season"], player], *player, "season", "week").agg(
        F.when(F.grouping("season") == 1, "all_time").when(F.grouping("week") == 1, "season").otherwise("week").alias("level"),
        F.coalesce(F.sum(pts("points")), F.lit(0)).cast(POINTS_SUM).alias("_points"), F.count("*").alias("weeks_held"),
        F.count_if(~is_bench("BE_IR")).alias("weeks_started"),
    )
    place = F.rank().over(Window.partitionBy("level", "league_id", "season", "week", "team_id").orderBy(F.desc("_points")))
    return totals.select(
        "level", *LEAGUE_KEY, "week", "team_id", "player_id", to_double("_points").alias("points"), "weeks_held", "weeks_started", place.alias("place"),
    )
