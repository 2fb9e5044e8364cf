"""From saved league snapshots to the canonical league tables.

Snapshots are cumulative and can be saved twice or restated later, so every
table here is defined by a *current row* rule instead of by summing snapshots.
The current row of a key is found with one grouped ``max`` over a struct whose
leading fields are the ordering keys: a hash aggregate with map-side partial
aggregation, so a key repeated across many snapshots costs one row per map
task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, epoch_millis_date, pts, slot_code, to_double, utc_date
from huddle.functions.groups import number_by_id


def teams(raw_teams: DataFrame) -> DataFrame:
    """One row per league-season team with ``team_name = location + ' ' + nickname``, untrimmed."""
    return (
        raw_teams.dropDuplicates(["league_id", "season", "team_id"])
        .select(
            "league_id", "season", "team_id", "ordinal", "abbrev",
            F.concat(F.col("location"), F.lit(" "), F.col("nickname")).alias("team_name"),
            "division",
        )
    )


def team_names(clean_teams: DataFrame) -> DataFrame:
    return clean_teams.select(*LEAGUE_KEY, "team_id", "team_name")


def current_matchups(matchups: DataFrame) -> DataFrame:
    """The current row of every game: greatest ``fetched_at``, then greatest ``snapshot_week``."""
    latest = F.max(
        F.struct(
            "fetched_at", "snapshot_week", "league_id", "season", "matchup_period_id",
            "home_team_id", "home_total", "away_team_id", "away_total",
        )
    ).alias("c")
    return matchups.groupBy("matchup_id").agg(latest).select(
        F.col("c.league_id").alias("league_id"),
        F.col("c.season").alias("season"),
        F.col("c.matchup_period_id").alias("week"),
        "matchup_id",
        F.col("c.home_team_id").alias("home_team_id"),
        F.col("c.away_team_id").alias("away_team_id"),
        F.col("c.home_total").alias("home_total"),
        F.col("c.away_total").alias("away_total"),
        F.col("c.fetched_at").alias("fetched_at"),
        F.col("c.snapshot_week").alias("snapshot_week"),
    )


def schedule(current: DataFrame) -> DataFrame:
    """Every scheduled game, numbered 1, 2, ... within its league-season-week by matchup id."""
    games = current.select("league_id", "season", "week", "matchup_id", "home_team_id", "away_team_id")
    return number_by_id(games, ["league_id", "season", "week"], "matchup_id", "game").select(
        "league_id", "season", "week", "game", "matchup_id", "home_team_id", "away_team_id",
    )


def _checked_games(current: DataFrame, clean_teams: DataFrame) -> DataFrame:
    """Current games tagged with ``reason``: null when both team ids are listed for the league-season."""
    ids = clean_teams.select(*LEAGUE_KEY, "team_id")
    home = ids.withColumnsRenamed({"team_id": "home_team_id"}).withColumn("_home_ok", F.lit(True))
    away = ids.withColumnsRenamed({"team_id": "away_team_id"}).withColumn("_away_ok", F.lit(True))
    g = (
        current.join(home, [*LEAGUE_KEY, "home_team_id"], "left")
        .join(away, [*LEAGUE_KEY, "away_team_id"], "left")
    )
    reason = (
        F.when(F.col("_home_ok").isNull() & F.col("_away_ok").isNull(), F.lit("unknown home and away team"))
        .when(F.col("_home_ok").isNull(), F.lit("unknown home team"))
        .when(F.col("_away_ok").isNull(), F.lit("unknown away team"))
    )
    return g.withColumn("reason", reason).drop("_home_ok", "_away_ok")


def _played(current: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    h, a = pts("home_total"), pts("away_total")
    return current.filter((F.col("home_total") > 0) & (F.col("away_total") > 0)).select(
        "league_id", "season", "week", "matchup_id", "home_team_id", "away_team_id",
        to_double(h).alias("home_points"), to_double(a).alias("away_points"),
        F.when(h > a, "W").otherwise("L").alias("home_result"),
        F.when(a > h, "W").otherwise("L").alias("away_result"), *extra,
    )


def results_and_quarantine(current: DataFrame, clean_teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Played games whose teams are listed, and the games set aside with a reason."""
    checked = _checked_games(current, clean_teams)
    good = _played(checked.filter(F.col("reason").isNull()))
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "league_id", "season", "week", "matchup_id", "home_team_id", "away_team_id",
        "home_total", "away_total", "fetched_at", "reason",
    )
    return good, bad


def results(current: DataFrame, clean_teams: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Result of every played game (both totals above 0) whose teams are listed. A tie is L for both sides.

    ``extra`` names further columns to keep.
    """
    return _played(_checked_games(current, clean_teams).filter(F.col("reason").isNull()), extra)


def team_games(game_results: DataFrame) -> DataFrame:
    """Each played game as two team rows, from one scan: ``inline`` over a two-element array."""
    def side(own: str, other: str, home: bool) -> F.Column:
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"),
            F.lit(home).alias("is_home"),
            F.col(f"{own}_points").alias("points_scored"),
            F.col(f"{other}_points").alias("points_allowed"),
            F.col(f"{own}_result").alias("result"),
        )

    return game_results.select(
        "league_id", "season", "week", "matchup_id",
        F.inline(F.array(side("home", "away", True), side("away", "home", False))),
    )


def rosters(roster_entries: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The current row per league, season, week, team and player.

    Greatest ``fetched_at``, then greatest ``applied_total`` with null lowest
    (struct ordering puts null below any value). Rows that tie on both are
    copies, so each column is taken on its own with ``max_by`` over that
    ordering: a query that uses few roster columns keeps only their
    aggregates, and the Parquet scan reads only those columns. ``extra`` names
    further columns of the saved rows to keep as they are.
    """
    latest = F.struct("fetched_at", "applied_total")

    def current(col: str) -> F.Column:
        return F.max_by(col, latest)

    g = roster_entries.groupBy(
        "league_id", "season", F.col("scoring_period").alias("week"), "team_id", "player_id"
    ).agg(
        current("player_name").alias("_name"),
        current("position").alias("position"),
        current("lineup_slot_id").alias("slot_id"),
        current("pro_team").alias("pro_team"),
        F.max(latest)["applied_total"].alias("points"),
        current("acquisition_date").alias("_acquired"),
        *[current(c).alias(c) for c in extra],
    )
    return g.select(
        "league_id", "season", "week", "team_id", "player_id",
        F.regexp_replace(F.col("_name"), r"^\s+|\s+$", "").alias("player_name"),
        "position", "slot_id", slot_code(F.col("slot_id")).alias("slot"),
        F.when(F.col("slot_id") >= 20, 1).otherwise(0).alias("bench"),
        "pro_team", "points", epoch_millis_date(F.col("_acquired")).alias("add_date"), *extra,
    )


def clean_name(col: str) -> F.Column:
    """Outer white space trimmed and inner runs of white space made single."""
    return F.regexp_replace(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""), r"\s+", " ")


def draft(draft_picks: DataFrame, players: DataFrame) -> DataFrame:
    """Clean picks; a lost player id is recovered when exactly one player of the season has that name."""
    picks = draft_picks.dropDuplicates(["draft_id", "pick"]).withColumn("player_name", clean_name("player_name"))
    unique_names = (
        players.groupBy("season", F.lower("full_name").alias("_name"))
        .agg(F.count("*").alias("_n"), F.min("player_id").alias("_pid"))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )
    missing = picks.filter(F.col("player_id").isNull()).withColumn("_name", F.lower("player_name"))
    recovered = (
        missing.join(unique_names, ["season", "_name"], "left")
        .withColumn("player_id", F.col("_pid"))
        .drop("_name", "_pid")
    )
    cols = ["league_id", "season", "draft_id", "round", "pick", "team_id", "player_id", "player_name"]
    return picks.filter(F.col("player_id").isNotNull()).select(*cols).unionByName(recovered.select(*cols))


def draft_day(draft_picks: DataFrame) -> DataFrame:
    """UTC date of each league-season's earliest pick."""
    return draft_picks.groupBy(*LEAGUE_KEY).agg(utc_date(F.min("picked_at")).alias("draft_day"))


def moves(roster_moves: DataFrame) -> DataFrame:
    """Executed transactions, one row per item numbered from 1 in list order."""
    return (
        roster_moves.filter(F.col("status") == "EXECUTED")
        .dropDuplicates(["txn_id"])
        .select(
            "txn_id", "league_id", "season", F.col("scoring_period").alias("week"), "processed_at",
            F.col("type").alias("txn_type"), F.posexplode("items").alias("_pos", "_item"),
        )
        .select(
            "txn_id", (F.col("_pos") + 1).alias("item_index"), "league_id", "season", "week",
            "processed_at", "txn_type",
            F.col("_item.type").alias("item_type"),
            F.col("_item.player_id").alias("player_id"),
            F.col("_item.from_team_id").alias("from_team_id"),
            F.col("_item.to_team_id").alias("to_team_id"),
        )
    )


def calendar(week_dates: DataFrame) -> DataFrame:
    """Typed week dates; text that is neither M/d/yyyy nor yyyy-mm-dd gives null."""
    t = F.trim(F.col("date_text"))
    us = F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_timestamp(t, F.lit("M/d/yyyy")))
    iso = F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_timestamp(t, F.lit("yyyy-M-d")))
    return week_dates.dropDuplicates(["season", "week"]).select(
        "season", "week", F.to_date(F.coalesce(us, iso)).alias("week_date")
    )
