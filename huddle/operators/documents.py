"""League JSON documents saved as text: parsed, checked, and reduced to the current games and rosters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, POINTS_SUM, epoch_millis_date, pts, to_double, utc_date

SIDE = "struct<teamId: long, totalPoints: double>"
ENTRY = (
    "struct<playerId: long, lineupSlotId: int, acquisitionDate: long, acquisitionType: string, "
    "playerPoolEntry: struct<appliedStatTotal: double, player: struct<fullName: string>>>"
)
DOCUMENT = (
    f"struct<schedule: array<struct<id: long, matchupPeriodId: int, home: {SIDE}, away: {SIDE}>>, "
    f"teams: array<struct<id: long, location: string, nickname: string, roster: struct<entries: array<{ENTRY}>>>>>"
)
#: The list that a document of each view must have.
VIEWS = {"schedule": "schedule", "roster": "teams"}


def parse_documents(payloads: DataFrame) -> DataFrame:
    """The saved documents with their lists ``schedule`` and ``teams``, and ``reason``: null, or why a document is unusable.

    A document must be one complete JSON object. It is parsed as the first of two
    elements of an array: if it was cut off, or anything follows it, the array
    breaks or has another length.
    """
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit(",null]")), f"array<{DOCUMENT}>")
    docs = payloads.withColumn("_parsed", parsed)
    whole = (F.size("_parsed") == 2) & F.get("_parsed", F.lit(0)).isNotNull() & F.get("_parsed", F.lit(1)).isNull()
    docs = docs.withColumn("_doc", F.when(whole, F.get("_parsed", F.lit(0))))
    reason = F.when(F.col("_doc").isNull(), "not one complete JSON object").when(~F.col("view").isin(*VIEWS), "unknown view")
    for view, name in VIEWS.items():
        reason = reason.when((F.col("view") == view) & F.col(f"_doc.{name}").isNull(), f"no list of {name}")
    return docs.select(
        "payload_id", *LEAGUE_KEY, "scoring_period", "view", "fetched_at", "body", reason.alias("reason"), *[f"_doc.{name}" for name in VIEWS.values()],
    )


def document_games(docs: DataFrame) -> DataFrame:
    """Every game as the latest usable schedule lists it: greatest ``fetched_at``, then greatest ``payload_id``."""
    g = docs.filter("reason is null and view = 'schedule'").select(*LEAGUE_KEY, "fetched_at", "payload_id", F.posexplode("schedule").alias("place", "g"))
    latest = F.max_by("g", F.struct("fetched_at", "payload_id", "place")).alias("g")
    return g.filter("g.id is not null").groupBy(*LEAGUE_KEY, F.col("g.id").alias("matchup_id")).agg(latest).select(
        *LEAGUE_KEY, "matchup_id", F.col("g.matchupPeriodId").alias("week"),
        *[c.alias(n) for side in ("home", "away") for n, c in (
            (f"{side}_team_id", F.col(f"g.{side}.teamId")), (f"{side}_points", to_double(pts(F.col(f"g.{side}.totalPoints")))),
        )],
    )


def document_rosters(docs: DataFrame) -> DataFrame:
    """Every team's roster as the latest usable document lists it, one row per entry.

    A team without entries has one row, with a null ``place``.
    """
    t = docs.filter("reason is null and view = 'roster'").select(
        *LEAGUE_KEY, "scoring_period", "fetched_at", "payload_id", F.posexplode("teams").alias("place", "t")
    )
    team = F.struct(
        F.col("scoring_period").alias("week"), "fetched_at", F.concat("t.location", F.lit(" "), "t.nickname").alias("team_name"), "t.roster.entries",
    )
    latest = F.max_by(team, F.struct("fetched_at", "payload_id", "place")).alias("v")
    rows = t.filter("t.id is not null").groupBy(*LEAGUE_KEY, F.col("t.id").alias("team_id")).agg(latest).select(
        *LEAGUE_KEY, "team_id", "v.week", "v.fetched_at", "v.team_name", F.posexplode_outer("v.entries").alias("place", "e")
    )
    return rows.select(
        *LEAGUE_KEY, "week", "team_id", "team_name", "fetched_at", "place", F.col("e.playerId").alias("player_id"),
        F.col("e.playerPoolEntry.player.fullName").alias("player_name"), F.col("e.lineupSlotId").alias("slot_id"),
        to_double(pts(F.col("e.playerPoolEntry.appliedStatTotal"))).alias("points"), epoch_millis_date("e.acquisitionDate").alias("add_date"),
    )


def recap_lines(games: DataFrame, rosters: DataFrame, recent_days: int = 7) -> DataFrame:
    """One line per listed team: its record and points over played games, and its roster, bench points and recent adds."""

    def own(a: str, b: str) -> Column:
        return F.struct(F.col(f"{a}_team_id").alias("team_id"), pts(f"{a}_points").alias("ps"), pts(f"{b}_points").alias("pa"))

    def number(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    sides = games.filter("home_points > 0 and away_points > 0").select(*LEAGUE_KEY, F.inline(F.array(own("home", "away"), own("away", "home"))))
    record = sides.groupBy(*LEAGUE_KEY, "team_id").agg(
        F.count_if(F.col("ps") > F.col("pa")).alias("wins"), F.count_if(F.col("ps") <= F.col("pa")).alias("losses"),
        F.sum("ps").cast(POINTS_SUM).alias("points_scored"), F.sum("pa").cast(POINTS_SUM).alias("points_allowed"),
    )
    recent = F.col("add_date") > F.date_sub(utc_date("fetched_at"), recent_days)
    teams = rosters.groupBy(*LEAGUE_KEY, "week", "team_id", "team_name").agg(
        F.count("place").alias("players"), F.sum(F.when(F.col("slot_id") >= 20, pts("points"))).cast(POINTS_SUM).alias("bench_points"),
        F.count_if(recent).alias("recent_adds"),
    )
    return teams.join(record, [*LEAGUE_KEY, "team_id"], "left").select(
        *LEAGUE_KEY, "week", "team_id", "team_name", number("wins", "int"), number("losses", "int"), number("points_scored", "double"),
        number("points_allowed", "double"), "players", number("bench_points", "double"), "recent_adds",
    )
