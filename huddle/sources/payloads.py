"""League payloads: the JSON documents a fantasy platform returns, saved one per fetch.

Layout: ``<root>/league_id=<id>/season=<year>/snapshot_week=<week>/*.json``,
one JSON document per line (``multi_line=True`` for one pretty document per
file). A document is one fetch and holds what that fetch asked for: the
schedule with each side's total, or the teams (with their rosters), or both;
the fields it lacks are null. ``fetchedAt`` is the fetch time.

The flatteners turn the documents into the saved tables ``teams``,
``matchups`` and ``roster_entries``, so every league job runs on payloads
unchanged. They are ``explode`` / ``posexplode`` over nested arrays with a
declared schema: no document is parsed outside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.schemas import MATCHUPS, ROSTER_ENTRIES, TEAMS
from huddle.sources.tables import LeagueData

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SIDE = _struct(("teamId", _L), ("totalPoints", _D))
GAME = _struct(("id", _L), ("matchupPeriodId", _I), ("away", SIDE), ("home", SIDE))
PLAYER = _struct(("id", _L), ("fullName", _S), ("defaultPosition", _S), ("proTeam", _S), ("injuryStatus", _S))
POOL_ENTRY = _struct(("appliedStatTotal", _D), ("projectedStatTotal", _D), ("player", PLAYER))
ROSTER_ENTRY = _struct(
    ("acquisitionDate", _L), ("acquisitionType", _S), ("lineupSlotId", _I), ("playerPoolEntry", POOL_ENTRY)
)
TEAM = _struct(
    ("id", _L), ("abbrev", _S), ("location", _S), ("nickname", _S), ("division", _S),
    ("roster", _struct(("entries", T.ArrayType(ROSTER_ENTRY, True)))),
)
PAYLOAD = _struct(
    ("fetchedAt", T.TimestampType()), ("scoringPeriodId", _I),
    ("schedule", T.ArrayType(GAME, True)), ("teams", T.ArrayType(TEAM, True)),
    ("league_id", _L), ("season", _I), ("snapshot_week", _I),
)


def read_payloads(spark: SparkSession, root: str, multi_line: bool = False) -> DataFrame:
    """Every saved payload under ``root``, with league, season and snapshot week from the folder names."""
    return spark.read.schema(PAYLOAD).option("multiLine", multi_line).json(root)


def payload_matchups(payloads: DataFrame) -> DataFrame:
    """The ``matchups`` rows of every schedule payload: one per game per fetch."""
    g = payloads.select("league_id", "season", "snapshot_week", "fetchedAt", F.explode("schedule").alias("g"))
    return g.select(
        "league_id", "season", "snapshot_week", F.col("fetchedAt").alias("fetched_at"),
        F.col("g.id").alias("matchup_id"), F.col("g.matchupPeriodId").alias("matchup_period_id"),
        F.col("g.home.teamId").alias("home_team_id"), F.col("g.home.totalPoints").alias("home_total"),
        F.col("g.away.teamId").alias("away_team_id"), F.col("g.away.totalPoints").alias("away_total"),
    ).select(*MATCHUPS.fieldNames())


def payload_teams(payloads: DataFrame) -> DataFrame:
    """The ``teams`` rows: each team's details from the latest payload that lists them.

    ``ordinal`` is the team's 1-based position in that payload. Roster-only
    fetches list teams by id alone and are not used here.
    """
    t = payloads.select("league_id", "season", "fetchedAt", F.posexplode("teams").alias("pos", "t")).filter(
        F.col("t.location").isNotNull() | F.col("t.nickname").isNotNull()
    )
    latest = F.max_by(
        F.struct((F.col("pos") + 1).alias("ordinal"), "t.abbrev", "t.location", "t.nickname", "t.division"),
        "fetchedAt",
    )
    return (
        t.groupBy("league_id", "season", F.col("t.id").alias("team_id"))
        .agg(latest.alias("d"))
        .select("league_id", "season", "team_id", "d.*")
        .select(*TEAMS.fieldNames())
    )


def payload_roster_entries(payloads: DataFrame) -> DataFrame:
    """The ``roster_entries`` rows of every roster payload: one per player per team per fetch."""
    teams = payloads.select(
        "league_id", "season", F.coalesce("scoringPeriodId", "snapshot_week").alias("scoring_period"),
        "fetchedAt", F.explode("teams").alias("t"),
    )
    e = teams.select(
        "league_id", "season", "scoring_period", "fetchedAt", F.col("t.id").alias("team_id"),
        F.explode("t.roster.entries").alias("e"),
    )
    p = "e.playerPoolEntry"
    return e.select(
        "league_id", "season", "scoring_period", "team_id",
        F.col(f"{p}.player.id").alias("player_id"), F.col(f"{p}.player.fullName").alias("player_name"),
        F.col(f"{p}.player.defaultPosition").alias("position"), F.col("e.lineupSlotId").alias("lineup_slot_id"),
        F.col(f"{p}.player.proTeam").alias("pro_team"), F.col(f"{p}.player.injuryStatus").alias("injury_status"),
        F.col(f"{p}.appliedStatTotal").alias("applied_total"), F.col(f"{p}.projectedStatTotal").alias("projected_total"),
        F.col("e.acquisitionDate").alias("acquisition_date"), F.col("e.acquisitionType").alias("acquisition_type"),
        F.col("fetchedAt").alias("fetched_at"),
    ).select(*ROSTER_ENTRIES.fieldNames())


class PayloadLeagueData(LeagueData):
    """A data folder's tables, with ``teams``, ``matchups`` and ``roster_entries`` taken from saved payloads."""

    def __init__(self, spark: SparkSession, root: str, payload_root: str, multi_line: bool = False):
        super().__init__(spark, root)
        self.payload_root = payload_root
        self.multi_line = multi_line

    def __getattr__(self, table: str) -> DataFrame:
        flatten = {"teams": payload_teams, "matchups": payload_matchups, "roster_entries": payload_roster_entries}
        if table in flatten:
            return flatten[table](read_payloads(self.spark, self.payload_root, self.multi_line))
        return super().__getattr__(table)
