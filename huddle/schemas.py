"""Declared schemas of the saved league tables.

Reading with a fixed schema means no inference pass over the files, a stable
column order and types, and column pruning straight down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TEAMS = _struct(
    ("league_id", _L), ("season", _I), ("team_id", _L), ("ordinal", _I),
    ("abbrev", _S), ("location", _S), ("nickname", _S), ("division", _S),
)

MATCHUPS = _struct(
    ("league_id", _L), ("season", _I), ("snapshot_week", _I), ("fetched_at", _TS),
    ("matchup_id", _L), ("matchup_period_id", _I),
    ("home_team_id", _L), ("home_total", _D), ("away_team_id", _L), ("away_total", _D),
)

ROSTER_ENTRIES = _struct(
    ("league_id", _L), ("season", _I), ("scoring_period", _I), ("team_id", _L),
    ("player_id", _L), ("player_name", _S), ("position", _S), ("lineup_slot_id", _I),
    ("pro_team", _S), ("injury_status", _S), ("applied_total", _D), ("projected_total", _D),
    ("acquisition_date", _L), ("acquisition_type", _S), ("fetched_at", _TS),
)

DRAFT_PICKS = _struct(
    ("league_id", _L), ("season", _I), ("draft_id", _L), ("round", _I), ("pick", _I),
    ("team_id", _L), ("player_id", _L), ("player_name", _S), ("picked_at", _TS),
)

MOVE_ITEM = _struct(("type", _S), ("player_id", _L), ("from_team_id", _L), ("to_team_id", _L))

ROSTER_MOVES = _struct(
    ("txn_id", _L), ("league_id", _L), ("season", _I), ("scoring_period", _I),
    ("processed_at", _TS), ("type", _S), ("status", _S), ("items", T.ArrayType(MOVE_ITEM, True)),
)

WEEK_DATES = _struct(("season", _I), ("week", _I), ("date_text", _S))

PLAYERS = _struct(
    ("season", _I), ("player_id", _L), ("full_name", _S), ("first_name", _S), ("last_name", _S),
    ("position", _S), ("pro_team", _S), ("age", _I), ("college", _S), ("years_exp", _I),
)

STAT = _struct(("stat", _S), ("value", _D))

STAT_PROJECTIONS = _struct(
    ("season", _I), ("source", _S), ("player_id", _L), ("position", _S),
    ("stats", T.ArrayType(STAT, True)),
)

MARKET_QUOTES = _struct(("season", _I), ("source", _S), ("player_id", _L), ("metric", _S), ("value", _D))

RANKINGS_RAW = _struct(
    ("season", _I), ("rk", _S), ("tiers", _S), ("player_name", _S),
    ("team", _S), ("pos", _S), ("bye_week", _S),
)

SCORING_RULES = _struct(("rule_id", _I), ("kind", _S), ("stat", _S), ("threshold", _I), ("points", _D))

LEAGUE_PAYLOADS = _struct(
    ("payload_id", _L), ("league_id", _L), ("season", _I), ("scoring_period", _I), ("view", _S), ("fetched_at", _TS), ("body", _S),
)

TABLES: dict[str, T.StructType] = {
    "teams": TEAMS,
    "matchups": MATCHUPS,
    "roster_entries": ROSTER_ENTRIES,
    "draft_picks": DRAFT_PICKS,
    "roster_moves": ROSTER_MOVES,
    "week_dates": WEEK_DATES,
    "players": PLAYERS,
    "stat_projections": STAT_PROJECTIONS,
    "market_quotes": MARKET_QUOTES,
    "rankings_raw": RANKINGS_RAW,
    "scoring_rules": SCORING_RULES,
    "league_payloads": LEAGUE_PAYLOADS,
}

# The canonical weekly roster table produced by ingest and read back from snapshots.
ROSTER = _struct(
    ("league_id", _L), ("season", _I), ("week", _I), ("team_id", _L), ("player_id", _L),
    ("player_name", _S), ("position", _S), ("slot_id", _I), ("slot", _S), ("bench", _I),
    ("pro_team", _S), ("points", _D), ("add_date", T.DateType()),
)

# Weekly rosters with their teams, as imported from archived files.
ARCHIVED_ROSTER = _struct(
    ("league_id", _L), ("season", _I), ("week", _I), ("team_id", _L), ("ordinal", _I), ("team_name", _S), ("division", _S),
    ("player_name", _S), ("add_date", T.DateType()), ("slot_id", _I), ("bench", _I), ("points", _D),
)
