"""League payloads: tables written as platform-style JSON documents flatten back to the same rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import compare as C
from conftest import data_dir
from huddle.schemas import MATCHUPS, ROSTER_ENTRIES, TEAMS
from huddle.sources import payloads as PL
from huddle.sources.tables import read_table

TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _schedule_docs(matchups):
    game = F.struct(
        F.col("matchup_id").alias("id"), F.col("matchup_period_id").alias("matchupPeriodId"),
        F.struct(F.col("away_team_id").alias("teamId"), F.col("away_total").alias("totalPoints")).alias("away"),
        F.struct(F.col("home_team_id").alias("teamId"), F.col("home_total").alias("totalPoints")).alias("home"),
    )
    return matchups.groupBy("league_id", "season", "snapshot_week", F.col("fetched_at").alias("fetchedAt")).agg(
        F.collect_list(game).alias("schedule")
    )


def _roster_docs(entries):
    player = F.struct(
        F.col("player_id").alias("id"), F.col("player_name").alias("fullName"),
        F.col("position").alias("defaultPosition"), F.col("pro_team").alias("proTeam"),
        F.col("injury_status").alias("injuryStatus"),
    )
    entry = F.struct(
        F.col("acquisition_date").alias("acquisitionDate"), F.col("acquisition_type").alias("acquisitionType"),
        F.col("lineup_slot_id").alias("lineupSlotId"),
        F.struct(F.col("applied_total").alias("appliedStatTotal"), F.col("projected_total").alias("projectedStatTotal"),
                 player.alias("player")).alias("playerPoolEntry"),
    )
    keys = ["league_id", "season", "scoring_period", "fetched_at"]
    per_team = entries.groupBy(*keys, "team_id").agg(F.collect_list(entry).alias("entries"))
    team = F.struct(F.col("team_id").alias("id"), F.struct("entries").alias("roster"))
    return per_team.groupBy(*keys).agg(F.collect_list(team).alias("teams")).select(
        "league_id", "season", F.col("scoring_period").alias("snapshot_week"),
        F.col("scoring_period").alias("scoringPeriodId"), F.col("fetched_at").alias("fetchedAt"), "teams",
    )


def _team_docs(teams):
    team = F.struct(
        "ordinal", F.col("team_id").alias("id"), "abbrev", "location", "nickname", "division",
    )
    ordered = F.transform(F.sort_array(F.collect_list(team)), lambda t: t.dropFields("ordinal"))
    return teams.groupBy("league_id", "season").agg(ordered.alias("teams")).select(
        "league_id", "season", F.lit(0).alias("snapshot_week"),
        F.lit("2019-01-01T00:00:00Z").cast("timestamp").alias("fetchedAt"), "teams",
    )


def test_payloads_flatten_back_to_the_tables(spark, tmp_path):
    root = data_dir("odd")
    matchups, entries, teams = (read_table(spark, root, t) for t in ("matchups", "roster_entries", "teams"))
    out = str(tmp_path / "payloads")
    for docs in (_schedule_docs(matchups), _roster_docs(entries), _team_docs(teams)):
        docs.write.mode("append").option("timestampFormat", TS).partitionBy(
            "league_id", "season", "snapshot_week"
        ).json(out)
    payloads = PL.read_payloads(spark, out)
    for flat, table, schema in (
        (PL.payload_matchups(payloads), matchups, MATCHUPS),
        (PL.payload_roster_entries(payloads), entries, ROSTER_ENTRIES),
        (PL.payload_teams(payloads), teams, TEAMS),
    ):
        cols = schema.fieldNames()
        assert flat.schema == schema
        assert Counter(C.rows_of_spark(flat, cols)) == Counter(C.rows_of_spark(table, cols))


def test_standings_from_payloads_equal_standings_from_tables(spark, tmp_path):
    from huddle.operators import standings as S
    from huddle.plans.league import LeagueTables

    root = data_dir("odd")
    out = str(tmp_path / "payloads")
    matchups, teams = read_table(spark, root, "matchups"), read_table(spark, root, "teams")
    for docs in (_schedule_docs(matchups), _team_docs(teams)):
        docs.write.mode("append").option("timestampFormat", TS).partitionBy(
            "league_id", "season", "snapshot_week"
        ).json(out)
    from_payloads = LeagueTables(spark, root, raw=PL.PayloadLeagueData(spark, root, out))
    from_tables = LeagueTables(spark, root)
    a = S.league_standings(from_payloads.team_games, from_payloads.teams, 10)
    b = S.league_standings(from_tables.team_games, from_tables.teams, 10)
    cols = b.columns
    assert Counter(C.rows_of_spark(a, cols)) == Counter(C.rows_of_spark(b, cols))
