"""Jobs that start from files and documents as they were saved, instead of from clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.operators import documents as DC
from huddle.schemas import ARCHIVED_ROSTER
from huddle.session import work_dir
from huddle.sources.snapshots import read_archive
from huddle.sources.tables import LeagueData, read_back, write_by_season

_NAMES = {"name": "player_name", "slot": "slot_id", "fullname": "team_name"}
#: The columns of archived roster files, oldest layout first. ``teamId`` once meant the team's place in the list.
ROSTER_LAYOUTS = (
    {**_NAMES, "rowid": "ordinal", "teamId": "team_id"},
    {**_NAMES, "teamId": "ordinal", "id": "team_id"},
    {**_NAMES, "teamId1": "ordinal", "teamId": "team_id"},
)


def archive_import(spark: SparkSession, archive: str, out: str | None = None) -> DataFrame:
    """The weekly roster files under ``archive`` in all their layouts as one table, saved by season and read back."""
    rosters = read_archive(spark, archive, "roster", ARCHIVED_ROSTER, ROSTER_LAYOUTS)
    path = out or work_dir(spark, "archive_import")
    write_by_season(rosters, path)
    return read_back(rosters, path)


def payload_recap(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each team's recap line straight from the saved league documents.

    Saves, all by season: ``games`` and ``rosters`` (as the latest document lists them),
    ``unusable`` (documents set aside, with the reason) and ``recap``, which is returned.
    """
    path = out or work_dir(spark, "payload_recap")

    def saved(df: DataFrame, name: str) -> DataFrame:
        write_by_season(df, f"{path}/{name}")
        return read_back(df, f"{path}/{name}")

    docs = DC.parse_documents(LeagueData(spark, root).league_payloads)
    saved(docs.filter("reason is not null").drop("schedule", "teams"), "unusable")
    return saved(DC.recap_lines(saved(DC.document_games(docs), "games"), saved(DC.document_rosters(docs), "rosters")), "recap")
