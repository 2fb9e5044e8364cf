"""CSV snapshot files: exact round trip of awkward values, and which files count as snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from huddle.schemas import ROSTER
from huddle.sources.snapshots import CSV_OPTIONS, read_csv_snapshots, write_csv_snapshots

# Made-up roster rows with a comma, quotes, a line break, an empty string and nulls in them.
ROWS = [
    (1, 2023, 1, 10, 100, "Smith, Jr.", "RB", 2, "RB", 0, "NYG", 12.5, dt.date(2023, 9, 1)),
    (1, 2023, 1, 10, 101, 'Bo "The Arm" Lee', "QB", 0, "QB", 0, None, None, None),
    (1, 2023, 2, 10, 100, "Line\nBreak", "RB", 20, "BE", 1, "", 0.0, dt.date(2023, 9, 8)),
    (2, 2024, 11, 20, -16001, "Bears D/ST", "DST", 16, "DST", 0, "CHI", -1.25, None),
]


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*ROSTER.fieldNames()).collect())


def test_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ROWS, ROSTER)
    root = str(tmp_path / "csv")
    write_csv_snapshots(df, root, "roster")
    back = read_csv_snapshots(spark, root, "roster", ROSTER)
    assert back.schema == ROSTER
    assert _sorted(back) == _sorted(df)


def test_rewriting_a_week_replaces_only_that_snapshot(spark, tmp_path):
    df = spark.createDataFrame(ROWS, ROSTER)
    root = str(tmp_path / "csv")
    write_csv_snapshots(df, root, "roster")
    changed = df.filter("season = 2023 AND week = 1").withColumn("points", F.lit(1.0))
    write_csv_snapshots(changed, root, "roster")
    back = {(r.season, r.week, r.player_id): r.points for r in read_csv_snapshots(spark, root, "roster", ROSTER).collect()}
    assert back[(2023, 1, 100)] == 1.0 and back[(2023, 2, 100)] == 0.0 and back[(2024, 11, -16001)] == -1.25
    assert len(back) == len(ROWS)


def test_unnumbered_and_header_only_files(spark, tmp_path):
    df = spark.createDataFrame(ROWS, ROSTER)
    root = str(tmp_path / "csv")
    write_csv_snapshots(df, root, "roster")
    body = df.drop("season", "week")
    body.write.options(**CSV_OPTIONS).csv(f"{root}/season=2023/roster_wk.csv")
    body.filter(F.lit(False)).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{root}/season=2023/roster_wk7.csv")
    back = read_csv_snapshots(spark, root, "roster", ROSTER)
    assert _sorted(back) == _sorted(df)


def test_csv_table_reader_maps_an_old_layout(spark, tmp_path):
    from huddle.schemas import TEAMS
    from huddle.sources.snapshots import read_csv_table

    # Made-up team files: an old layout with camel-case names and no division, and the current layout.
    old = tmp_path / "teams_old.csv"
    old.write_text('leagueId,season,teamId,ordinal,abbrev,location,nickname\n'
                   '7,2020,1,1,AB,"Oak, Hill",Owls\n7,2020,2,-,CD,NA,Crows\n')
    new = tmp_path / "teams_new.csv"
    new.write_text("league_id,season,team_id,ordinal,abbrev,location,nickname,division\n"
                   "7,2021,1,1,AB,Oak Hill,Owls,East\n")
    header_only = tmp_path / "teams_empty.csv"
    header_only.write_text("league_id,season,team_id,ordinal,abbrev,location,nickname,division\n")
    renames = {"leagueId": "league_id", "teamId": "team_id"}
    got = (
        read_csv_table(spark, str(old), TEAMS, renames)
        .unionByName(read_csv_table(spark, str(new), TEAMS))
        .unionByName(read_csv_table(spark, str(header_only), TEAMS))
    )
    assert got.schema == TEAMS
    assert sorted(tuple(r) for r in got.collect()) == [
        (7, 2020, 1, 1, "AB", "Oak, Hill", "Owls", None),
        (7, 2020, 2, None, "CD", None, "Crows", None),
        (7, 2021, 1, 1, "AB", "Oak Hill", "Owls", "East"),
    ]


def test_reading_chosen_weeks_only(spark, tmp_path):
    df = spark.createDataFrame(ROWS, ROSTER)
    root = str(tmp_path / "csv")
    write_csv_snapshots(df, root, "roster")
    back = read_csv_snapshots(spark, root, "roster", ROSTER, weeks=[2, 11])
    assert sorted((r.season, r.week) for r in back.collect()) == [(2023, 2), (2024, 11)]
