"""Importing files and documents as they were saved. All files, names and documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import compare as C
from conftest import data_dir
from huddle.operators import documents as DC
from huddle.plans import imports
from huddle.plans.season_sql import PAYLOAD_RECAP
from huddle.schemas import LEAGUE_PAYLOADS, TEAMS
from huddle.sources.snapshots import read_csv_table

ROW = '7,2020-09-01,{name},{points},{slot},0,{a},AB,{b},"Oak, Hill",Owls,{owners}{team},{division}\n'


def week_file(root, season, week, header, rows):
    folder = root / f"season={season}" / f"roster_wk{week}.csv"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"part-{len(list(folder.iterdir()))}.csv").write_text(header + "".join(rows), newline="")


def test_three_layouts_come_back_as_one_table(spark, tmp_path):
    head = "league_id,add_date,name,points,slot,bench,{},abbrev,{},location,nickname,{}fullname,division\n"
    oldest, middle, latest = head.format("rowid", "teamId", ""), head.format("teamId", "id", "owners,"), head.format("teamId1", "teamId", "owners,")
    row = lambda **k: ROW.format(**{"points": 8.5, "slot": 2, "a": 1, "b": 200, "owners": "", "team": "Oak Owls", "division": "East"} | k)
    week_file(tmp_path, 2020, 3, oldest, [row(name='"Lee, ""Bo"""'), row(name='" two\nlines\r\n "', points="NA")])
    week_file(tmp_path, 2020, 3, oldest, [row(name="Twice"), row(name="Twice")])
    week_file(tmp_path, 2021, 11, middle, [row(name="Middle", owners="NA,", division="")])
    week_file(tmp_path, 2022, 1, latest, [row(name="NA", owners="NA,", team="NA", a="NA", division="NA", slot="?")])
    week_file(tmp_path, 2022, 2, latest, [])
    week_file(tmp_path, 2022, "", latest, [row(name="no week", owners="NA,")])
    found = imports.archive_import(spark, str(tmp_path), str(tmp_path / "out"))
    day = dt.date(2020, 9, 1)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (7, 2020, 3, 200, 1, "Oak Owls", "East", 'Lee, "Bo"', day, 2, 0, 8.5),
        (7, 2020, 3, 200, 1, "Oak Owls", "East", " two\nlines\r\n ", day, 2, 0, None),
        *[(7, 2020, 3, 200, 1, "Oak Owls", "East", "Twice", day, 2, 0, 8.5)] * 2,
        (7, 2021, 11, 200, 1, "Oak Owls", None, "Middle", day, 2, 0, 8.5),
        (7, 2022, 1, 200, None, None, None, None, day, None, 0, 8.5),
    ], key=str)


def test_files_with_other_column_orders_are_read_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("league_id,team_id,ordinal\n7,8,1\n")
    (tmp_path / "b.csv").write_text("ordinal,team_id,season,league_id\n2,9,2021,7\n")
    (tmp_path / "empty.csv").write_text("")
    rows = read_csv_table(spark, str(tmp_path), TEAMS).select("league_id", "season", "team_id", "ordinal").collect()
    assert sorted(map(tuple, rows), key=str) == [(7, 2021, 9, 2), (7, None, 8, 1)]


def test_an_unknown_layout_is_an_error(spark, tmp_path):
    week_file(tmp_path, 2020, 1, "who,what\n", ["1,2\n"])
    with pytest.raises(ValueError, match="no layout fits .*who, what"):
        imports.archive_import(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_payload_recap_matches_reference_sql(spark, name):
    found = imports.payload_recap(spark, data_dir(name))
    wanted = C.rows_of_duck(C.duck(data_dir(name)), PAYLOAD_RECAP, found.columns)
    assert not C.diff(C.rows_of_spark(found, found.columns), wanted)


def schedule(*games):
    return json.dumps({"schedule": [{"id": i, "home": {"teamId": h, "totalPoints": hp}, "away": {"teamId": a, "totalPoints": ap}} for i, h, hp, a, ap in games]})


def roster(*teams):
    return json.dumps({"teams": [{"id": i, "location": "Oak ", "nickname": n, **({} if e is None else {"roster": {"entries": e}})} for i, n, e in teams]})


def entry(slot, points, day=None):
    acquired = day and int(dt.datetime(2021, 10, day, 23, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return {"playerId": 5, "lineupSlotId": slot, "acquisitionDate": acquired, "playerPoolEntry": {"appliedStatTotal": points}}


def documents(spark, *bodies):
    rows = [(i, 7, 2021, week, view, dt.datetime(2021, 10, day, 1, tzinfo=dt.timezone.utc), body) for i, (view, week, day, body) in enumerate(bodies)]
    return DC.parse_documents(spark.createDataFrame(rows, LEAGUE_PAYLOADS))


def test_broken_documents_are_set_aside_with_a_reason(spark):
    good = schedule((1, 1, 90.0, 2, 80.0))
    broken = [good[:-1], good + good, f"{good},{good}", good + "]", good + "] }", f"[{good}]", '"Try again later"', "null", "", None, "<html>"]
    docs = documents(spark, *[("schedule", 1, 1, b) for b in broken], ("roster", 1, 1, good), ("news", 1, 1, good), ("schedule", 1, 1, '{"schedule": {}}'), ("schedule", 1, 1, f" {good}\n"))
    reasons = [r.reason for r in docs.orderBy("payload_id").collect()]
    assert reasons == ["not one complete JSON object"] * len(broken) + ["no list of teams", "unknown view", "no list of schedule", None]
    assert DC.document_games(docs).count() == 1


def test_the_latest_document_counts_for_each_game_and_team(spark):
    docs = documents(
        spark,
        ("schedule", 3, 9, schedule((1, 1, 100.004, 2, 100.0), (2, 1, 70.0, 3, 0.0), (3, 3, 50.0, 1, 60.0))),
        ("schedule", 2, 2, schedule((1, 1, 10.0, 2, 99.0), (4, 2, 80.5, 3, 70.25))),
        ("roster", 2, 10, roster((1, "Owls ", [entry(20, 3.333, 3), entry(23, None, 4), entry(0, 50.0), None]), (2, "Elks", []))),
        ("roster", 1, 3, roster((1, "Old", [entry(20, 1.0)]), (3, "Rams", None))),
        ("roster", 1, 3, roster((3, "Rams II", None))),
    )
    found = {r.team_id: tuple(r)[2:] for r in DC.recap_lines(DC.document_games(docs), DC.document_rosters(docs)).collect()}
    assert found == {  # 100.004 rounds to a tie, which both lose; the 3rd is not later than seven days before the 10th
        1: (2, 1, "Oak  Owls ", 1, 1, 160.0, 150.0, 4, 3.33, 1),
        2: (2, 2, "Oak  Elks", 1, 1, 180.5, 170.25, 0, 0.0, 0),
        3: (1, 3, "Oak  Rams II", 0, 2, 120.25, 140.5, 0, 0.0, 0),
    }
