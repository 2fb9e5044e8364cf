"""The weekly job run again as the season goes on, into one folder and with its default call.

Inputs are the given tables of one season, cut off at a week for each league;
cutting them is made up for the test, the rows are not changed.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from huddle.plans import league as L
from huddle.plans import refresh as RF

RUNNING, FINISHED = 2025, 2023


def as_of(spark, folder, season: int, weeks: dict[int, int], adds: bool = True) -> str:
    """The tables as saved when each league had played up to its week."""
    upto = F.create_map(*[F.lit(x) for kv in weeks.items() for x in kv])[F.col("league_id")]
    for table in ("teams", "week_dates", "draft_picks", "roster_moves", "players"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").where(F.col("season") == season).write.parquet(f"{folder}/{table}.parquet")
    games = spark.read.parquet(f"{data_dir('sf0.001')}/matchups.parquet").where(F.col("season") == season)
    games.where(F.col("snapshot_week") <= upto).write.parquet(f"{folder}/matchups.parquet")
    rosters = spark.read.parquet(f"{data_dir('sf0.001')}/roster_entries.parquet").where(F.col("season") == season)
    rosters = rosters.where(F.col("scoring_period") <= upto)
    if not adds:
        rosters = rosters.withColumn("acquisition_date", F.lit(None).cast("long"))
    rosters.write.parquet(f"{folder}/roster_entries.parquet")
    return str(folder)


def leagues_of(spark, season):
    found = spark.read.parquet(f"{data_dir('sf0.001')}/matchups.parquet").where(F.col("season") == season)
    return sorted(r[0] for r in found.select("league_id").distinct().collect())


def saved_leagues(spark, out, output, week):
    rows = spark.read.parquet(f"{out}/{output}").where(F.col("snapshot_week") == week)
    return {r[0] for r in rows.select("league_id").distinct().collect()}


def test_later_weeks_add_to_earlier_ones_and_lagging_leagues_delete_nothing(spark, tmp_path):
    out, leagues = str(tmp_path / "out"), leagues_of(spark, RUNNING)
    first = as_of(spark, tmp_path / "a", RUNNING, dict.fromkeys(leagues, 9))
    weeks = {(r.league_id, r.snapshot_week) for r in RF.weekly_refresh(spark, first, out=out).collect()}
    assert weeks == {(i, 9) for i in leagues}
    # One league still stands at week 9, and no adds are known any more.
    lagging = leagues[0]
    second = as_of(spark, tmp_path / "b", RUNNING, {i: 9 if i == lagging else 11 for i in leagues}, adds=False)
    manifest = RF.weekly_refresh(spark, second, out=out).collect()
    assert {(r.league_id, r.snapshot_week) for r in manifest} == {(i, 9 if i == lagging else 11) for i in leagues}
    assert saved_leagues(spark, out, "results", 9) == set(leagues)
    assert saved_leagues(spark, out, "results", 11) == set(leagues) - {lagging}
    assert {r["rows"] for r in manifest if r.output == "recent_adds"} == {0}
    assert lagging not in saved_leagues(spark, out, "recent_adds", 9)


def test_a_finished_season_has_an_empty_preview(spark, tmp_path):
    root = as_of(spark, tmp_path / "a", FINISHED, dict.fromkeys(leagues_of(spark, FINISHED), 99))
    manifest = RF.weekly_refresh(spark, root, out=str(tmp_path / "out")).collect()
    assert {r["rows"] for r in manifest if r.output == "preview"} == {0}


def test_tables_without_rows_are_read_back_with_their_columns(spark, tmp_path):
    root = as_of(spark, tmp_path / "a", RUNNING, dict.fromkeys(leagues_of(spark, RUNNING), 0))
    standings = L.league_standings(spark, root)
    assert standings.count() == 0 and "team_points" in standings.columns
    review = L.season_review(spark, root)
    assert review.count() == 0 and "league_id" in review.columns


def test_corrected_names_and_dates_appear_after_a_rerun(spark, tmp_path):
    """The corrections are made up for the test: another nickname for every team, and closing dates a year later."""
    league = leagues_of(spark, FINISHED)[0]
    old = as_of(spark, tmp_path / "old", FINISHED, {league: 5})
    new, out = str(tmp_path / "new"), str(tmp_path / "out")
    RF.weekly_refresh(spark, old, out=out)
    assert spark.read.parquet(f"{out}/recent_adds").count() > 0
    tables = {t: spark.read.parquet(f"{old}/{t}.parquet") for t in ("teams", "week_dates", "draft_picks", "roster_moves", "players", "matchups", "roster_entries")}
    for name, table in tables.items():
        (table.withColumn("nickname", F.lit("Corrected")) if name == "teams" else table).write.parquet(f"{new}/{name}.parquet")
    RF.weekly_refresh(spark, new, out=out)
    assert spark.read.parquet(f"{out}/rosters").where("team_name not like '% Corrected'").count() == 0
    later = tables["week_dates"].withColumn("date_text", F.lit(f"{FINISHED + 1}-12-30"))
    later.write.mode("overwrite").parquet(f"{new}/week_dates.parquet")
    RF.weekly_refresh(spark, new, out=out)
    assert spark.read.parquet(f"{out}/recent_adds").count() == 0
