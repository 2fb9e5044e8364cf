"""The weekly refresh job: derive and save every league's tables for its latest week.

For each league-season, ``W`` is its greatest week with a played game. The
job writes eight outputs for that week, each partitioned by ``season`` and
``snapshot_week`` under ``<out>/<output>``, replacing only the partitions of
this run's weeks (dynamic partition overwrite) and in them only the leagues
that this run places there, and returns a manifest: the
number of rows each output holds for each league-season.

Layout of ``out``::

    _stage/<run_id>/current    current row of every game (lineage cut, shared)
    _stage/<run_id>/rosters    current roster rows (lineage cut, shared)
    <output>/season=/snapshot_week=/   the saved outputs
    _stage/<run_id>/kept/<output>   rows of other leagues in the partitions to be replaced
    _manifest/<run_id>/<output>        per league-season row counts

The job is restartable. Every step is a Spark write whose commit leaves a
``_SUCCESS`` marker; a step whose marker exists is skipped when the job is
started again with the same ``run_id``. An output counts as complete only once
its manifest is committed, after its data: a stop between the two rewrites the
output, and since the rewrite replaces whole partitions no row is written
twice. Readers see whole partitions only: Spark moves a partition into place
at job commit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY
from huddle.operators import ingest as I
from huddle.operators import matchups as M
from huddle.operators import rosters as R
from huddle.operators import standings as S
from huddle.plans.league import LeagueTables
from huddle.schemas import ROSTER
from huddle.session import work_dir
from huddle.sources.files import exists, is_complete
from huddle.sources.tables import read_back, write_by_season

OUTPUTS = (
    "results", "standings", "top_scores", "rosters", "bench_points", "recent_adds", "scoreboard", "preview",
)
MANIFEST_COLUMNS = ["league_id", "season", "output", "snapshot_week", "rows"]


class StagedTables(LeagueTables):
    """League tables whose two expensive bases are read from the job's staged copies."""

    def __init__(self, spark: SparkSession, root: str, stage: str):
        super().__init__(spark, root)
        self.stage = stage

    @cached_property
    def current(self) -> DataFrame:
        return _staged(self.spark, I.current_matchups(self.raw.matchups), f"{self.stage}/current")

    @cached_property
    def rosters(self) -> DataFrame:
        path = f"{self.stage}/rosters"
        if not is_complete(self.spark, path):
            write_by_season(I.rosters(self.raw.roster_entries), path, "week")
        return self.spark.read.schema(ROSTER).parquet(path).select(*ROSTER.fieldNames())


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_weeks(game_results: DataFrame) -> DataFrame:
    """``league_id, season, week``: each league-season's greatest week with a played game."""
    return game_results.groupBy(*LEAGUE_KEY).agg(F.max("week").alias("week"))


def output_tables(t: LeagueTables, weeks: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The eight outputs, each as its own query defines it, for each league-season's week; made only when called."""
    return {
        "results": lambda: t.results,
        "standings": lambda: t.standings,
        "top_scores": lambda: S.top_scores(t.team_games, t.teams),
        "rosters": lambda: R.week_lineups(t.rosters, t.teams, weeks),
        "bench_points": lambda: R.bench_points(t.rosters, t.teams, weeks),
        "recent_adds": lambda: R.recent_adds(t.rosters, t.calendar, weeks),
        "scoreboard": lambda: M.scoreboard(t.results, t.teams),
        "preview": lambda: M.matchup_preview(t.schedule, t.team_games, t.teams, weeks),
    }


def _snapshot_weeks(weeks: DataFrame) -> DataFrame:
    return weeks.select(*LEAGUE_KEY, F.col("week").alias("snapshot_week"))


def write_output(df: DataFrame, weeks: DataFrame, path: str, aside: str) -> DataFrame:
    """Save one output's rows of this run, tagged and partitioned by their league's refresh week; return the table.

    A partition of this run's weeks can also hold leagues that this run places
    in another week. Their saved rows are first copied to ``aside`` and written
    again with the new ones. A partition that gets no rows at all is emptied.
    """
    spark = df.sparkSession
    snap = _snapshot_weeks(weeks)
    tagged = df.join(snap, LEAGUE_KEY, "inner")
    if not exists(spark, path):
        write_by_season(tagged, path, "snapshot_week")
        return read_back(tagged, path)
    part = ["season", "snapshot_week"]
    saved = read_back(tagged, path).join(snap.select(*part).distinct(), part, "left_semi")
    if not is_complete(spark, aside):
        saved.join(snap, [*LEAGUE_KEY, "snapshot_week"], "left_anti").write.mode("overwrite").parquet(aside)
    before = {tuple(r) for r in saved.select(*part).distinct().collect()}
    kept = read_back(tagged, aside)
    write_by_season(tagged.unionByName(kept), path, "snapshot_week")
    now = {tuple(r) for r in tagged.select(*part).union(kept.select(*part)).distinct().collect()}
    for season, week in sorted(before - now):
        spark.createDataFrame([], tagged.drop(*part).schema).write.mode("overwrite").parquet(f"{path}/season={season}/snapshot_week={week}")
    return read_back(tagged, path)


def output_manifest(name: str, saved: DataFrame, weeks: DataFrame) -> DataFrame:
    """Rows the saved output holds for each league-season at its refresh week (0 when none)."""
    snap = _snapshot_weeks(weeks)
    counts = (
        saved.join(snap, [*LEAGUE_KEY, "snapshot_week"], "left_semi")
        .groupBy(*LEAGUE_KEY, "snapshot_week")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return snap.join(counts, [*LEAGUE_KEY, "snapshot_week"], "left").select(
        *LEAGUE_KEY, F.lit(name).alias("output"), "snapshot_week",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def input_version(t: LeagueTables) -> str:
    """A run id that changes with the input.

    Fetched rows change with their latest fetch and their number. Teams and week
    dates carry no fetch time, so their content counts, whatever the order of rows.
    """
    both = t.raw.matchups.select("fetched_at").union(t.raw.roster_entries.select("fetched_at"))
    r = both.agg(F.max(F.unix_micros("fetched_at")).alias("latest"), F.count(F.lit(1)).alias("n")).first()
    parts = [f"{r.latest or 0}-{r.n}"]
    for table in (t.raw.teams, t.raw.week_dates):
        content = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")).cast("string")
        parts.append(f"{(table.agg(content.alias('sum')).first().sum or '0').replace('-', 'm')}")
    return "-".join(parts)


def weekly_refresh_into(
    spark: SparkSession,
    root: str,
    out: str,
    run_id: str | None = None,
    outputs: Iterable[str] = OUTPUTS,
) -> DataFrame:
    """Run (or resume) the weekly refresh of ``run_id`` into ``out``; return the manifest so far.

    Without a ``run_id`` the input names the run: a stopped job started again
    on the same input resumes, new input starts a new run. ``outputs`` limits the run to some outputs; the manifest returned covers
    every output completed under ``run_id``.
    """
    run_id = run_id or input_version(LeagueTables(spark, root))
    stage = f"{out}/_stage/{run_id}"
    manifest_root = f"{out}/_manifest/{run_id}"
    t = StagedTables(spark, root, stage)
    weeks = _staged(spark, refresh_weeks(t.results), f"{stage}/weeks")
    tables = output_tables(t, weeks)
    for name in outputs:
        manifest_path = f"{manifest_root}/{name}"
        if is_complete(spark, manifest_path):
            continue
        data_path = f"{out}/{name}"
        saved = write_output(tables[name](), weeks, data_path, f"{stage}/kept/{name}")
        output_manifest(name, saved, weeks).write.mode("overwrite").parquet(manifest_path)
    return read_manifest(spark, manifest_root)


def read_manifest(spark: SparkSession, manifest_root: str) -> DataFrame:
    """The committed manifests of one run, all outputs together."""
    done = [f"{manifest_root}/{n}" for n in OUTPUTS if is_complete(spark, f"{manifest_root}/{n}")]
    if not done:
        schema = "league_id bigint, season int, output string, snapshot_week int, rows bigint"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*done).select(*MANIFEST_COLUMNS)


def weekly_refresh(spark: SparkSession, root: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    """The weekly job over a data folder: save all eight outputs and return the manifest."""
    return weekly_refresh_into(spark, root, out or work_dir(spark, "weekly_refresh"), run_id)
