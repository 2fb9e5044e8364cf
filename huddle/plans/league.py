"""League jobs over a data folder: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the saved tables as ``<table>.parquet``.
:class:`LeagueTables` derives the canonical tables once per job and every
query below composes the operators over them. Jobs that save a table write it
under the session's shared checkpoint folder (or ``out`` when given) and
return what they wrote, read back.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY
from huddle.functions.groups import spread
from huddle.operators import audit as A
from huddle.operators import draft as D
from huddle.operators import history as H
from huddle.operators import ingest as I
from huddle.operators import leaguewide as LW
from huddle.operators import lineups as LU
from huddle.operators import matchups as M
from huddle.operators import published as P
from huddle.operators import review as RV
from huddle.operators import rosters as R
from huddle.operators import rules as RL
from huddle.operators import standings as S
from huddle.operators import strength as SG
from huddle.operators import trends as T
from huddle.operators.projections import score_stat_lines
from huddle.session import work_dir
from huddle.sources.tables import LeagueData, read_back, write_by_season

DEFAULT_WEEK = 10
# The first season still being played; earlier seasons are complete.
RUNNING_SEASON = 2025
# Weeks rewritten by the roster snapshot job after its first full write.
REWRITTEN_WEEKS = (5, 6)


class LeagueTables:
    """The canonical league tables of one data folder, derived lazily."""

    def __init__(self, spark: SparkSession, root: str, raw: LeagueData | None = None):
        self.spark = spark
        self.raw = raw or LeagueData(spark, root)

    @cached_property
    def teams(self) -> DataFrame:
        return I.teams(self.raw.teams)

    @cached_property
    def current(self) -> DataFrame:
        return I.current_matchups(self.raw.matchups)

    @cached_property
    def results(self) -> DataFrame:
        return I.results(self.current, self.teams)

    @cached_property
    def team_games(self) -> DataFrame:
        return I.team_games(self.results)

    @cached_property
    def schedule(self) -> DataFrame:
        return I.schedule(self.current)

    @cached_property
    def roster_rows(self) -> int:
        """How many roster rows are saved, by the footers of their files."""
        return self.raw.roster_entries.count()

    @cached_property
    def rosters(self) -> DataFrame:
        return I.rosters(spread(self.raw.roster_entries, [*LEAGUE_KEY, "scoring_period", "team_id"], self.roster_rows))

    @cached_property
    def draft(self) -> DataFrame:
        return I.draft(self.raw.draft_picks, self.raw.players)

    @cached_property
    def moves(self) -> DataFrame:
        return I.moves(self.raw.roster_moves)

    @cached_property
    def calendar(self) -> DataFrame:
        return I.calendar(self.raw.week_dates)

    @cached_property
    def players(self) -> DataFrame:
        return self.raw.players

    @cached_property
    def standings(self) -> DataFrame:
        return S.record_standings(self.team_games, self.teams)

    @cached_property
    def player_totals(self) -> DataFrame:
        return R.player_totals(self.rosters)

    @cached_property
    def starter_sources(self) -> DataFrame:
        return D.starter_sources(self.rosters, self.draft)


def _save(spark: SparkSession, df: DataFrame, job: str, out: str | None, *partitions: str) -> DataFrame:
    path = out or work_dir(spark, job)
    write_by_season(df, path, *partitions)
    return read_back(df, path)


# Ingest -----------------------------------------------------------------

def ingest_teams(spark: SparkSession, root: str) -> DataFrame:
    """One clean team row per league-season with display name and division."""
    return LeagueTables(spark, root).teams


def ingest_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every scheduled game, played or not, numbered within its week."""
    return LeagueTables(spark, root).schedule


def ingest_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current result of every played game, saved by season; games with unknown teams are quarantined.

    The quarantine table is written beside the results as ``<out>/_quarantine``.
    """
    t = LeagueTables(spark, root)
    good, bad = I.results_and_quarantine(t.current, t.teams)
    path = out or work_dir(spark, "results")
    write_by_season(bad, f"{path}/_quarantine")
    write_by_season(good, f"{path}/results")
    return read_back(good, f"{path}/results")


def ingest_rosters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current roster row of every player, saved partitioned by season and week."""
    r = LeagueTables(spark, root).rosters
    return _save(spark, r, "rosters", out, "week")


def roster_snapshot_write(
    spark: SparkSession, root: str, out: str | None = None, rewrite_weeks=REWRITTEN_WEEKS
) -> DataFrame:
    """Save every week of the roster table, then rewrite some weeks, and read the table back.

    This is the weekly pattern of a live league: a full backfill once, then
    each refresh overwrites only the weeks it recomputed (restated scores).
    Dynamic partition overwrite replaces exactly the season/week partitions
    present in the rewritten rows; every other week stays as it was.
    """
    r = LeagueTables(spark, root).rosters
    path = out or work_dir(spark, "roster_snapshots")
    write_by_season(r, path, "week")
    write_by_season(r.filter(F.col("week").isin(*rewrite_weeks)), path, "week")
    return read_back(r, path)


def ingest_draft(spark: SparkSession, root: str) -> DataFrame:
    """Clean draft picks with player ids recovered from names."""
    return LeagueTables(spark, root).draft


def ingest_moves(spark: SparkSession, root: str) -> DataFrame:
    """Executed transactions, one row per item."""
    return LeagueTables(spark, root).moves


def calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    """The league calendar with typed dates."""
    return LeagueTables(spark, root).calendar


def team_games(spark: SparkSession, root: str) -> DataFrame:
    """Each played game as two team rows."""
    return LeagueTables(spark, root).team_games


# Standings --------------------------------------------------------------

def record_standings(spark: SparkSession, root: str) -> DataFrame:
    """Win-loss standings with points and two ranks."""
    return LeagueTables(spark, root).standings


def team_points(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """League points through a week."""
    return S.team_points(LeagueTables(spark, root).team_games, week)


def alt_standings(spark: SparkSession, root: str) -> DataFrame:
    """Wins plus weeks strictly above the median, regular season."""
    t = LeagueTables(spark, root)
    return S.alt_standings(t.team_games, t.teams)


def league_standings(spark: SparkSession, root: str, week: int = DEFAULT_WEEK, out: str | None = None) -> DataFrame:
    """Standings of every league after ``week``, saved by season, then read back."""
    t = LeagueTables(spark, root)
    return _save(spark, S.league_standings(t.team_games, t.teams, week), "standings", out)


def league_standings_table(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """The standings of :func:`league_standings` without saving them."""
    t = LeagueTables(spark, root)
    return S.league_standings(t.team_games, t.teams, week)


def victory_margins(spark: SparkSession, root: str) -> DataFrame:
    return S.victory_margins(LeagueTables(spark, root).results)


def standings_awards(spark: SparkSession, root: str) -> DataFrame:
    return S.standings_awards(LeagueTables(spark, root).standings)


def playoff_field(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return S.playoff_field(S.record_standings(t.team_games, t.teams, ("playoff_rank",)))


def division_playoffs(spark: SparkSession, root: str, week: int = 13) -> DataFrame:
    """Division winners and wild cards of every league if its season ended after ``week``."""
    t = LeagueTables(spark, root)
    return S.division_playoffs(S.league_standings(t.team_games, t.teams, week), t.teams)


def top_scores(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return S.top_scores(t.team_games, t.teams)


def bottom_scores(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return S.bottom_scores(t.team_games, t.teams)


def scoring_volatility(spark: SparkSession, root: str) -> DataFrame:
    return S.scoring_volatility(LeagueTables(spark, root).team_games)


# Matchups ---------------------------------------------------------------

def scoreboard(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return M.scoreboard(t.results, t.teams)


def winners_and_losers(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    return M.winners_and_losers(LeagueTables(spark, root).team_games, week)


def trailing_points(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    return M.trailing_points(LeagueTables(spark, root).team_games, week)


def trailing_average(spark: SparkSession, root: str) -> DataFrame:
    return M.trailing_average(LeagueTables(spark, root).team_games)


def matchup_preview(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return M.matchup_preview(t.schedule, t.team_games, t.teams, week)


def point_spread(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return M.point_spread(M.matchup_preview(t.schedule, t.team_games, t.teams, week))


def _spread_review(t: LeagueTables) -> DataFrame:
    lines = M.point_spread(M.previews_all_weeks(t.schedule, t.team_games, t.teams))
    return M.spread_review(lines, t.results)


def spread_review(spark: SparkSession, root: str) -> DataFrame:
    return _spread_review(LeagueTables(spark, root))


def spread_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return M.spread_accuracy(_spread_review(LeagueTables(spark, root)))


def matchup_cards(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return M.matchup_cards(t.schedule, S.standing_lines(t.team_games, t.teams, week), t.teams, week)


def resolve_week(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    dates = t.rosters.filter(F.col("add_date").isNotNull()).select("season", "add_date").distinct()
    return M.resolve_week(dates, t.calendar)


# Rosters ----------------------------------------------------------------

def roster_history(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.roster_history(t.rosters, t.teams, week)


def week_lineups(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.week_lineups(t.rosters, t.teams, week)


def recent_adds(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.recent_adds(t.rosters, t.calendar, week)


def waiver_week_adds(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.waiver_week_adds(t.rosters, t.calendar, week)


def bench_points(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.bench_points(t.rosters, t.teams, week)


def season_bench_points(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.season_bench_points(t.rosters, t.teams, week)


def player_totals(spark: SparkSession, root: str) -> DataFrame:
    return LeagueTables(spark, root).player_totals


def season_best_player(spark: SparkSession, root: str) -> DataFrame:
    return R.season_best_player(LeagueTables(spark, root).player_totals)


def season_worst_player(spark: SparkSession, root: str) -> DataFrame:
    return R.season_worst_player(LeagueTables(spark, root).player_totals)


def top_players(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    return R.top_players(LeagueTables(spark, root).rosters, week)


def worst_starters(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    return R.worst_starters(LeagueTables(spark, root).rosters, week)


def best_starter_per_team(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.best_starter_per_team(t.rosters, t.teams, week)


def top_pro_teams(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    return R.top_pro_teams(LeagueTables(spark, root).rosters, week)


def top_colleges(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.top_colleges(t.rosters, t.players)


def roster_experience(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.roster_experience(t.rosters, t.players, t.teams)


def free_agent_adds(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    t = LeagueTables(spark, root)
    return R.free_agent_adds(t.moves, t.rosters, week)


# Draft ------------------------------------------------------------------

def drafted_points(spark: SparkSession, root: str) -> DataFrame:
    return D.drafted_points(LeagueTables(spark, root).starter_sources)


def pickup_points(spark: SparkSession, root: str) -> DataFrame:
    return D.pickup_points(LeagueTables(spark, root).starter_sources)


def draft_value(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return D.draft_value(t.draft, t.player_totals)


def undrafted_points(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return D.undrafted_points(t.rosters, t.draft, I.draft_day(t.raw.draft_picks))


def season_review(
    spark: SparkSession, root: str, out: str | None = None, before_season: int = RUNNING_SEASON
) -> DataFrame:
    """The end-of-season review of every team of the completed seasons, saved by season and read back."""
    t = LeagueTables(spark, root)
    review = RV.season_review(
        t.teams, t.player_totals, S.scoring_volatility(t.team_games), t.starter_sources, before_season
    )
    return _save(spark, review, "season_review", out)


def best_pick_per_round(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return D.best_pick_per_round(D.draft_value(t.draft, D.best_holders(t.player_totals)))


# Lineups ----------------------------------------------------------------

def optimal_lineup(spark: SparkSession, root: str) -> DataFrame:
    return LU.optimal_lineup(LeagueTables(spark, root).rosters)


def lineup_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return LU.lineup_efficiency(LeagueTables(spark, root).rosters)


def season_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return LU.season_efficiency(LeagueTables(spark, root).rosters)


def slot_share(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    return LU.slot_share(LeagueTables(spark, root).rosters, week)


# Trends -----------------------------------------------------------------

def team_trend(spark: SparkSession, root: str) -> DataFrame:
    t = LeagueTables(spark, root)
    return T.team_trend(t.team_games, t.teams)


def cumulative_vs_mean(spark: SparkSession, root: str) -> DataFrame:
    return T.cumulative_vs_mean(LeagueTables(spark, root).team_games)


def segment_totals(spark: SparkSession, root: str) -> DataFrame:
    return T.segment_totals(LeagueTables(spark, root).team_games)


def score_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.score_trend(LeagueTables(spark, root).team_games)


def weekly_distribution(spark: SparkSession, root: str) -> DataFrame:
    return T.weekly_distribution(LeagueTables(spark, root).team_games)


def position_score_ranges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Percentiles of starters' scores by position for every range of weeks, from weekly summaries saved by season."""
    return T.position_score_ranges(_save(spark, T.position_summaries(LeagueTables(spark, root).rosters), "position_summaries", out))


def global_score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return T.global_score_percentiles(LeagueTables(spark, root).team_games)


# History ----------------------------------------------------------------

def season_preview(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """Every game still ahead after ``week``, with both sides' season totals."""
    t = LeagueTables(spark, root)
    return M.season_preview(t.schedule, t.team_games, t.teams, week)


def best_new_additions(spark: SparkSession, root: str) -> DataFrame:
    """The best new addition of every league and week."""
    t = LeagueTables(spark, root)
    return R.best_new_additions(t.rosters, t.calendar, t.teams)


def lineup_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Starters who were ruled out, with the best stand-in from the bench."""
    entries = LeagueTables(spark, root).raw.roster_entries
    return LU.lineup_alerts(I.rosters(entries, ("injury_status", "projected_total")))


def trade_review(spark: SparkSession, root: str) -> DataFrame:
    """Who came out ahead in every trade."""
    t = LeagueTables(spark, root)
    return H.trade_review(t.moves, t.rosters)


def franchise_history(spark: SparkSession, root: str) -> DataFrame:
    """The all-time record of every team."""
    t = LeagueTables(spark, root)
    return H.franchise_history(t.team_games, t.teams)


def standings_as_published(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The standings known at each week's close. Every later correction of a score is saved by season as ``<out>/corrections``."""
    t = LeagueTables(spark, root)
    path = out or work_dir(spark, "published")
    write_by_season(P.score_corrections(t.raw.matchups), f"{path}/corrections")
    return _save(spark, P.standings_as_published(t.raw.matchups, t.teams, t.calendar, t.results), "published", f"{path}/standings")


def playoff_clinch(spark: SparkSession, root: str, week: int = 13) -> DataFrame:
    """Clinched and lost playoff places after ``week``."""
    t = LeagueTables(spark, root)
    return S.playoff_clinch(S.team_points(t.team_games, week), t.current, t.team_games, t.teams, week)


# Checks and records -----------------------------------------------------

def roster_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every weekly roster against the draft and the moves. The players that differ are saved by season as ``<out>/differences``."""
    t = LeagueTables(spark, root)
    path = out or work_dir(spark, "roster_audit")
    differences = A.roster_differences(t.rosters, t.draft, t.moves, t.roster_rows)
    differences.write.mode("overwrite").parquet(f"{path}/compared")  # read once more below; by season it would be sorted first
    compared = read_back(differences, f"{path}/compared")
    kind = F.when(F.col("rostered"), "unexplained").otherwise("missing").alias("kind")
    write_by_season(compared.filter("rostered <> expected").select(*A.TEAM_WEEK, "player_id", kind), f"{path}/differences")
    return A.roster_audit(compared)


def score_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Official scores against the started players' points. The rows that differ are saved by season as ``<out>/differing``."""
    t = LeagueTables(spark, root)
    path = out or work_dir(spark, "score_audit")
    checked = _save(spark, A.score_audit(t.team_games, t.rosters), "score_audit", f"{path}/checked")
    write_by_season(checked.filter("status = 'differs'"), f"{path}/differing")
    return checked


def strength_of_schedule(spark: SparkSession, root: str, week: int = DEFAULT_WEEK) -> DataFrame:
    """Past and coming opponents' strength, and expected wins, after ``week``."""
    t = LeagueTables(spark, root)
    return SG.strength_of_schedule(t.results, t.team_games, t.current, week)


def player_ownership(spark: SparkSession, root: str) -> DataFrame:
    """How widely each player is rostered and started, week by week."""
    t = LeagueTables(spark, root)
    return LW.player_ownership(t.rosters, t.moves)


def source_accuracy(spark: SparkSession, root: str, before_season: int = RUNNING_SEASON) -> DataFrame:
    """How close each projection source came to the players' real totals, in the completed seasons."""
    t = LeagueTables(spark, root)
    return LW.source_accuracy(score_stat_lines(t.raw.stat_projections, t.raw.scoring_rules), t.rosters, before_season)


def lineup_rules_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every season under other lineup rules."""
    t = LeagueTables(spark, root)
    return RL.replay_rules(t.rosters, t.results)


def team_record_book(spark: SparkSession, root: str) -> DataFrame:
    """Player totals of every team by week, by season and for all time."""
    return R.record_book(LeagueTables(spark, root).rosters)


def roster_table_reads(spark: SparkSession, root: str, week: int = DEFAULT_WEEK, out: str | None = None) -> DataFrame:
    """The roster queries answered from the saved roster table, stacked: ``query`` names the query of each row.

    The table is partitioned by season and week, so a query about one week reads only that week's files.
    """
    t = LeagueTables(spark, root)
    t.rosters = _save(spark, t.rosters, "rosters", out, "week")
    answers = {
        "roster_history": (R.roster_history(t.rosters, t.teams, week), "points"),
        "week_lineups": (R.week_lineups(t.rosters, t.teams, week), "points"),
        "recent_adds": (R.recent_adds(t.rosters, t.calendar, week), "points"),
        "waiver_week_adds": (R.waiver_week_adds(t.rosters, t.calendar, week), "points"),
        "bench_points": (R.bench_points(t.rosters, t.teams, week), "bench_points"),
        "season_bench_points": (R.season_bench_points(t.rosters, t.teams, week), "bench_points"),
        "player_totals": (R.player_totals(t.rosters), "total_points"),
        "top_players": (R.top_players(t.rosters, week), "points"),
        "worst_starters": (R.worst_starters(t.rosters, week), "points"),
        "best_starter_per_team": (R.best_starter_per_team(t.rosters, t.teams, week), "points"),
    }

    def column(df: DataFrame, name: str, kind: str) -> F.Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)

    return reduce(DataFrame.unionByName, [
        df.select(
            F.lit(name).alias("query"), "league_id", "season", column(df, "week", "int") if name == "roster_history" else F.lit(None).cast("int").alias("week"),
            "team_id", column(df, "player_id", "long"), F.col(points).alias("points"),
        )
        for name, (df, points) in answers.items()
    ])
