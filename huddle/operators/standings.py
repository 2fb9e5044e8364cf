"""Standings, league points and team-score top-k over ``team_games``.

All aggregation is keyed by league-season (``K``) plus team or week, so the
work spreads over as many tasks as there are league-seasons. Points are summed
as decimals and cast to double on output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import (
    LEAGUE_KEY, POINTS_SUM, attach_week, exact_mean, exact_median, pts, round_half_even, to_double,
)
from huddle.functions.groups import number_within, with_group_stats
from huddle.functions.ranking import top_k_with_ties

TEAM_KEY = [*LEAGUE_KEY, "team_id"]
WEEK_KEY = [*LEAGUE_KEY, "week"]


def _sum_points(col: str) -> F.Column:
    return F.sum(pts(col)).cast(POINTS_SUM)


def record_standings(team_games: DataFrame, teams: DataFrame, ranks: Sequence[str] = ("points_rank", "playoff_rank")) -> DataFrame:
    """Win-loss standings with points scored, allowed, ``points_rank`` and ``playoff_rank``.

    Every week counts, playoffs included; a tie is a loss for both teams. Ranks
    end with ``team_id`` so they run 1..n and are never shared. They are
    numbered by :func:`number_within`, so a league with a huge number of
    teams is ranked by many tasks. Each numbering costs a shuffle, so ``ranks`` can leave one out.
    """
    agg = team_games.groupBy(*TEAM_KEY).agg(
        F.count_if(F.col("result") == "W").cast("int").alias("wins"),
        F.count_if(F.col("result") == "L").cast("int").alias("losses"),
        _sum_points("points_scored").alias("_ps"),
        _sum_points("points_allowed").alias("_pa"),
    )
    named = agg.join(teams.select(*TEAM_KEY, "team_name", "division"), TEAM_KEY, "left")
    by_points = [F.col("_ps").desc(), F.col("team_id")]
    for rank in ranks:
        named = number_within(named, LEAGUE_KEY, by_points if rank == "points_rank" else [F.col("wins").desc(), *by_points], rank)
    return named.select(
        *TEAM_KEY, "team_name", "division", "wins", "losses",
        to_double("_ps").alias("points_scored"), to_double("_pa").alias("points_allowed"),
        *ranks,
    )


def with_week_median(team_games: DataFrame) -> DataFrame:
    """Adds ``week_median``: the exact median of the league-week's scores, as a decimal."""
    return with_group_stats(team_games, WEEK_KEY, week_median=exact_median("points_scored"))


def _team_points_agg(tg: DataFrame, tolerance: float) -> list[F.Column]:
    bonus = pts("points_scored") > (F.col("week_median") - F.lit(tolerance).cast("decimal(4,2)"))
    return [
        F.count_if(F.col("result") == "W").cast("int").alias("wins"),
        F.count_if(bonus).cast("int").alias("median_bonus"),
    ]


def team_points(team_games: DataFrame, week=10, tolerance: float = 0.1) -> DataFrame:
    """League points through ``week``: one per win plus one per score above the weekly median less 0.1.

    A winner keeps its point even when its score sits exactly on the threshold.
    """
    tg = with_week_median(attach_week(team_games, week).filter(F.col("week") <= F.col("_W")))
    return (
        tg.groupBy(*TEAM_KEY)
        .agg(*_team_points_agg(tg, tolerance))
        .withColumn("team_points", F.col("wins") + F.col("median_bonus"))
    )


def playoff_clinch(points: DataFrame, current: DataFrame, team_games: DataFrame, teams: DataFrame, week: int, places: int = 4, last_week: int = 15) -> DataFrame:
    """Who has clinched a playoff place after ``week``, who is out, and the points each team can still reach.

    ``points`` are the league points after ``week``, ``current`` the scheduled
    games; a game still to play can bring 2 points. Rivals are not compared one by
    one: league points are small whole numbers, so a league-season needs only the
    number of teams at each value, however many teams it has.
    """
    sides = F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    ahead = current.filter(F.col("week").between(1, last_week)).select(*LEAGUE_KEY, sides, F.lit(1).alias("n"))
    played = team_games.filter(F.col("week").between(1, week)).select(*TEAM_KEY, F.lit(-1).alias("n"))
    left = ahead.unionByName(played).groupBy(*TEAM_KEY).agg(F.sum("n").cast("int").alias("games_left"))
    reach = points.select(*TEAM_KEY, "team_points").join(left, TEAM_KEY).withColumn("max_points", F.col("team_points") + 2 * F.col("games_left"))

    values = reach.select(*LEAGUE_KEY, F.inline(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("team_points", "max_points")])))
    counts = values.groupBy(*LEAGUE_KEY, "kind", "value").agg(F.count("*").alias("n")).groupBy(*LEAGUE_KEY).agg(F.collect_list(F.struct("kind", "value", "n")).alias("_counts"))
    rivals = "aggregate(filter(_counts, c -> c.kind = '{}' and c.value {}), 0L, (sum, c) -> sum + c.n)"
    can_catch = F.expr(rivals.format("max_points", ">= team_points")) - 1  # the team itself is among them
    out_of_reach = F.expr(rivals.format("team_points", "> max_points"))
    return reach.join(counts, LEAGUE_KEY).join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left").select(
        *TEAM_KEY, "team_name", "team_points", "games_left", "max_points", (can_catch < places).alias("clinched"), (out_of_reach >= places).alias("eliminated"),
    )


def alt_standings(team_games: DataFrame, teams: DataFrame, last_week: int = 15) -> DataFrame:
    """The earlier median table: wins plus weeks strictly above the median, weeks up to ``last_week``."""
    tg = with_week_median(team_games.filter(F.col("week") <= last_week))
    agg = tg.groupBy(*TEAM_KEY).agg(
        F.count_if(F.col("result") == "W").cast("int").alias("wins"),
        F.count_if(pts("points_scored") > F.col("week_median")).cast("int").alias("above_median"),
        _sum_points("points_scored").alias("_ps"),
    )
    return agg.join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left").select(
        *TEAM_KEY, "team_name",
        (F.col("wins") + F.col("above_median")).alias("total"), "wins", "above_median",
        to_double("_ps").alias("points_scored"),
    )


def league_standings(team_games: DataFrame, teams: DataFrame, week=10, tolerance: float = 0.1) -> DataFrame:
    """The flagship table after ``week``: standings by league points, then points scored."""
    order = [F.col("team_points").desc(), F.col("_ps").desc(), F.col("team_id")]
    return number_within(standing_lines(team_games, teams, week, tolerance), LEAGUE_KEY, order, "standing").drop("_ps")


def standing_lines(team_games: DataFrame, teams: DataFrame, week=10, tolerance: float = 0.1) -> DataFrame:
    """Each team's line of :func:`league_standings`, not yet numbered; ``_ps`` holds the exact points scored.

    The weekly median is a grouped aggregate joined back to the games, then a
    single conditional aggregate per team yields points, record, the
    last-three average and league points together.
    """
    tg = with_week_median(attach_week(team_games, week).filter(F.col("week") <= F.col("_W")))
    recent = F.col("week") >= F.col("_W") - 2
    p = pts("points_scored")
    agg = tg.groupBy(*TEAM_KEY).agg(
        F.sum(p).cast(POINTS_SUM).alias("_ps"),
        F.count_if(F.col("result") == "W").cast("int").alias("wins"),
        F.count_if(F.col("result") == "L").cast("int").alias("losses"),
        F.sum(F.when(recent, p)).cast(POINTS_SUM).alias("_recent_sum"),
        F.count_if(recent).alias("_recent_n"),
        *_team_points_agg(tg, tolerance)[1:],
    )
    games = F.col("wins") + F.col("losses")
    return agg.join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left").select(
        *TEAM_KEY, "team_name",
        to_double("_ps").alias("points_scored"),
        to_double(round_half_even(F.try_divide(F.col("_ps"), games), 2)).alias("average"),
        to_double(round_half_even(F.try_divide(F.col("_recent_sum"), F.col("_recent_n")), 2)).alias("last3_average"),
        "wins", "losses",
        (F.col("wins") + F.col("median_bonus")).alias("team_points"),
        F.col("_ps"),
    )


def victory_margins(game_results: DataFrame) -> DataFrame:
    """Each played game's winning margin and the mean margin of its league-week."""
    margin = F.abs(pts("home_points") - pts("away_points"))
    g = game_results.select(*WEEK_KEY, "matchup_id", margin.alias("_m"))
    return with_group_stats(g, WEEK_KEY, _mean=exact_mean("_m")).select(
        *WEEK_KEY, "matchup_id", to_double("_m").alias("margin"), to_double("_mean").alias("week_mean_margin"),
    )


def standings_awards(standings: DataFrame) -> DataFrame:
    """Most points, fewest allowed, unluckiest and luckiest team; tied teams share an award."""
    luck = (F.col("points_rank") - F.col("playoff_rank")).cast("double")
    awards = F.array(
        F.struct(F.lit("most_points").alias("award"), F.col("points_scored").alias("value"), F.col("points_scored").alias("key")),
        F.struct(F.lit("fewest_allowed").alias("award"), F.col("points_allowed").alias("value"), (-F.col("points_allowed")).alias("key")),
        F.struct(F.lit("unluckiest").alias("award"), luck.alias("value"), (-luck).alias("key")),
        F.struct(F.lit("luckiest").alias("award"), luck.alias("value"), luck.alias("key")),
    )
    long = standings.select(*TEAM_KEY, F.inline(awards))
    best = top_k_with_ties(long, [*LEAGUE_KEY, "award"], "key", 1, rank_col="_r")
    return best.select(*LEAGUE_KEY, "award", "team_id", "value")


def playoff_field(standings: DataFrame, spots: int = 4) -> DataFrame:
    """Seeds "if the season ended today": 1v4 and 2v3 inside the field, adjacent seeds outside it."""
    seeded = standings.select(*TEAM_KEY, F.col("playoff_rank").alias("seed"))
    last = seeded.groupBy(*LEAGUE_KEY).agg(F.max("seed").alias("_last"))
    inside = F.col("seed") <= spots
    opp_seed = (
        F.when(inside, F.lit(spots + 1) - F.col("seed"))
        .when(((F.col("seed") - spots) % 2) == 1, F.col("seed") + 1)
        .otherwise(F.col("seed") - 1)
    )
    opponents = seeded.select(*LEAGUE_KEY, F.col("seed").alias("_opp_seed"), F.col("team_id").alias("opponent_team_id"))
    return (
        seeded.withColumn("_opp_seed", opp_seed)
        .join(opponents, [*LEAGUE_KEY, "_opp_seed"], "left")
        .join(last, LEAGUE_KEY, "left")
        .select(
            *TEAM_KEY, "seed", inside.alias("in_field"), "opponent_team_id",
            (F.col("seed") == F.col("_last")).alias("last_place"),
        )
    )


def division_playoffs(standings: DataFrame, teams: DataFrame, places: int = 4) -> DataFrame:
    """Playoff berths by division: each division's best team, then the best others as wild cards.

    All division winners are in, even if they are more than ``places``. Teams
    without a division can only be wild cards.
    """
    s = standings.select(*TEAM_KEY, "team_name", "team_points", "points_scored", "standing").join(
        teams.select(*TEAM_KEY, "division"), TEAM_KEY, "left"
    )
    divisions = s.filter(F.col("division").isNotNull()).groupBy(*LEAGUE_KEY, "division").agg(F.min("standing").alias("standing"))
    winners = divisions.select(*LEAGUE_KEY, "standing", F.lit("division winner").alias("_berth"))
    taken = winners.groupBy(*LEAGUE_KEY).agg(F.count(F.lit(1)).alias("_taken"))
    others = s.join(winners, [*LEAGUE_KEY, "standing"], "left_anti").select(*LEAGUE_KEY, "standing")
    wild = (
        top_k_with_ties(others, LEAGUE_KEY, "standing", places, descending=False)
        .join(taken, LEAGUE_KEY, "left")
        .filter(F.col("rank") <= places - F.coalesce("_taken", F.lit(0)))
        .select(*LEAGUE_KEY, "standing", F.lit("wild card").alias("_berth"))
    )
    return s.join(winners.unionByName(wild), [*LEAGUE_KEY, "standing"], "left").select(
        *TEAM_KEY, "team_name", "division", "team_points", "points_scored", "standing", F.col("_berth").alias("berth")
    )


def _score_extremes(team_games: DataFrame, teams: DataFrame, k: int, descending: bool) -> DataFrame:
    ranked = top_k_with_ties(team_games.withColumn("_p", pts("points_scored")), LEAGUE_KEY, "_p", k, descending)
    return ranked.join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left").select(
        *TEAM_KEY, "week", "team_name", "points_scored", "result", "rank"
    )


def top_scores(team_games: DataFrame, teams: DataFrame, k: int = 5) -> DataFrame:
    """Highest single-week team scores of each league-season, ties kept."""
    return _score_extremes(team_games, teams, k, True)


def bottom_scores(team_games: DataFrame, teams: DataFrame, k: int = 5) -> DataFrame:
    """Lowest single-week team scores of each league-season, ties kept."""
    return _score_extremes(team_games, teams, k, False)


def scoring_volatility(team_games: DataFrame) -> DataFrame:
    """Each team's games, mean score and sample standard deviation, both to one place (half-even)."""
    return team_games.groupBy(*TEAM_KEY).agg(
        F.count("*").cast("int").alias("games"),
        to_double(round_half_even(F.avg(pts("points_scored")), 1)).alias("mean_points"),
        round_half_even(F.stddev_samp("points_scored"), 1).alias("sd_points"),
    )
