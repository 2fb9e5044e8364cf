"""Score trends and distributions over ``team_games``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, POINTS_SUM, exact_mean, exact_median, is_bench, pts, to_double
from huddle.functions.groups import rank_within, with_group_stats

TEAM_KEY = [*LEAGUE_KEY, "team_id"]
WEEK_KEY = [*LEAGUE_KEY, "week"]

# Season segments as (segment, first week, last week).
SEGMENTS = [(1, 1, 4), (2, 5, 8), (3, 9, 12), (4, 13, 17)]


def team_trend(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Each team's weekly score beside the league-week's exact median."""
    tg = with_group_stats(team_games, WEEK_KEY, _median=exact_median("points_scored"))
    tg = tg.withColumn("week_median", to_double("_median"))
    return tg.join(teams.select(*TEAM_KEY, "team_name"), TEAM_KEY, "left").select(
        *WEEK_KEY, "team_id", "team_name", "points_scored", "week_median"
    )


def cumulative_vs_mean(team_games: DataFrame) -> DataFrame:
    """Running points total against the league's mean running total that week."""
    run = F.sum(pts("points_scored")).over(
        Window.partitionBy(*TEAM_KEY).orderBy("week").rangeBetween(Window.unboundedPreceding, 0)
    ).cast(POINTS_SUM)
    tg = with_group_stats(team_games.withColumn("_run", run), WEEK_KEY, _mean=exact_mean("_run"))
    return tg.select(
        *WEEK_KEY, "team_id", to_double("_run").alias("running"), to_double("_mean").alias("week_mean"),
        to_double(F.col("_run") - F.col("_mean")).alias("diff"),
    )


def _segment(week: F.Column, segments) -> F.Column:
    expr = None
    for seg, lo, hi in segments:
        cond = week.between(lo, hi)
        expr = F.when(cond, seg) if expr is None else expr.when(cond, seg)
    return expr


def segment_totals(team_games: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Team points per season segment, ranked within the league-season and segment."""
    seg = team_games.withColumn("segment", _segment(F.col("week"), segments)).filter(F.col("segment").isNotNull())
    agg = seg.groupBy(*LEAGUE_KEY, "segment", "team_id").agg(F.sum(pts("points_scored")).cast(POINTS_SUM).alias("_t"))
    ranked = rank_within(agg, [*LEAGUE_KEY, "segment"], "_t", "rank", tiebreak=["team_id"])
    return ranked.select(*LEAGUE_KEY, "segment", "team_id", to_double("_t").alias("total"), "rank")


def score_trend(team_games: DataFrame, z: float = 1.96) -> DataFrame:
    """Per-team least-squares line of score on week, with fitted values and a 95% band."""
    w = Window.partitionBy(*TEAM_KEY)
    x, y = F.col("week").cast("double"), F.col("points_scored").cast("double")
    tg = team_games.select(*TEAM_KEY, "week", x.alias("_x"), y.alias("_y")).withColumns({
        "_n": F.count("*").over(w),
        "_mx": F.avg("_x").over(w),
        "_my": F.avg("_y").over(w),
    })
    tg = tg.withColumns({
        "_sxx": F.sum((F.col("_x") - F.col("_mx")) ** 2).over(w),
        "_sxy": F.sum((F.col("_x") - F.col("_mx")) * (F.col("_y") - F.col("_my"))).over(w),
        "_syy": F.sum((F.col("_y") - F.col("_my")) ** 2).over(w),
    })
    has_line = F.col("_sxx") > 0
    slope = F.when(has_line, F.col("_sxy") / F.col("_sxx"))
    intercept = F.col("_my") - slope * F.col("_mx")
    fitted = intercept + slope * F.col("_x")
    rss = F.greatest(F.col("_syy") - slope * F.col("_sxy"), F.lit(0.0))
    s = F.sqrt(rss / (F.col("_n") - 2))
    se = s * F.sqrt(1.0 / F.col("_n") + (F.col("_x") - F.col("_mx")) ** 2 / F.col("_sxx"))
    band = F.col("_n") > 2
    return tg.select(
        *TEAM_KEY, "week",
        slope.alias("slope"), intercept.alias("intercept"), fitted.alias("fitted"),
        F.when(band, fitted - z * se).alias("lower"), F.when(band, fitted + z * se).alias("upper"),
    )


def weekly_distribution(team_games: DataFrame) -> DataFrame:
    """Box-plot statistics per league-week: interpolated quartiles, whiskers within 1.5 IQR, outliers.

    The quartiles are a grouped aggregate joined back to the scores, and the
    whiskers a second grouped aggregate; both combine map-side, so a
    league-week with a huge number of games is never held by one task.
    """
    y = F.col("points_scored").cast("double")
    tg = with_group_stats(team_games.select(*WEEK_KEY, y.alias("_y")), WEEK_KEY, _q=F.percentile("_y", [0.25, 0.5, 0.75]))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo = q1 - 1.5 * (q3 - q1)
    hi = q3 + 1.5 * (q3 - q1)
    return tg.groupBy(*WEEK_KEY).agg(
        F.count("*").alias("n"),
        F.first(q1).alias("q1"), F.first(F.col("_q")[1]).alias("median"), F.first(q3).alias("q3"),
        F.min(F.when(F.col("_y") >= lo, F.col("_y"))).alias("low_whisker"),
        F.max(F.when(F.col("_y") <= hi, F.col("_y"))).alias("high_whisker"),
        F.count_if((F.col("_y") < lo) | (F.col("_y") > hi)).alias("outliers"),
    )


def global_score_percentiles(team_games: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile scores across all leagues, per season and week.

    ``percentile_approx`` is a mergeable sketch: each task builds one per
    season-week and only the sketches are shuffled, so a season-week holding a
    large share of all rows costs no more than any other.
    """
    p = F.percentile_approx(F.col("points_scored"), [0.1, 0.5, 0.9], accuracy)
    return team_games.groupBy("season", "week").agg(F.count("*").alias("n"), p.alias("_p")).select(
        "season", "week", "n", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90")
    )


def position_summaries(roster: DataFrame, k: int = 800) -> DataFrame:
    """One quantile sketch of all starters' scores per season, week and position.

    Sketches merge, so any range of weeks can be answered from them without the
    scores. With ``k`` = 800 a rank is off by some 0.4 % of the scores; up to ``k`` scores are exact.
    """
    scores = roster.filter("points is not null").filter(~is_bench("BE_IR"))
    return scores.groupBy("season", "week", "position").agg(F.kll_sketch_agg_double(pts("points").cast("double"), k).alias("sketch"))


def position_score_ranges(summaries: DataFrame, shares: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Percentiles for every range of weeks whose first and last week have a summary.

    Each summary is added once to the running merge of every earlier first week,
    so there is one merge for each range.
    """
    key = ["season", "position"]
    starts = summaries.select(*key, F.col("week").alias("from_week"))
    growing = Window.partitionBy(*key, "from_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.join(summaries, key).filter("week >= from_week").select(
        *key, "from_week", F.col("week").alias("to_week"), F.kll_merge_agg_double("sketch").over(growing).alias("all"),
    )
    return merged.select(
        *key, "from_week", "to_week", F.kll_sketch_get_n_double("all").alias("n"),
        *[F.kll_sketch_get_quantile_double("all", F.lit(p)).alias(f"p{p * 100:.0f}") for p in shares],
    )
