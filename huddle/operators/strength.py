"""How hard a team's schedule is, and how often its scores would have won against any opponent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, exact_mean, pts, to_double
from huddle.functions.groups import rank_within, with_group_stats

TEAM_KEY = [*LEAGUE_KEY, "team_id"]
WEEK_KEY = [*LEAGUE_KEY, "week"]


def beaten_shares(team_games: DataFrame) -> DataFrame:
    """``share``: the part of the other teams' scores of the league-week that each score is above.

    A score's rank gives the number below it, so scores are not compared pair by pair.
    """
    scores = with_group_stats(team_games.select(*WEEK_KEY, "team_id", "matchup_id", "result", pts("points_scored").alias("p")), WEEK_KEY, _n=F.count("*"))
    ranked = rank_within(scores, WEEK_KEY, "p", "place", descending=False, tiebreak=["team_id", "matchup_id"])
    own = Window.partitionBy(*WEEK_KEY, "team_id")
    below = F.col("place") - F.rank().over(own.orderBy("p"))
    return ranked.withColumn("share", F.coalesce(F.try_divide(below.cast("double"), F.col("_n") - F.count("*").over(own)), F.lit(0.0)))


def strength_of_schedule(results: DataFrame, team_games: DataFrame, current: DataFrame, week: int, last_week: int = 15) -> DataFrame:
    """Wins and expected wins through ``week``, and the mean average score of past and of coming opponents."""
    past = team_games.filter(F.col("week").between(1, week))
    lines = beaten_shares(past).groupBy(*TEAM_KEY).agg(F.count_if(F.col("result") == "W").cast("int").alias("wins"), F.sum("share").alias("expected_wins"))
    averages = past.groupBy(*LEAGUE_KEY, F.col("team_id").alias("opponent")).agg(to_double(exact_mean(pts("points_scored"))).alias("average"))

    def pairs(games: DataFrame, first: int, last: int, when: str) -> DataFrame:
        sides = F.array(*[F.struct(F.col(f"{a}_team_id").alias("team_id"), F.col(f"{b}_team_id").alias("opponent")) for a, b in (("home", "away"), ("away", "home"))])
        return games.filter(F.col("week").between(first, last)).select(*LEAGUE_KEY, F.lit(when).alias("when"), F.inline(sides))

    met = pairs(results, 1, week, "past").unionByName(pairs(current, week + 1, last_week, "future")).join(averages, [*LEAGUE_KEY, "opponent"])
    strength = met.groupBy(*TEAM_KEY).agg(*[F.avg(F.when(F.col("when") == w, F.col("average"))).alias(f"{w}_strength") for w in ("past", "future")])
    return lines.join(strength, TEAM_KEY, "left").select(*TEAM_KEY, "wins", "expected_wins", "past_strength", "future_strength")
