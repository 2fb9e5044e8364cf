"""Players compared across all leagues: how widely they are owned, and how well projections foresaw their points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.columns import is_bench, pts, to_double

LAST_WEEK = 17


def player_ownership(roster: DataFrame, moves: DataFrame) -> DataFrame:
    """Per week and player, the share of leagues that roster and start the player, last week's share, and the adds and drops.

    A league counts once, so each is first reduced to whether it holds and starts the player.
    """
    week, player = ["season", "week"], ["season", "week", "player_id"]
    leagues = roster.groupBy(*week).agg(F.countDistinct("league_id").alias("leagues"))
    before = F.lag("week").over(Window.partitionBy("season").orderBy("week"))
    leagues = leagues.withColumn("_week_before", before == F.col("week") - 1)
    held = roster.groupBy(*player, "league_id").agg(F.max((~is_bench("BE_IR")).cast("int")).alias("starts"))
    shares = held.groupBy(*player).agg(F.count("*").alias("held"), F.sum("starts").alias("started")).join(leagues, week)
    shares = shares.withColumn("rostered_pct", 100 * F.col("held") / F.col("leagues"))
    earlier = Window.partitionBy("season", "player_id").orderBy("week")
    last = F.when(F.lag("week").over(earlier) == F.col("week") - 1, F.lag("rostered_pct").over(earlier)).when(F.col("_week_before"), 0.0)
    items = moves.groupBy(*player).agg(*[F.count_if(F.col("item_type") == kind).alias(name) for kind, name in (("ADD", "adds"), ("DROP", "drops"))])
    return shares.withColumn("last_rostered_pct", last).join(items, player, "left").select(
        *player, "leagues", "rostered_pct", (100 * F.col("started") / F.col("leagues")).alias("started_pct"), "last_rostered_pct",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("adds", "drops")],
    )


def actual_totals(roster: DataFrame) -> DataFrame:
    """Season totals of the players who have points in every week, by what most leagues say they scored that week.

    If several scores are equally frequent, the greatest counts.
    """
    said = roster.filter("points is not null").filter(F.col("week").between(1, LAST_WEEK)).groupBy("season", "week", "player_id", pts("points").alias("p")).count()
    weekly = said.groupBy("season", "week", "player_id").agg(F.max(F.struct("count", "p"))["p"].alias("p"))
    totals = weekly.groupBy("season", "player_id").agg(F.count("*").alias("weeks"), F.sum("p").alias("actual"))
    return totals.filter(F.col("weeks") == LAST_WEEK).select("season", "player_id", to_double("actual").alias("actual"))


def source_accuracy(scored: DataFrame, roster: DataFrame, before_season: int) -> DataFrame:
    """Mean projected and actual totals and their mean absolute difference, per source and position, for complete seasons."""
    compared = scored.filter(F.col("season") < before_season).join(actual_totals(roster.filter(F.col("season") < before_season)), ["season", "player_id"])
    projected, actual = (F.col(c).cast("decimal(18,6)") for c in ("points", "actual"))

    def mean(value: Column) -> Column:
        return F.sum(value).cast("double") / F.count("*")  # exact sums, so the order of rows doesn't matter

    return compared.groupBy("season", "source", "position").agg(
        F.count("*").alias("players"), mean(projected).alias("mean_projected"), mean(actual).alias("mean_actual"),
        mean(F.abs(projected - actual)).alias("mean_abs_error"),
    )
