"""Best lineups in hindsight and how close managers came to them.

A lineup is 1 QB, 2 RB, 2 WR, 1 TE, 1 K, 1 DST and one FLEX (the best RB, WR
or TE left over). The canonical roster comes hash-partitioned by team-week; the
position window and the FLEX window both run on that partitioning, and the
per-team-week totals aggregate on it too, so none of them shuffles it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.columns import (
    BENCH_SLOT, INJURED_SLOT, LEAGUE_KEY, POINTS_SUM, attach_week, is_bench, pts, round_half_even, to_double,
)
from huddle.functions.groups import number_within, rank_within

TEAM_WEEK = [*LEAGUE_KEY, "week", "team_id"]
TEAM_KEY = [*LEAGUE_KEY, "team_id"]

# Starting quota per position, and the positions that may fill the FLEX.
QUOTAS = {"QB": 1, "RB": 2, "WR": 2, "TE": 1, "K": 1, "DST": 1}
FLEX_POSITIONS = ("RB", "WR", "TE")
RULED_OUT = ("OUT", "INJURY_RESERVE")


def _quota() -> F.Column:
    expr = None
    for pos, q in QUOTAS.items():
        expr = F.when(F.col("position") == pos, q) if expr is None else expr.when(F.col("position") == pos, q)
    return expr.otherwise(0)


def lineup_choices(roster: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Every roster row with ``lineup_slot``: the best-lineup place it fills, or null.

    Players with points are eligible whatever their slot; order is points
    descending, then smaller player id. Exact quotas: a tie never overfills a
    place unless ``keep_ties`` is set.
    """
    r = roster.withColumns({"_p": pts("points"), "_q": _quota()})
    by_pos = Window.partitionBy(*TEAM_WEEK, "position").orderBy(F.col("_p").desc_nulls_last(), "player_id")
    place = F.rank().over(by_pos) if keep_ties else F.row_number().over(by_pos)
    r = r.withColumn("_n", place)
    eligible = F.col("_p").isNotNull()
    starter = eligible & (F.col("_n") <= F.col("_q"))
    flex_candidate = eligible & F.col("position").isin(*FLEX_POSITIONS) & (F.col("_n") == F.col("_q") + 1)
    by_team = Window.partitionBy(*TEAM_WEEK).orderBy(
        flex_candidate.desc(), F.col("_p").desc_nulls_last(), "player_id"
    )
    r = r.withColumn("_flex", flex_candidate & (F.row_number().over(by_team) == 1))
    slot = F.when(starter, F.col("position")).when(F.col("_flex"), F.lit("FLEX"))
    return r.withColumn("lineup_slot", slot).drop("_q", "_n", "_flex")


def optimal_lineup(roster: DataFrame, keep_ties: bool = False) -> DataFrame:
    """One row per player chosen for the best lineup of each team-week."""
    return lineup_choices(roster, keep_ties).filter(F.col("lineup_slot").isNotNull()).select(
        *TEAM_WEEK, "player_id", "position", "lineup_slot", "points"
    ).select("league_id", "season", "week", "team_id", "player_id", "position", "lineup_slot", "points")


def _lineup_totals(roster: DataFrame, week, rule: str) -> DataFrame:
    """``_actual`` and ``_best``: exact points of each team-week's own and best lineup."""
    r = roster if week is None else attach_week(roster, week).filter(F.col("week") == F.col("_W")).drop("_W")
    chosen = lineup_choices(r)
    zero = F.lit(0).cast(POINTS_SUM)
    return chosen.groupBy(*TEAM_WEEK).agg(
        F.coalesce(F.sum(F.when(~is_bench(rule), F.col("_p"))).cast(POINTS_SUM), zero).alias("_actual"),
        F.coalesce(F.sum(F.when(F.col("lineup_slot").isNotNull(), F.col("_p"))).cast(POINTS_SUM), zero).alias("_best"),
    )


def lineup_efficiency(roster: DataFrame, week=None, rule: str = "BE") -> DataFrame:
    """Actual non-bench points against the best lineup, per team-week, with a weekly rank."""
    per_week = _lineup_totals(roster, week, rule)
    eff = F.when(F.col("_best") != 0, round_half_even(F.col("_actual") * 100 / F.col("_best"), 0).cast("int"))
    out = rank_within(per_week.withColumn("efficiency", eff), [*LEAGUE_KEY, "week"], "efficiency", "week_rank",
                      tiebreak=["team_id"])
    return out.select(
        "league_id", "season", "week", "team_id",
        to_double("_actual").alias("actual"), to_double("_best").alias("best"),
        "efficiency",
        F.concat(F.col("efficiency").cast("string"), F.lit("%")).alias("label"),
        "week_rank",
    )


def season_efficiency(roster: DataFrame, long: bool = False) -> DataFrame:
    """Season actual and best totals per team, the ratio of the sums and a rank by actual points."""
    agg = _lineup_totals(roster, None, "BE").groupBy(*TEAM_KEY).agg(
        F.sum("_actual").cast(POINTS_SUM).alias("_a"), F.sum("_best").cast(POINTS_SUM).alias("_b")
    )
    ranked = number_within(agg, LEAGUE_KEY, [F.col("_a").desc(), F.col("team_id")], "rank")
    wide = ranked.select(
        *TEAM_KEY, to_double("_a").alias("actual"), to_double("_b").alias("best"),
        F.when(F.col("_b") != 0, (F.col("_a") / F.col("_b")).cast("double")).alias("ratio"),
        "rank",
    )
    if not long:
        return wide
    return wide.unpivot([*TEAM_KEY, "rank"], ["actual", "best"], "measure", "points")


def slot_share(roster: DataFrame, week=10) -> DataFrame:
    """Percentage of each team's starting points from each slot, BE and IR left out."""
    r = attach_week(roster, week).filter((F.col("week") <= F.col("_W")) & ~is_bench("BE_IR"))
    zero = F.lit(0).cast(POINTS_SUM)
    per_slot = r.groupBy(*TEAM_KEY, "slot").agg(F.coalesce(F.sum(pts("points")).cast(POINTS_SUM), zero).alias("_sp"))
    team_total = F.sum("_sp").over(Window.partitionBy(*TEAM_KEY))
    return per_slot.select(
        *TEAM_KEY, "slot", to_double("_sp").alias("slot_points"),
        F.when(team_total != 0, (F.col("_sp") * 100 / team_total).cast("double")).alias("share"),
    )


def lineup_alerts(roster: DataFrame) -> DataFrame:
    """Starters who are ruled out, with the fit bench player of the team who is projected best for their slot.

    ``roster`` also needs ``injury_status`` and ``projected_total``. The bench
    is reduced to one player per team, week and slot before the join; of equal
    projections the smallest player id counts.
    """
    out = F.coalesce(F.col("injury_status").isin(*RULED_OUT), F.lit(False))
    starters = roster.filter(~F.col("slot_id").isin(BENCH_SLOT, INJURED_SLOT) & out)
    fits = F.when(F.col("position").isin(*FLEX_POSITIONS), F.array("position", F.lit("FLEX"))).otherwise(F.array("position"))
    best = F.max(F.struct("projected_total", (-F.col("player_id")).alias("minus_id")))
    stand_ins = (
        roster.filter((F.col("slot_id") == BENCH_SLOT) & ~out & F.col("projected_total").isNotNull())
        .withColumn("slot", F.explode(fits)).groupBy(*TEAM_WEEK, "slot").agg(best.alias("_best"))
    )
    return starters.join(stand_ins, [*TEAM_WEEK, "slot"], "left").select(
        *TEAM_WEEK, "player_id", "player_name", "slot", "injury_status",
        (-F.col("_best.minus_id")).alias("replacement_id"), F.col("_best.projected_total").alias("replacement_projected"),
    )
