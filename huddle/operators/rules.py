"""The season replayed under other lineup rules, whose places may accept several positions each."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.columns import LEAGUE_KEY, POINTS_SUM, pts, to_double

Places = Sequence[Sequence[str]]

_FLEX = ("RB", "WR", "TE")
_STANDARD = (("QB",), ("RB",), ("RB",), ("WR",), ("WR",), ("TE",), ("K",), ("DST",), _FLEX)
#: For each rule, the positions that every place of a lineup accepts.
LINEUP_RULES: dict[str, Places] = {
    "standard": _STANDARD,
    "superflex": (*_STANDARD, ("QB", *_FLEX)),
    "mixed": (("QB",), ("RB",), ("WR",), ("TE",), ("K",), ("DST",), ("RB", "WR"), ("WR", "TE"), _FLEX),
}


def position_counts(places: Places) -> list[dict[str, int]]:
    """All ways to fill every place, as numbers of players by position."""
    return [dict(c) for c in sorted({tuple(sorted(Counter(choice).items())) for choice in product(*places)})]


def best_totals(roster: DataFrame, rules: Mapping[str, Places]) -> DataFrame:
    """``best``: for every team and week, the greatest total of a lineup under each rule, in the order of ``rules``.

    A best lineup fills as many places as it can. Only a position's best scorers
    matter, so the choice is among the few ways to spread the places over
    positions. Where a team lacks players for one, the places stay empty; some
    other way then has the lineup that fills more, as every lineup is part of a full one.
    """
    positions = sorted({p for places in rules.values() for accepted in places for p in accepted})
    scores = roster.filter("points is not null").groupBy(*LEAGUE_KEY, "week", "team_id").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("position") == p, pts("points"))), asc=False).alias(p) for p in positions]
    )
    zero = F.lit(0).cast(POINTS_SUM)

    def lineup(counts: Mapping[str, int]) -> Column:
        filled, total = F.lit(0), zero
        for position, n in counts.items():
            filled += F.least(F.size(position), F.lit(n))
            for i in range(n):
                total = (total + F.coalesce(F.get(position, F.lit(i)), zero)).cast(POINTS_SUM)
        return F.struct(filled.alias("filled"), total.alias("total"))

    def best(places: Places) -> Column:
        ways = [lineup(c) for c in position_counts(places)]
        return (F.greatest(*ways) if len(ways) > 1 else ways[0])["total"]

    return scores.select(*LEAGUE_KEY, "week", "team_id", F.array(*[best(places) for places in rules.values()]).alias("best"))


def replay_rules(roster: DataFrame, results: DataFrame, rules: Mapping[str, Places] = LINEUP_RULES) -> DataFrame:
    """Per rule and team: the best points it could have scored in its games, and the games it would then have won."""
    totals, games = best_totals(roster, rules), results
    nothing = F.array(*[F.lit(0).cast(POINTS_SUM)] * len(rules))
    for side in ("home", "away"):
        own = totals.withColumnsRenamed({"team_id": f"{side}_team_id", "best": f"_{side}"})
        games = games.join(own, [*LEAGUE_KEY, "week", f"{side}_team_id"], "left").withColumn(f"_{side}", F.coalesce(f"_{side}", nothing))
    lines = [
        F.struct(
            F.lit(rule).alias("rule"), F.col(f"{own}_team_id").alias("team_id"), F.get(f"_{own}", F.lit(i)).alias("best"),
            (F.get(f"_{own}", F.lit(i)) > F.get(f"_{other}", F.lit(i))).alias("won"), (F.col(f"{own}_result") == "W").alias("really"),
        )
        for i, rule in enumerate(rules) for own, other in (("home", "away"), ("away", "home"))
    ]
    return games.select(*LEAGUE_KEY, F.inline(F.array(*lines))).groupBy("rule", *LEAGUE_KEY, "team_id").agg(
        to_double(F.sum("best")).alias("best_points"), F.count_if("won").cast("int").alias("wins"), F.count_if("really").cast("int").alias("actual_wins"),
    )
