"""The current state of every scheduled game, kept as a mergeable summary.

A game's state is three values over all of its snapshot rows seen so far:

* the latest row, by ``fetched_at`` then ``snapshot_week`` (its totals are
  the current score);
* the smallest and the largest pair of totals among rows where both sides
  have scored. The game was *restated* when the two differ.

Each is a ``max`` or ``min``, so folding states is associative, commutative
and idempotent: batches can arrive in any order, twice, or be replayed after
a failure, and the folded state is the same. That is what lets the merge
job, the live scoreboard stream and the standings stream share one state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from huddle.schemas import MATCHUPS

_LATEST = [
    "fetched_at", "snapshot_week", "league_id", "season", "matchup_period_id",
    "home_team_id", "away_team_id", "home_total", "away_total",
]

# Stored form of a game state: the latest row flattened, plus the two played pairs.
GAME_STATE = StructType(
    [MATCHUPS[c] for c in ["matchup_id", *_LATEST]]
    + [StructField(n, MATCHUPS["home_total"].dataType, True) for n in ("lo_home", "lo_away", "hi_home", "hi_away")]
)

RESULT_COLUMNS = [
    "matchup_id", "league_id", "season", "week", "home_team_id", "away_team_id",
    "home_points", "away_points", "last_fetched_at",
]


def _fold(rows: DataFrame, lo, hi) -> DataFrame:
    return rows.groupBy("matchup_id").agg(
        F.max(F.struct(*_LATEST)).alias("c"), F.min(lo).alias("lo"), F.max(hi).alias("hi")
    ).select(
        "matchup_id", *[F.col(f"c.{c}").alias(c) for c in _LATEST],
        F.col("lo.h").alias("lo_home"), F.col("lo.a").alias("lo_away"),
        F.col("hi.h").alias("hi_home"), F.col("hi.a").alias("hi_away"),
    )


def row_states(matchups: DataFrame) -> DataFrame:
    """Each raw snapshot row as a state of its game, to be folded with others."""
    played = (F.col("home_total") > 0) & (F.col("away_total") > 0)
    home, away = F.when(played, F.col("home_total")), F.when(played, F.col("away_total"))
    return matchups.select(
        "matchup_id", *_LATEST, home.alias("lo_home"), away.alias("lo_away"), home.alias("hi_home"), away.alias("hi_away"),
    )


def game_states(matchups: DataFrame) -> DataFrame:
    """One state per game from raw snapshot rows (exact repeats change nothing)."""
    return fold_game_states(row_states(matchups))


def fold_game_states(states: DataFrame) -> DataFrame:
    """One state per game from several states of it (a stored state and new ones)."""
    lo = F.when(F.col("lo_home").isNotNull(), F.struct(F.col("lo_home").alias("h"), F.col("lo_away").alias("a")))
    hi = F.when(F.col("hi_home").isNotNull(), F.struct(F.col("hi_home").alias("h"), F.col("hi_away").alias("a")))
    return _fold(states, lo, hi)


def restated(states: DataFrame) -> F.Column:
    return F.coalesce(
        (F.col("lo_home") != F.col("hi_home")) | (F.col("lo_away") != F.col("hi_away")), F.lit(False)
    )


def current_results(states: DataFrame, with_restated: bool = False) -> DataFrame:
    """Every scheduled game with its current totals (0.0 when unplayed) and the time they were fetched."""
    cols = [
        "matchup_id", "league_id", "season", F.col("matchup_period_id").alias("week"),
        "home_team_id", "away_team_id",
        F.col("home_total").alias("home_points"), F.col("away_total").alias("away_points"),
        F.col("fetched_at").alias("last_fetched_at"),
    ]
    if with_restated:
        cols.append(restated(states).cast(BooleanType()).alias("restated"))
    return states.select(*cols)


def as_matchup_rows(states: DataFrame) -> DataFrame:
    """Each game's current row in the shape of the saved snapshot rows."""
    return states.select(*MATCHUPS.fieldNames())
