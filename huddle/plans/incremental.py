"""Keeping a results table current by merging snapshot batches into it.

The stored table holds one game state per game (see
:mod:`huddle.operators.games`), split by season into generations (see
:class:`huddle.sources.store.GenerationStore`). Merging a batch touches only
the seasons in it; because folding states is order-free and idempotent, a
batch that arrives late, twice, or again after a failed merge leaves the
same table as one clean pass over all the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.operators import games as G
from huddle.sources.store import GenerationStore


def results_store(spark: SparkSession, path: str) -> GenerationStore:
    return GenerationStore(spark, path, G.GAME_STATE, part="season")


def merge_results_batch(spark: SparkSession, path: str, batch: DataFrame, seasons=None) -> None:
    """Merge one batch of saved matchup snapshot rows into the stored results at ``path``.

    ``seasons`` lists the seasons the batch holds, when known, saving a pass over it.
    """
    results_store(spark, path).merge(G.row_states(batch), G.fold_game_states, parts=seasons)


def stored_results(spark: SparkSession, path: str) -> DataFrame:
    """The stored results: every scheduled game, its current score, fetch time and restated flag."""
    return G.current_results(results_store(spark, path).read(), with_restated=True)
