"""Game states: the fold is order-free and idempotent, and the store survives a stopped merge."""

from __future__ import annotations

import datetime as dt

from huddle.operators import games as G
from huddle.plans.incremental import merge_results_batch, results_store, stored_results
from huddle.schemas import MATCHUPS


def _row(mid, fetched_day, snap, home, away, week=3):
    return (1, 2024, snap, dt.datetime(2024, 9, fetched_day), mid, week, 11, home, 12, away)


# Made-up snapshot rows: a restated game, a repeat, an unplayed game and a later lower score.
ROWS = [
    _row(1, 10, 3, 100.5, 90.25),
    _row(1, 17, 4, 101.5, 90.25),
    _row(1, 17, 4, 101.5, 90.25),
    _row(2, 10, 3, 0.0, 0.0),
    _row(2, 17, 4, 0.0, 0.0),
    _row(3, 10, 3, 80.0, 70.0),
    _row(3, 24, 5, 80.0, 70.0),
    _row(4, 10, 3, 95.0, 94.0),
    _row(4, 24, 5, 90.0, 94.0),
]


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_fold_is_order_free_and_idempotent(spark):
    df = spark.createDataFrame(ROWS, MATCHUPS)
    once = _collect(G.current_results(G.game_states(df), with_restated=True))
    halves = G.game_states(df.filter("snapshot_week >= 4")).unionByName(G.game_states(df.filter("snapshot_week < 4")))
    twice = halves.unionByName(G.game_states(df))
    assert _collect(G.current_results(G.fold_game_states(twice), with_restated=True)) == once
    by_id = {r[0]: r for r in once}
    assert by_id[1][6] == 101.5 and by_id[1][9] is True
    assert by_id[2][6] == 0.0 and by_id[2][9] is False
    assert by_id[3][9] is False
    assert by_id[4][6] == 90.0 and by_id[4][9] is True


def test_merge_survives_a_stopped_generation(spark, tmp_path):
    path = str(tmp_path / "results")
    df = spark.createDataFrame(ROWS, MATCHUPS)
    merge_results_batch(spark, path, df.filter("snapshot_week = 3"))
    before = _collect(stored_results(spark, path))
    # A merge that died before committing: its generation has data but no _SUCCESS.
    df.write.parquet(f"{path}/gen=1/season=2024")
    assert _collect(stored_results(spark, path)) == before
    merge_results_batch(spark, path, df.filter("snapshot_week > 3"))
    merge_results_batch(spark, path, df.filter("snapshot_week = 3"))
    assert _collect(stored_results(spark, path)) == _collect(G.current_results(G.game_states(df), with_restated=True))
    assert len(results_store(spark, path).current_parts()) == 1


def test_a_merge_only_looks_up_the_generations_it_needs(spark, tmp_path, monkeypatch):
    from huddle.sources import store

    path, df = str(tmp_path / "results"), spark.createDataFrame(ROWS, MATCHUPS)
    for _ in range(3):
        merge_results_batch(spark, path, df, seasons=[2024])
    looked_up, is_complete = [], store.is_complete
    monkeypatch.setattr(store, "is_complete", lambda spark, folder: looked_up.append(folder) or is_complete(spark, folder))
    merge_results_batch(spark, path, df, seasons=[2024])
    assert set(looked_up) == {f"{path}/gen=2"}
    assert _collect(stored_results(spark, path)) == _collect(G.current_results(G.game_states(df), with_restated=True))


def test_a_part_emptied_by_a_replace_stops_showing_old_rows(spark, tmp_path):
    from huddle.sources.store import GenerationStore

    schema = "season int, team_id bigint, wins int"
    store = GenerationStore(spark, str(tmp_path / "standings"), spark.createDataFrame([], schema).schema)
    store.replace(spark.createDataFrame([(2023, 1, 3), (2024, 2, 5)], schema))
    store.replace(spark.createDataFrame([], schema), parts=[2023])
    assert sorted(tuple(r) for r in store.read().collect()) == [(2024, 2, 5)]
