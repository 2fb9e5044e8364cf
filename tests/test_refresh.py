"""The weekly refresh job: its manifest, its saved outputs and rerunning it."""

from __future__ import annotations

from collections import Counter

import pytest

import compare as C
from conftest import data_dir
from huddle.plans import league as L
from huddle.plans import refresh as RF
from huddle.plans.reference_sql import WEEKLY_REFRESH_MANIFEST


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def refreshed(request, spark, tmp_path_factory):
    root = data_dir(request.param)
    out = str(tmp_path_factory.mktemp("refresh"))
    manifest = RF.weekly_refresh(spark, root, out=out)
    return root, out, manifest


def test_manifest_matches_reference_sql(refreshed):
    root, _, manifest = refreshed
    cols = manifest.columns
    d = C.diff(C.rows_of_spark(manifest, cols), C.rows_of_duck(C.duck(root), WEEKLY_REFRESH_MANIFEST, cols))
    assert not d, d


@pytest.mark.parametrize("output,query", [
    ("results", L.ingest_results), ("standings", L.record_standings),
    ("top_scores", L.top_scores), ("scoreboard", L.scoreboard),
])
def test_whole_season_outputs_equal_their_queries(spark, refreshed, output, query, tmp_path):
    root, out, _ = refreshed
    saved = spark.read.parquet(f"{out}/{output}")
    want = query(spark, root) if output != "results" else query(spark, root, out=str(tmp_path / "r"))
    cols = want.columns
    assert Counter(C.rows_of_spark(saved, cols)) == Counter(C.rows_of_spark(want, cols))


def test_saved_rows_carry_their_refresh_week(spark, refreshed):
    _, out, manifest = refreshed
    weeks = {(r.league_id, r.season): r.snapshot_week for r in manifest.collect()}
    for output in RF.OUTPUTS:
        for r in spark.read.parquet(f"{out}/{output}").select("league_id", "season", "snapshot_week").distinct().collect():
            assert weeks[(r.league_id, r.season)] == r.snapshot_week


def test_rerun_replaces_partitions_without_duplicates(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "twice")
    first = sorted(tuple(r) for r in RF.weekly_refresh(spark, root, out=out, run_id="a").collect())
    second = sorted(tuple(r) for r in RF.weekly_refresh(spark, root, out=out, run_id="b").collect())
    assert first == second
    for output in RF.OUTPUTS:
        counted = sum(r[4] for r in second if r[2] == output)
        assert spark.read.parquet(f"{out}/{output}").count() == counted
