"""Recap tables: display rows numbered 1..n, and each table agrees with the query it shows."""

from __future__ import annotations

from collections import defaultdict

from conftest import data_dir
from huddle.plans import league as L
from huddle.plans import recap as RC


def test_recap_rows_and_standings(spark):
    root = data_dir("sf0.001")
    rows = RC.recap_tables(spark, root, week=10).collect()
    numbered = defaultdict(list)
    labels = defaultdict(set)
    for r in rows:
        numbered[(r.league_id, r.season, r.table)].append(r.row)
        labels[r.table].add(tuple(c.label for c in r.cells))
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in numbered.values())
    assert all(len(v) == 1 for v in labels.values())
    assert set(labels) == {"standings", "results", "top_players", "bench_points", "recent_adds",
                           "draft_vs_pickup", "top_scores", "next_week", "playoff_field"}
    shown = {(r.league_id, r.season, r.row): r.cells[1].text for r in rows if r.table == "standings"}
    want = {(s.league_id, s.season, s.standing): s.team_name
            for s in L.league_standings_table(spark, root, 10).collect()}
    assert shown == want
