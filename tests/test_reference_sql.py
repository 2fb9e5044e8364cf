"""Every league query against its DuckDB reference SQL, row for row.

The reference SQL states each result plainly over the saved tables; the Spark
jobs must return the same multiset of rows on the small data folders, the odd
one included.
"""

from __future__ import annotations

import pytest

import compare as C
from conftest import data_dir
from huddle.plans import league as L
from huddle.plans import reference_sql, season_sql

BY_QUERY = reference_sql.BY_QUERY | season_sql.BY_QUERY
FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = data_dir(request.param)
    return root, C.duck(root)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, folder, name):
    root, con = folder
    df = getattr(L, name)(spark, root)
    cols = df.columns
    d = C.diff(C.rows_of_spark(df, cols), C.rows_of_duck(con, BY_QUERY[name], cols))
    assert not d, f"{name} on {root}:\n{d}"
