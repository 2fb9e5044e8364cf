"""Comparing a Spark job's rows with a DuckDB reference query over the same folder."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "teams", "matchups", "roster_entries", "draft_picks", "roster_moves", "week_dates",
    "players", "stat_projections", "market_quotes", "rankings_raw", "scoring_rules", "league_payloads",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when the two multisets of rows agree; otherwise a short report."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {len(spark_rows)} rows, reference {len(duck_rows)} rows\n"
        f"only in spark: {only_a}\nonly in reference: {only_b}"
    )
