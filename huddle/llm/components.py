"""Connected components of a graph that only Spark holds.

Alternates two steps until nothing changes: every vertex ties its larger
neighbours to the smallest vertex it knows, then its smaller ones. Minima are
grouped aggregates, which combine before the shuffle, so a vertex with very many
neighbours isn't gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.session import ensure_checkpoint_dir


def _linked(pairs: DataFrame, larger: bool) -> DataFrame:
    """For each vertex u the smallest vertex m among it and its neighbours; m is tied to those on one side of u."""
    both = pairs if not larger else pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    if larger:
        new = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        new = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return new.where("a > b").distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex in ``pairs`` (two long columns); a component is named by its smallest vertex."""
    ensure_checkpoint_dir(pairs.sparkSession)
    a, b = pairs.columns
    now = pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    seen = None
    while True:
        now = _linked(_linked(now, larger=True), larger=False).checkpoint()
        state = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
