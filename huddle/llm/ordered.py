"""Rows in one order over many tasks, each task also seeing the neighbours of its first and last row.

Range boundaries come from a small sample of the keys and only steer how even
the tasks are; the neighbours copied across boundaries make the results the same
however the rows are split. Texts are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.columns import share_of

ROWS_A_TASK = 20_000
SAMPLED = 50  # keys a task

OWN, BELOW, ABOVE = 0, -1, 1


def in_order(
    df: DataFrame, key: Column, sides: Sequence[int] = (BELOW, ABOVE), ties: Sequence[str] = (), ring: bool = False,
) -> DataFrame:
    """``df`` with columns ``_key`` and ``_side``, split by ranges of ``key`` and sorted in each task.

    A task holds its own rows (``_side`` OWN), between the row with the nearest
    smaller key (BELOW, first) and that with the nearest larger one (ABOVE,
    last), as far as ``sides`` asks for them. With ``ring`` the largest key lies
    below the smallest. Keys must not be null. Rows with equal keys stay
    together in the order of ``ties``; a neighbour may be several such rows.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_key", key)
    n = keyed.count()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // ROWS_A_TASK)
    sample = keyed.where(share_of(F.col("_key"), 17) < SAMPLED * tasks / max(n, 1)).select("_key").distinct()
    keys = sorted(r[0] for r in sample.collect())
    bounds = sorted({keys[i * len(keys) // tasks] for i in range(1, tasks)}) if keys else []

    def task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for b in batches:
            yield pa.array([bisect_right(bounds, k) for k in b.to_pylist()], pa.int32())

    task.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    task_of = F.arrow_udf(task, "int")
    # One row a task: its smallest and largest key.
    ends = sorted(tuple(r) for r in keyed.select("_key").select(task_of("_key").alias("t"), "_key").groupBy("t").agg(F.min("_key"), F.max("_key")).collect())
    copies: dict = {}
    for (low, _, most), (high, least, _) in zip(ends, ends[1:], strict=False):
        copies.setdefault(most, []).append((high, BELOW))
        copies.setdefault(least, []).append((low, ABOVE))
    if ring and ends:
        copies.setdefault(ends[-1][2], []).append((ends[0][0], BELOW))
        copies.setdefault(ends[0][1], []).append((ends[-1][0], ABOVE))
    copies = {k: [(t, side) for t, side in v if side in sides] for k, v in copies.items()}

    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({"task": pa.int32(), "side": pa.int32()}))
        for b in batches:
            yield pa.array([[{"task": t, "side": s} for t, s in [(bisect_right(bounds, k), OWN), *copies.get(k, [])]] for k in b.to_pylist()], kind)

    places.__annotations__ = task.__annotations__
    placed = keyed.withColumn("_place", F.explode(F.arrow_udf(places, "array<struct<task int, side int>>")("_key")))
    placed = placed.withColumns({"_task": F.col("_place.task"), "_side": F.col("_place.side")}).drop("_place")
    return placed.repartitionById(tasks, "_task").drop("_task").sortWithinPartitions("_side", "_key", *ties)
