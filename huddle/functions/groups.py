"""Per-group statistics and numbering that never gather a whole group into one task.

A window partitioned by league-season (or league-week) sends every row of
the group to one task. Most leagues are small, but a public contest league
can hold a large share of all rows, and that task would then hold it alone.
The helpers here give the same results with work that splits:

* :func:`with_group_stats` adds per-group aggregates to every row through a
  grouped aggregate joined back on the group key. The aggregate combines
  map-side, so only partial results are shuffled; adaptive execution plans
  the join back (a broadcast when the per-group table is small, a split of
  skewed keys otherwise).
* :func:`number_within` numbers the rows of each group 1..n in a total order.
  The rows are range-partitioned on (group, order), so a large group spans
  several consecutive tasks. Each task counts its rows per group; a running
  sum over those counts (one row per task and group) gives every task its
  offset, and a row's number is its task's offset plus its place in the
  task. The numbered positions are checkpointed once, so a lost executor
  cannot renumber them.
* :func:`rank_within` is the tie-sharing rank (1 + rows strictly better):
  the smallest number of the row's tie group, again by a grouped aggregate.

:func:`spread` deals rows out for work on many small groups, so that the memory
of a task doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.session import ensure_checkpoint_dir


ROWS_A_TASK = 250_000
# Up to so many tasks Spark writes rows straight to their files; beyond, it gathers them in memory first.
UNBUFFERED_TASKS = 200


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``keys`` to tasks of some 250,000 rows each.

    Compressed league rows take little room in a shuffle and much in a sort, so
    tasks are sized by rows, not bytes. From 50 million rows on, there are 200 tasks until
    each has six times as many rows. Small tables are left to adaptive execution.
    """
    if rows <= ROWS_A_TASK:
        return df.repartition(*keys)
    return df.repartition(max(min(rows // ROWS_A_TASK + 1, UNBUFFERED_TASKS), df.sparkSession.sparkContext.defaultParallelism, rows // (6 * ROWS_A_TASK)), *keys)


def with_group_stats(df: DataFrame, group: Sequence[str], **stats: Column) -> DataFrame:
    """``df`` with each named aggregate of its group added as a column."""
    per_group = df.groupBy(*group).agg(*[agg.alias(name) for name, agg in stats.items()])
    return df.join(per_group, list(group), "left")


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Adds ``name``: 1..n numbering of each group's rows in ``order``, which must be a total order."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g) for g in group]
    ranged = (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_task", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    blocks = ranged.groupBy("_task", *group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        ranged.join(blocks.select("_task", *group, "_first", "_offset"), ["_task", *group], "left")
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_pos", "_task", "_first", "_offset")
    )


def number_by_id(df: DataFrame, group: Sequence[str], key: str, name: str, span: int = 8192) -> DataFrame:
    """Adds ``name``: 1..n numbering of each group's rows by a whole-number ``key`` that is unique in the group.

    Rows are numbered within spans of ``span`` keys, which bounds what a task
    holds of one group, and then moved up by the rows in earlier spans. Filters on the group
    still reach the input, unlike with :func:`number_within`.
    """
    parts = df.withColumn("_span", F.floor(F.col(key) / F.lit(span)))
    sizes = parts.groupBy(*group, "_span").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*group, "_span").orderBy(key))
    return parts.withColumn("_place", place).join(offsets, [*group, "_span"]).withColumn(name, (F.col("_place") + F.col("_before")).cast("int")).drop("_span", "_place", "_before")


def rank_within(
    df: DataFrame, group: Sequence[str], value: str, name: str, descending: bool = True,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Adds ``name``: 1 + the number of the group's rows with a strictly better non-null ``value``.

    Rows with a null value get a null rank. ``tiebreak`` columns make the
    order total for the numbering step; they do not change the rank.
    """
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    numbered = number_within(df, group, [v, *[F.col(c) for c in tiebreak]], "_num")
    first = numbered.groupBy(*group, value).agg(F.min("_num").alias("_rank"))
    return (
        numbered.join(first, [*group, value], "left")
        .withColumn(name, F.when(F.col(value).isNotNull(), F.col("_rank").cast("int")))
        .drop("_num", "_rank")
    )
