"""Tie-keeping top-k and "best row per group" helpers.

Every top-k in a league recap keeps ties: rank = 1 + the number of rows that
are strictly better, and all rows with rank <= k are shown. Spark plans
``rank() <= k`` as a WindowGroupLimit with a partial limit before the shuffle,
so a league with a huge number of rows sends at most k rows per map task to
the final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(col: str, descending: bool) -> Column:
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()


def top_k_with_ties(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: int,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of each group whose rank by ``value`` is at most ``k``; null values are not ranked."""
    w = Window.partitionBy(*group).orderBy(_order(value, descending))
    return (
        df.filter(F.col(value).isNotNull())
        .withColumn(rank_col, F.rank().over(w))
        .filter(F.col(rank_col) <= k)
    )


def best_per_group(df: DataFrame, group: Sequence[str], value: str, descending: bool = True) -> DataFrame:
    """Rows holding the group's best non-null ``value``; tied rows each stay."""
    return top_k_with_ties(df, group, value, 1, descending, rank_col="_best").drop("_best")
