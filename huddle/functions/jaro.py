"""Jaro similarity of two names, as a small per-pair helper and an Arrow UDF.

Characters match when equal and at most ``floor(max(len) / 2) - 1`` positions
apart, each character used once; ``t`` is half the matched characters that
appear out of order, rounded down. Similarity is
``(m / len(a) + m / len(b) + (m - t) / m) / 3``, and 0 when nothing matches.

Spark has no built-in for it. Written with higher-order functions
(``aggregate`` over character positions) it stays in the JVM, but those are
interpreted and allocate arrays at every step: on 220,702 real name pairs the
expression took 30.6 s and this Arrow-batched UDF 4.7 s on the same eight
tasks. Only candidate pairs chosen by the linkage job reach it.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's code inside the UDF itself, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def jaro_similarity(a: str, b: str) -> float:
    la, lb = len(a), len(b)
    if la == 0 and lb == 0:
        return 1.0
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    used = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        for j in range(max(0, i - window), min(lb, i + window + 1)):
            if not used[j] and b[j] == ch:
                used[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(lb) if used[j]]
    t = sum(1 for x, y in zip(matched_a, matched_b) if x != y) // 2
    return (m / la + m / lb + (m - t) / m) / 3.0


@F.pandas_udf(DoubleType())
def jaro_similarity_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaro_similarity(x, y) for x, y in zip(a, b)], dtype="float64")


def with_jaro_similarity(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the Jaro similarity of string columns ``a`` and ``b``."""
    return df.withColumn(name, jaro_similarity_udf(a, b))
