"""Whitening of embeddings: principal components of equal variance, without correlation.

Equal vectors are grouped first and weighted by how often they occur, so sums,
covariance and projection work on every distinct vector once; the results are
then joined back to all rows. Vectors hold whole numbers (see
:func:`fixed_point`), which keeps sums exact at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.columns import summed
from huddle.session import work_dir

NO_VARIANCE = 1e-12  # components with a smaller share of the variance are rounding errors
DIRECT = 1 << 28  # 64-bit integers hold the squares of differences below this, for up to 128 of them


def fixed_point(vector: Column, scale: int) -> Column:
    """Whole numbers ``floor(scale * entry)``; null if the vector is null or has an entry that is null or not finite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(math.inf)))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a batch as rows of a matrix, and how often each occurs."""
    x, times = batch["x"], batch["times"].to_numpy()
    return x.flatten().to_numpy().reshape(len(x), -1), times


def _halves(v: np.ndarray) -> np.ndarray:
    """Whole numbers as two floats each, so that sums of them stay exact."""
    return np.concatenate([v >> 31, v & 0x7FFFFFFF]).astype(np.float64)


def _sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
    total = None
    for b in batches:
        if len(b):
            x, times = _matrix(b)
            part = _halves(np.append(times @ x, times.sum()))
            total = part if total is None else total + part
    return total


def _products(mean: np.ndarray, column: str):
    """Sums the weighted products of all pairs of centred entries."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for b in batches:
            if len(b):
                v, times = b[column].flatten().to_numpy().reshape(len(b), -1), b["times"].to_numpy()
                v = v - mean
                part = (v * times[:, None]).T @ v
                total = part if total is None else total + part
        return None if total is None else total.ravel()

    return of_task


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """For each vector the sum of ``(n * x - sum) ** 2`` over its entries, exact at any size."""
    span = max((abs(n * int(edge) - s) for edges in (x.min(0), x.max(0)) for edge, s in zip(edges, sums, strict=True)), default=0)
    if span < DIRECT and x.shape[1] <= 128 and n * int(np.abs(x).max(initial=0)) < 1 << 62:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    return ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """Every row's place on the first principal components, scaled to variance one.

    Columns: ``key``; ``component`` (from 1, by falling variance); ``n`` (fitted
    rows); ``deviation`` (decimal: sum of ``(n * x - sum of x) ** 2`` over the
    entries); ``whitened``; ``explained`` (the component's share of all variance);
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity
    at most). ``vector`` names an array of whole numbers.

    Rows with a null vector, a null entry, or another length than most rows (of
    equally common lengths, the longest counts) are left out. Repeated rows and null
    keys count and are returned like others. A component without variance gives
    no rows, so a table of equal vectors gives an empty result. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "whitening")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<long>").alias("x"))
    rows = rows.filter(F.col("x").isNotNull() & ~F.exists("x", lambda c: c.isNull()))
    rows = rows.withColumn("same", F.md5(F.array_join(F.col("x").cast("array<string>"), ",").cast("binary")))
    rows.groupBy("same", "x").agg(F.count("*").alias("times")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    length = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("times").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    width = length.length if length else 0
    distinct = distinct.filter(F.size("x") == width)

    halves = summed(distinct, _sums) if width else np.zeros(2)
    half = len(halves) // 2
    *sums, n = [(int(a) << 31) + int(b) for a, b in zip(halves[:half], halves[half:], strict=True)]
    mean = np.array([s / n for s in sums])
    variances, directions = np.zeros(0), np.zeros((width, 0))
    if width:
        covariance = summed(distinct, _products(mean, "x")).reshape(width, width) / n
        variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
        variances, directions = variances[::-1], directions[:, ::-1]
    total = float(variances.sum())
    kept = int(np.sum(variances[:components] > NO_VARIANCE * total)) if total > 0 else 0
    scaled = directions[:, :kept] / np.sqrt(variances[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                x, _ = _matrix(b)
                z = (x - mean) @ scaled
                deviations = pa.array(map(Decimal, _deviations(x, n, sums)), pa.decimal128(38, 0))
                places = pa.ListArray.from_arrays(np.arange(len(b) + 1, dtype=np.int32) * kept, z.ravel())
                yield pa.record_batch([b["same"], b["times"], deviations, places], ["same", "times", "deviation", "v"])

    kind = "same string, times long, deviation decimal(38,0), v array<double>"
    (distinct if kept else distinct.limit(0)).mapInArrow(project, kind).write.parquet(f"{folder}/whitened")
    whitened = spark.read.schema(kind).parquet(f"{folder}/whitened")
    found = summed(whitened, _products(np.zeros(kept), "v")) if kept else np.zeros(0)
    error = float(np.abs(found.reshape(kept, kept) / max(n, 1) - np.eye(kept)).max(initial=0))
    shares = F.array(*[F.lit(float(v / total)) for v in variances[:kept]]) if kept else F.array().cast("array<double>")
    return (
        rows.select("id", "same").join(whitened.drop("times"), "same").select("id", "deviation", F.posexplode("v").alias("place", "whitened"))
        .select(
            F.col("id").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
