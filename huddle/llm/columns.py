"""Helpers that apply a Python function to every text inside Spark tasks.

Texts reach Python in Arrow batches and are turned into Python strings a few
at a time, so a batch of long texts needs little more memory than its Arrow
buffers. A function may be stateful (a cache, a loaded model): it is built once
per task and must give the same results whatever it saw before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

AT_ONCE = 64
BYTES_AT_ONCE = 1 << 20


def slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """The values of an Arrow array of strings, at most 64 at a time and, but for single long texts, at most a megabyte."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        full = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BYTES_AT_ONCE, "right"))
        stop = min(max(full, start + 1), start + AT_ONCE)
        yield texts.slice(start, stop - start).to_pylist()
        start = stop


def each_text(texts: pa.Array) -> Iterator[str | None]:
    """The values of an Arrow array of strings, converted a few at a time."""
    for some in slices(texts):
        yield from some


def texts_function(build: Callable[[], Callable[[list[str | None]], list[tuple]]], fields: str) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``fields`` (a DDL string).

    ``build`` runs once per task and returns a function from a few texts to one
    tuple each. Results leave the task slice by slice, so none are held for long.
    """
    schema = StructType.fromDDL(fields)
    types = [to_arrow_type(f.dataType) for f in schema]
    names = schema.fieldNames()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        some = build()
        for texts in batches:
            for part in slices(texts):
                columns = zip(*some(part), strict=True)
                yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, schema)


def text_function(build: Callable[[], Callable[[str | None], tuple]], fields: str) -> Callable[[Column], Column]:
    """As :func:`texts_function`, where ``build`` returns a function for one text."""

    def build_some() -> Callable[[list[str | None]], list[tuple]]:
        one = build()
        return lambda texts: [one(t) for t in texts]

    return texts_function(build_some, fields)


def summed(df: DataFrame, vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray], reducers: int = 32) -> np.ndarray:
    """The sum over all rows of fixed-length vectors of 32- or 64-bit floats, one vector per task.

    Each task reduces its rows to one vector, ``reducers`` tasks add these up,
    and the driver adds the last ``reducers`` vectors: what it gets is bounded
    by their length, not by the data. An empty table gives an empty array.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vector(batches)
        if v is not None:
            yield pa.record_batch({"bits": pa.array([8 * v.itemsize], pa.int32()), "v": pa.array([v.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            for bits, v in zip(*b.columns, strict=True):
                x = np.frombuffer(v.as_py(), f"f{bits.as_py() // 8}").astype(np.float64)
                total = x if total is None else total + x
        if total is not None:
            yield pa.record_batch({"v": pa.array([total.tobytes()], pa.binary())})

    rows = df.mapInArrow(of_task, "bits int, v binary").repartition(reducers).mapInArrow(add, "v binary").collect()
    return np.sum([np.frombuffer(r.v, np.float64) for r in rows], axis=0) if rows else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: crc32 of its id, as text, is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def share_of(key: Column, seed: int) -> Column:
    """A number in [0, 1) that a seed and a key fix; spreads keys evenly."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until it isn't a column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
