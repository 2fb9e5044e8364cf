"""A stored table that is updated by merging, one generation at a time.

The table is split into parts by one column (``season`` for league tables).
A merge reads the current rows of the parts it touches, folds the new rows
into them, and writes the touched parts as a new generation::

    <path>/gen=<g>/<part column>=<value>/part-*.parquet
    <path>/gen=<g>/_SUCCESS

The current rows of a part are those of the newest *committed* generation
holding it, so a merge that stops half-way leaves no trace: its generation
has no ``_SUCCESS`` and is written again by the next merge. Older
generations are kept; a table that never loses a committed state needs them
until a newer one commits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huddle.sources.files import exists, is_complete, list_dirs, make_dir


class GenerationStore:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: str = "season"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part

    def _committed(self) -> Iterator[int]:
        """Committed generations, newest first. Each is looked up only when asked for."""
        gens = [int(d.split("=", 1)[1]) for d in list_dirs(self.spark, self.path) if d.startswith("gen=")]
        return (g for g in sorted(gens, reverse=True) if is_complete(self.spark, f"{self.path}/gen={g}"))

    def current_parts(self, parts=None) -> dict[str, str]:
        """Folder of the newest committed generation of each part value, or only of the values in ``parts``."""
        wanted = None if parts is None else {str(v) for v in parts}
        latest: dict[str, str] = {}
        for g in self._committed():
            base = f"{self.path}/gen={g}"
            for d in list_dirs(self.spark, base):
                value = d.removeprefix(f"{self.part}=")
                if value != d and (wanted is None or value in wanted):
                    latest.setdefault(value, f"{base}/{d}")
            if wanted is not None and len(latest) == len(wanted):
                break
        return latest

    def _read_parts(self, parts: dict[str, str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        cols = [c for c in self.schema.fieldNames() if c != self.part]
        frames = [
            self.spark.read.schema(StructType([self.schema[c] for c in cols])).parquet(p)
            .withColumn(self.part, F.lit(v).cast(self.schema[self.part].dataType))
            for v, p in parts.items()
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The current table: every part at its newest committed generation."""
        return self._read_parts(self.current_parts())

    def _touched(self, rows: DataFrame, parts) -> list:
        if parts is not None:
            return list(parts)
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def _commit(self, rows: DataFrame, touched: list) -> None:
        """Write ``rows`` as the next generation of the ``touched`` parts.

        The generation becomes current when Spark commits it. A touched part
        left with no rows gets an empty folder in the generation, so its older
        rows stop being current.
        """
        target = f"{self.path}/gen={next(self._committed(), -1) + 1}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(self.part).parquet(target)
        for value in touched:
            part_dir = f"{target}/{self.part}={value}"
            if not exists(self.spark, part_dir):
                make_dir(self.spark, part_dir)

    def merge(self, updates: DataFrame, fold: Callable[[DataFrame], DataFrame], parts=None) -> None:
        """Fold ``updates`` into the parts they touch and commit them as one new generation.

        ``fold`` takes the stored rows of those parts unioned with the updates
        and returns the new rows of the parts; it must not care about row order.
        ``parts`` names the part values the updates hold when the caller knows
        them; otherwise they are read from the updates.
        """
        touched = self._touched(updates, parts)
        if not touched:
            return
        stored = self._read_parts(self.current_parts(touched))
        self._commit(fold(stored.unionByName(updates.select(*self.schema.fieldNames()))), touched)

    def replace(self, rows: DataFrame, parts=None) -> None:
        """Commit ``rows`` as the whole new content of the parts they hold."""
        touched = self._touched(rows, parts)
        if touched:
            self._commit(rows, touched)
