"""Near-duplicate documents by DartMinHash signatures, banded joining and an exact check.

A document is the set of its five-word shingles; how often one occurs doesn't
matter, as in the exact check. Each element owns a region per unit of weight
(here one), into which darts arrive over time as a Poisson process fixed by the
element's hash. A dart names a coordinate of the signature, which keeps its
earliest dart: two documents agree in a coordinate with a probability that is
their Jaccard similarity. A text needs about k log k darts in all, however long
it is.

Bands of coordinates put similar documents into one bucket. Inside a bucket,
documents are sorted by further coordinates and each is compared with the next
two, so a bucket of n documents gives fewer than 2 n pairs and can be split over
many tasks. That ties most copies together. In buckets that still hold several
classes, every two documents of different classes are then compared: such a
bucket is cut into blocks, and each two blocks that can hold a new link meet at a
site of their own. A site returns only links that join classes, so fewer than it
has documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from huddle.llm import words
from huddle.llm.columns import fresh, text_function
from huddle.llm.components import connected
from huddle.session import work_dir

COORDINATES = 128
BANDS, ROWS = 25, 5  # texts of similarity 0.8 share a band with a probability of 0.99995
SORTED_BY = 4  # further coordinates that order a bucket
BLOCK = 250  # about so many documents of a bucket come to a site together
MARGIN = 0.15  # short signatures rule out pairs that are four standard errors below the threshold
GAP = np.uint64(0xA0761D6478BD642F)


def _arrival_gaps(h: np.ndarray) -> np.ndarray:
    """Exponential waiting times from hashes."""
    return -np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53))


def dart_signature(elements: np.ndarray, weights: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """The arrival time of the earliest dart in each of ``k`` coordinates (a power of two up to 2048).

    elements: distinct 64-bit hashes, at least one; weights: positive whole
    numbers. Equal times in a coordinate mean the same dart.
    """
    regions = np.repeat(elements, weights)
    layer = np.arange(len(regions)) - np.repeat(np.cumsum(weights) - weights, weights)
    regions = words.mix(regions + layer.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    until = (k * np.log(k) + 2 * k) / len(regions)
    while True:
        first = _arrival_gaps(regions)
        hit = first <= until
        start, at = regions[hit], first[hit]
        more = int(until + 6 * np.sqrt(until) + 6)
        while True:
            darts = words.mix(start[:, None] + np.arange(1, more + 1, dtype=np.uint64) * GAP)
            times = at[:, None] + np.cumsum(_arrival_gaps(darts), axis=1)
            if not len(start) or times[:, -1].min() > until:
                break
            more *= 2
        times = np.concatenate([at, times.ravel()])
        darts = np.concatenate([start, darts.ravel()])
        thrown = times <= until
        earliest = np.full(k, np.inf)
        np.minimum.at(earliest, (darts[thrown] & np.uint64(k - 1)).astype(np.int64), times[thrown])
        if np.isfinite(earliest).all():
            return earliest
        until *= 2


def _signer() -> Callable[[str | None], tuple]:
    """text -> its identity, bucket and order within the bucket for each band, short signature, packed shingles."""

    def sign(text: str | None) -> tuple:
        hashes = words.word_hashes(text)
        content = hashes.tobytes() if len(hashes) else b"text" + (text or "").encode("utf-8", "surrogatepass")
        same = hashlib.blake2b(content, digest_size=16).digest()
        if not len(hashes):
            return same, [], [], b"", b""
        elements = np.unique(words.shingles(hashes))
        signature = words.mix(dart_signature(elements, np.ones(len(elements), np.int64)).view(np.uint64))
        rolled = np.concatenate([signature, signature[: ROWS + SORTED_BY]])
        buckets, orders = np.zeros(BANDS, np.uint64), np.zeros(BANDS, np.uint64)
        first = np.arange(BANDS) * ROWS
        for r in range(ROWS):
            buckets = words.mix(buckets + rolled[first + r] + first.astype(np.uint64))
        for r in range(SORTED_BY):
            orders = orders << np.uint64(16) | rolled[first + ROWS + r] >> np.uint64(48)
        packed = np.unique(elements.astype("<u4") & np.uint32(0xFFFFFF)).view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
        return same, buckets.view(np.int64).tolist(), orders.view(np.int64).tolist(), (signature >> np.uint64(56)).astype(np.uint8).tobytes(), packed

    return sign


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows in one bucket, one or two places apart; the task's first and last row come along with b null."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, v = (batch.column(i).to_numpy() for i in range(2))
        if last is None:
            yield pa.RecordBatch.from_pydict({"bucket": bucket[:1], "a": v[:1], "b": pa.nulls(1, pa.int64())})
        else:
            bucket, v = np.append(last[0], bucket), np.append(last[1], v)
        for apart in (1, 2):
            same = bucket[apart:] == bucket[:-apart]
            yield pa.RecordBatch.from_pydict({"bucket": bucket[apart:][same], "a": v[:-apart][same], "b": v[apart:][same]})
        last = bucket[-2:], v[-2:]
    if last is not None:
        yield pa.RecordBatch.from_pydict({"bucket": last[0][-1:], "a": last[1][-1:], "b": pa.nulls(1, pa.int64())})


def _candidates(banded: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` of vertices that follow each other in a bucket (``bucket, v, place``)."""
    spark = banded.sparkSession
    dealt = banded.repartitionByRange("bucket", "place", "v").sortWithinPartitions("bucket", "place", "v")
    found = dealt.select("bucket", "v").mapInArrow(_neighbours, "bucket long, a long, b long")
    found = found.withColumn("task", F.spark_partition_id()).withColumn("n", F.monotonically_increasing_id()).checkpoint()
    # Two rows a task: what follows across the borders of tasks.
    ends = [(r.bucket, r.a) for r in found.where("b IS NULL").orderBy("n").collect()]
    across = [(x[1], y[1]) for x, y in zip(ends[1::2], ends[2::2], strict=False) if x[0] == y[0]]
    pairs = found.where("b IS NOT NULL").select("a", "b").union(spark.createDataFrame(across, "a long, b long"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _sites(banded: DataFrame) -> DataFrame:
    """``site, class, v``: every two rows of different classes in a bucket (``class, v, bucket``) meet at a site.

    Rows of a bucket's largest class needn't meet each other, so their blocks
    meet only those of the other classes.
    """
    sizes = banded.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    mixed = mixed.select("bucket", F.col("main.class").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("others"), F.ceil(F.col("main.n") / BLOCK).alias("mains"))
    rows, mixed_up = banded.join(mixed, "bucket"), F.xxhash64("v")
    block = F.when(F.col("class") == F.col("main"), F.col("others") + F.pmod(mixed_up, "mains")).otherwise(F.pmod(mixed_up, "others"))
    rows = rows.withColumn("block", block)
    met = F.filter(F.sequence(F.lit(0).cast("long"), F.col("others") + F.col("mains") - 1), lambda x: (x != F.col("block")) & (F.least(x, "block") < F.col("others")))
    rows = rows.select("bucket", "class", "v", "block", F.explode(met).alias("met"))
    return rows.select(F.xxhash64("bucket", F.least("block", "met"), F.greatest("block", "met")).alias("site"), "class", "v")


def _each_site(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one site after another, from rows in order of their first column."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rest = pa.concat_batches([rest, batch]) if rest is not None else batch
        site = rest.column(0).to_numpy()
        starts = np.flatnonzero(np.append(True, site[1:] != site[:-1])).tolist()
        for start, end in zip(starts, starts[1:], strict=False):
            yield rest.slice(start, end - start)
        rest = rest.slice(starts[-1])
    if rest is not None:
        yield rest


def _alike(classes: np.ndarray, short: pa.Array, similarity: float) -> np.ndarray:
    """For every two rows, whether they are of different classes and their short signatures allow the similarity."""
    signatures = np.frombuffer(b"".join(short.to_pylist()), np.uint8).reshape(-1, COORDINATES)
    _, kinds, sizes = np.unique(classes, return_inverse=True, return_counts=True)
    near = np.zeros((len(kinds), len(kinds)), bool)
    for i in np.flatnonzero(kinds != sizes.argmax()):
        near[i] = (np.count_nonzero(signatures == signatures[i], axis=1) >= (similarity - MARGIN) * COORDINATES) & (kinds != kinds[i])
    return near | near.T


def _codes(packed: bytes) -> np.ndarray:
    """Packed shingles as numbers below 2**24."""
    parts = np.frombuffer(packed, np.uint8).reshape(-1, 3).astype(np.uint32)
    return parts[:, 0] | parts[:, 1] << np.uint32(8) | parts[:, 2] << np.uint32(16)


def _links_between(banded: DataFrame, vertices: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all classes with similar rows in a common bucket (``class, v, bucket``)."""

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _each_site(batches):
            found = _alike(rows.column(1).to_numpy(), rows.column(3), similarity).any(axis=1)
            if found.any():
                yield rows.filter(pa.array(found))

    def joining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(1 << 24, bool)
        for rows in _each_site(batches):
            group, v = rows.column(1).to_numpy().copy(), rows.column(2).to_numpy()
            near = _alike(group, rows.column(3), similarity)
            sets = [_codes(x) for x in rows.column(4).to_pylist()]
            sizes = np.array([len(x) for x in sets])
            a, b = [], []
            # Rows like many others come first: an original ties all its copies at once.
            for i in np.argsort(-near.sum(axis=1), kind="stable"):
                others = np.flatnonzero(near[i] & (group != group[i]))
                if not len(others):
                    continue
                marked[sets[i]] = True
                starts = np.cumsum(sizes[others]) - sizes[others]
                shared = np.add.reduceat(marked[np.concatenate([sets[j] for j in others])].astype(np.int64), starts)
                marked[sets[i]] = False
                linked = others[shared / (sizes[i] + sizes[others] - shared) >= similarity]
                joined, first = np.unique(group[linked], return_index=True)
                a += [v[i]] * len(first)
                b += v[linked[first]].tolist()
                group[np.isin(group, joined)] = group[i]
            if a:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def dealt(rows: DataFrame, *more: str) -> DataFrame:
        return rows.join(vertices.select("v", *more), "v").select("site", "class", "v", *more).repartition("site").sortWithinPartitions("site")

    found = dealt(_sites(banded), "short").mapInArrow(promising, "site long, class long, v long, short binary")
    return dealt(found.drop("short"), "short", "shingles").mapInArrow(joining, "a long, b long")


@F.arrow_udf(DoubleType())
def _agreement(x: pa.Array, y: pa.Array) -> pa.Array:
    """Share of equal bytes of two short signatures: the similarity, within about 0.04."""
    rows = [np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in (x, y)]
    return pa.array((rows[0] == rows[1]).mean(axis=1))


@F.arrow_udf(DoubleType())
def _jaccard(x: pa.Array, y: pa.Array) -> pa.Array:
    """Jaccard similarity of two packed shingle sets."""

    def of(a: bytes, b: bytes) -> float:
        one, two = ({s[i : i + 3] for i in range(0, len(s), 3)} for s in (a, b))
        return len(one & two) / len(one | two)

    return pa.array([of(a.as_py(), b.as_py()) for a, b in zip(x, y, strict=True)], pa.float64())


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for every row of ``docs`` (``doc_id, text``; other columns are ignored).

    Documents are in one class if links of at least ``similarity`` (Jaccard, of
    five-word shingles) join them. ``class_id`` is the least ``doc_id`` of the
    class, and one row of each class is ``kept``. Case, punctuation and spacing
    don't matter. Texts of fewer than five words are duplicates only of the
    same words, texts without a word (null: the empty text) only of the same
    text. A null id counts as the highest.
    """
    return _classes(docs, similarity).drop("row_key")


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`duplicate_classes` keeps: one of each class."""
    key = fresh(docs, "row_key")
    kept = _classes(docs, similarity).where("kept").select(F.col("row_key").alias(key))
    rows = docs.withColumn(key, _row_key(docs)).join(kept, key, "left_semi")
    # Rows that repeat both id and text share a key; the join has already brought them together.
    once = fresh(rows, "once")
    return rows.withColumn(once, F.row_number().over(Window.partitionBy(key).orderBy(key))).where(F.col(once) == 1).drop(key, once)


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    spark = docs.sparkSession
    kind = "same binary, buckets array<long>, places array<long>, short binary, shingles binary"
    signed = docs.select("doc_id", _row_key(docs).alias("row_key"), F.monotonically_increasing_id().alias("v"), text_function(_signer, kind)(F.col("text")).alias("s"))
    path = f"{work_dir(spark, 'duplicate_classes')}/signed"
    signed.select("doc_id", "row_key", "v", "s.*").write.parquet(path)
    signed = spark.read.parquet(path)
    # Exact copies share one vertex: the least v of their text.
    texts = signed.groupBy("same").agg(F.min("v").alias("v")).select("v", "same")
    vertices = signed.join(texts.select("v"), "v", "left_semi")
    links = _links(_candidates(_banded(vertices, "v")), vertices, similarity)
    tied = connected(links)
    sorted_out = vertices.join(tied, F.col("v") == F.col("vertex"), "left").withColumn("class", F.coalesce("component", "v"))
    more = _links_between(_banded(sorted_out, "class", "v"), vertices, similarity)
    tied = connected(tied.select(F.col("vertex").alias("a"), F.col("component").alias("b")).union(more))
    classes = texts.join(tied, F.col("v") == F.col("vertex"), "left")
    classes = classes.select("same", F.coalesce("component", "v").alias("class"))
    rows = signed.select("doc_id", "row_key", "v", "same").join(classes, "same").drop("same")
    best = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    first = rows.join(best, "class").where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class").agg(F.min("v").alias("chosen"))
    return rows.join(best.join(first, "class"), "class").select("doc_id", "class_id", "class_size", "row_key", (F.col("v") == F.col("chosen")).alias("kept"))


def _banded(vertices: DataFrame, *columns: str) -> DataFrame:
    """``columns, bucket, place``: every vertex once a band."""
    each = vertices.select(*columns, F.explode(F.arrays_zip("buckets", "places")).alias("x"))
    return each.select(*columns, F.col("x.buckets").alias("bucket"), F.col("x.places").alias("place"))


def _links(pairs: DataFrame, vertices: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` that are at least so similar."""
    pairs = _compared(pairs, vertices, "short", _agreement).where(F.col("near") >= similarity - MARGIN).select("a", "b").checkpoint()
    needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "v")
    near = _compared(pairs, vertices.join(needed, "v", "left_semi"), "shingles", _jaccard)
    return near.where(F.col("near") >= similarity).select("a", "b")


def _compared(pairs: DataFrame, vertices: DataFrame, what: str, near: Callable) -> DataFrame:
    """``pairs`` with ``near``, made of both vertices' ``what``."""
    x = vertices.select(F.col("v").alias("a"), F.col(what).alias("x"))
    y = vertices.select(F.col("v").alias("b"), F.col(what).alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", near("x", "y").alias("near"))
