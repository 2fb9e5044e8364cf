"""The prefix tree of a table of conversations: which openings they share, and what sharing them saves.

A conversation becomes a *path*: a fixed number of bytes per turn, so sorted paths
stand in the order of the tree and every range of them is a part of it. Each task
cuts its range into shards of bounded size and packs every shard into a
double-array trie. Nodes inside a shard are complete. Those on its first and
last path may go on in a neighbouring shard: their sums are added up over all shards, and
what two neighbours both counted is taken off again. For that, a task only
has to pass on its first and its last path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.session import work_dir

TURN = 20  # bytes per turn: 16 of a digest of role and text, 4 with its number of words
WORD = r"[^\x20\x09-\x0D]+"
TIE = 32  # characters of a text that order turns with the same number

NODE = (
    "part string, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, task int, first binary, last binary"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
FREE = -2


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path``: one row per conversation, with :data:`TURN` bytes for each of its turns.

    Any run of turns is a substring of the path. Turns are in order of ``turn``,
    null first; turns with the same number are in order of role, the first 32
    characters of their text, and a digest. A null role or text is an empty one.
    Repeated rows are turns of their own. Rows without a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0")
    turn = F.unhex(F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), words))
    order = F.struct(F.col("turn").isNotNull(), F.col("turn"), role, F.left(text, F.lit(TIE)), turn.alias("bytes"))
    joined = F.array_join(F.transform(F.array_sort("turns"), lambda t: F.hex(t["bytes"])), "")
    return (
        conversations.filter(F.col("conv_id").isNotNull()).select("conv_id", order.alias("t"))
        .groupBy("conv_id").agg(F.collect_list("t").alias("turns")).select("conv_id", F.unhex(joined).alias("path"))
    )


class DoubleArray:
    """A trie over dense turn ids: the child of node ``s`` by turn ``c`` is ``base[s] + c``, and ``check`` gives its parent back."""

    def __init__(self, room: int):
        self.base, self.check = np.zeros(room, np.int64), np.full(room, FREE, np.int64)
        self.check[0] = -1  # the root
        self.low = 1  # no place below is free

    def _room(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE, np.int64))

    def _free(self, start: int, n: int) -> np.ndarray:
        """The next n free places from ``start`` on."""
        width = 2 * n + 16
        while True:
            self._room(start + width)
            found = np.flatnonzero(self.check[start : start + width] == FREE)
            if len(found) >= n:
                return start + found[:n]
            width *= 2

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Adds children; those of one parent stand together, and no parent has any yet."""
        firsts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(firsts, len(parents)))
        for i, n in zip(firsts[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
            children, start, some = np.sort(turns[i : i + n]), self.low, 1
            while True:  # the first place where all children fit
                free = self._free(start, some)
                self._room(int(free[-1] + children[-1] - children[0]) + 1)
                fits = np.flatnonzero((self.check[(free - children[0])[:, None] + children] == FREE).all(1))
                if len(fits):
                    break
                start, some = int(free[-1]) + 1, min(2 * some, 256)
            base = int(free[fits[0]] - children[0])
            self.base[parents[i]], self.check[base + children] = base, parents[i]
        single = firsts[counts == 1]
        if len(single):
            places = self._free(self.low, len(single))
            self.base[parents[single]], self.check[places] = places - turns[single], parents[single]
            self.low = int(places[-1]) + 1

    def child(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return self.base[nodes] + turns


def _turns(path: bytes) -> list[bytes]:
    return [path[i : i + TURN] for i in range(0, len(path), TURN)]


def _keys(path: bytes, depth: int) -> list[bytes]:
    """Names for the nodes on a path from the root down to ``depth``."""
    h = hashlib.blake2b(digest_size=16)
    keys = [h.digest()]
    for turn in _turns(path)[:depth]:
        h.update(turn)
        keys.append(h.copy().digest())
    return keys


def _batch(rows: dict[str, object]) -> pa.RecordBatch:
    """A batch of :data:`NODE`; columns that ``rows`` doesn't name are null."""
    size = max(len(v) for v in rows.values())
    kinds = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    fields = [f.split() for f in NODE.split(", ")]
    return pa.record_batch([pa.array(rows.get(name, [None] * size), kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def seam(before: bytes, after: bytes) -> pa.RecordBatch:
    """What to add to the nodes that two neighbouring shards share, given the last path of one and the first of the next.

    Both counted these nodes as children and paid for their words; and the first took its
    last node for one without children if the next path goes on from it.
    """
    a, b = _turns(before), _turns(after)
    shared = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    words = [0, *(int.from_bytes(t[16:], "big") for t in a[:shared])]
    return _batch({
        "part": ["shared"] * (shared + 1), "key": _keys(before, shared), "depth": range(shared + 1), "n_convs": [0] * (shared + 1),
        "n_children": [-1] * shared + [0], "n_leaves": [-1 if shared == len(a) else 0] * (shared + 1),
        "saved_tokens": np.cumsum(words[::-1])[::-1],
    })


def shard_nodes(paths: list[bytes], times: list[int], convs: list[int], ends: list[str]) -> Iterator[pa.RecordBatch]:
    """The nodes of some sorted, distinct paths; those on the first and last path are marked as shared.

    ``times`` counts each path's conversations, ``convs`` names the smallest, ``ends`` is the digest of all.
    """
    lengths = np.array([len(p) // TURN for p in paths])
    starts, times, convs = np.cumsum(lengths) - lengths, np.array(times), np.array(convs)
    known: dict[bytes, int] = {}
    turns = np.array([known.setdefault(t, len(known)) for p in paths for t in _turns(p)], np.int64)
    words = np.array([int.from_bytes(t[16:], "big") for t in known], np.int64)

    deepest = int(lengths.max())
    trie = DoubleArray(len(turns) + len(known) + 2)
    at, open_ = np.zeros(len(paths), np.int64), np.arange(len(paths))
    for depth in range(deepest):
        open_ = open_[lengths[open_] > depth]
        parents, codes = at[open_], turns[starts[open_] + depth]
        new = np.append(True, (parents[1:] != parents[:-1]) | (codes[1:] != codes[:-1]))
        trie.add(parents[new], codes[new])
        at[open_] = trie.child(parents, codes)

    room = len(trie.check)
    n, own, first = np.zeros(room, np.int64), np.zeros(room, np.int64), np.full(room, np.iinfo(np.int64).max)
    depths, levels = np.zeros(room, np.int64), []
    at, open_ = np.zeros(len(paths), np.int64), np.arange(len(paths))
    for depth in range(deepest + 1):
        if depth:
            open_ = open_[lengths[open_] >= depth]
            codes = turns[starts[open_] + depth - 1]
            at[open_] = trie.child(at[open_], codes)
            own[at[open_]] = words[codes]
        nodes = at[open_]
        np.add.at(n, nodes, times[open_])
        np.minimum.at(first, nodes, convs[open_])
        levels.append(nodes[np.append(True, nodes[1:] != nodes[:-1])])
        depths[levels[-1]] = depth
    ended = np.full(room, None, object)
    ended[at] = ends
    children, leaves, saved = np.zeros(room, np.int64), np.zeros(room, np.int64), (n - 1) * own
    for nodes in levels[:0:-1]:
        leaves[nodes] += children[nodes] == 0
        above = trie.check[nodes]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[nodes])
        np.add.at(saved, above, saved[nodes])
    leaves[0] += children[0] == 0

    keys = np.full(room, None, object)
    for i in (0, len(paths) - 1):
        node = int(at[i])
        for key in reversed(_keys(paths[i], int(lengths[i]))):
            keys[node], node = key, int(trie.check[node])
    named = np.array([k is not None for k in keys], bool)
    nodes = np.concatenate(levels)
    for part, some in (("shared", nodes[named[nodes]]), ("inner", nodes[~named[nodes]])):
        above = trie.check[some]
        above_key = np.where(above < 0, None, keys[above])
        inner = ~named[above] & (above >= 0)
        yield _batch({
            "part": [part] * len(some), "key": keys[some], "parent_key": above_key, "conv_id": first[some], "depth": depths[some],
            "parent_conv_id": pa.array(first[above], mask=~inner), "n_convs": n[some], "n_children": children[some],
            "n_leaves": leaves[some], "saved_tokens": saved[some], "ends_sha256": ended[some],
        })


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, str]]:
    """Each path with its number of conversations, the smallest and the digest of all; a path's rows follow each other."""
    path = None
    for b in batches:
        for p, ids, n, conv in zip(*(b[c].to_pylist() for c in ("path", "ids", "n", "conv_id")), strict=True):
            if p != path:
                if path is not None:
                    yield path, total, least, digest.hexdigest()
                path, total, least, digest = p, 0, conv, hashlib.sha256()
            digest.update((("," if total else "") + ids).encode())
            total, least = total + n, min(least, conv)
    if path is not None:
        yield path, total, least, digest.hexdigest()


def _task_nodes(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    shard, size, first, last = [], 0, None, None
    for row in _distinct(batches):
        if size > shard_turns:
            yield from shard_nodes(*map(list, zip(*shard, strict=True)))
            yield seam(last, row[0])
            shard, size = [], 0
        shard.append(row)
        size += len(row[0]) // TURN + 1
        first, last = row[0] if first is None else first, row[0]
    if shard:
        yield from shard_nodes(*map(list, zip(*shard, strict=True)))
        yield _batch({"part": ["edge"], "task": [TaskContext.get().partitionId()], "first": [first], "last": [last]})


def _task_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for last, first in zip(b["last"].to_pylist(), b["first"].to_pylist(), strict=True):
            yield seam(last, first)


def prefix_nodes(paths: DataFrame, shard_turns: int = 200_000) -> DataFrame:
    """Every node of the prefix tree of ``conv_id, path`` (see :func:`turn_paths`).

    A node is a distinct sequence of first turns; the root has none. Columns:
    ``conv_id`` (the smallest of its conversations), ``depth``, ``parent_conv_id`` (root:
    null), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, which includes the node), ``saved_tokens`` (over its subtree, the words of each node's
    last turn times all its conversations but one) and ``ends_sha256`` (digest of the ids,
    ascending and joined by commas, of the conversations that end here).

    Conversations without turns end at the root. A table without conversations has no nodes.
    A task holds one shard at a time, which is closed once it has more than
    ``shard_turns`` turns, so it needs memory for these and one conversation's path.
    """
    spark, folder = paths.sparkSession, work_dir(paths.sparkSession, "turn_tries")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    grouped = (  # equal conversations are joined some hundred at a time, so that a very common one is no large group
        paths.select("conv_id", "path").groupBy("path", F.shiftright("conv_id", 8).alias("some"))
        .agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    )
    ranged = grouped.repartitionByRange("path").sortWithinPartitions("path", "some")
    ranged.mapInArrow(lambda batches: _task_nodes(batches, shard_turns), NODE).write.partitionBy("part").parquet(folder)
    found = spark.read.schema(NODE).parquet(folder)

    edges = found.filter("part = 'edge'")
    tasks = sorted(r.task for r in edges.select("task").collect())  # a number per task, whatever the data
    neighbours = spark.createDataFrame(list(pairwise(tasks)), "task int, next int")
    pairs = edges.select("task", "last").join(neighbours, "task").join(edges.select(F.col("task").alias("next"), "first"), "next")
    seams = pairs.select("last", "first").mapInArrow(_task_seams, NODE)

    shared = (
        found.filter("part = 'shared'").unionByName(seams).groupBy("key", "depth")
        .agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS], F.max("ends_sha256").alias("ends_sha256"))
    )
    inner, columns = found.filter("part = 'inner'"), ["conv_id", "depth", *SUMS, "ends_sha256"]
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.filter("parent_key is not null").select("parent_key", *columns).unionByName(shared.select("parent_key", *columns))
    nodes = inner.filter("parent_key is null").select("parent_conv_id", *columns).unionByName(below.join(parents, "parent_key", "left").drop("parent_key"))
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return nodes.select("conv_id", "depth", "parent_conv_id", *SUMS, ends)


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The nodes (see :func:`prefix_nodes`) of ``conv_id, turn, role, text``, one row per turn."""
    return prefix_nodes(turn_paths(conversations))
