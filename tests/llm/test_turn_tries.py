"""The prefix tree of conversations against a plain version that keeps every opening. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.llm.turn_tries import TURN, DoubleArray, conversation_tree, prefix_nodes, turn_paths

SCHEMA = "conv_id long, turn long, role string, text string"
ORDER = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(some)) for c, some in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            children[turns[:d]].update([turns[: d + 1]] if d < len(turns) else [])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, some in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(some) - 1) * words
    return sorted((
        (min(some), len(node), min(members[node[:-1]]) if node else None, len(some), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(some) if convs[c] == node).encode()).hexdigest())
        for node, some in members.items()
    ), key=str)


def found(df):
    return sorted((tuple(r[c] for c in ORDER) for r in df.collect()), key=str)


@pytest.mark.parametrize(("shard_turns", "partitions"), [(200_000, 1), (0, 7), (9, 3)])
def test_equals_the_plain_tree_however_it_is_cut(spark, shard_turns, partitions):
    r = random.Random(shard_turns)
    rows = []
    for conv in range(-40, 300):
        n = 0 if conv % 7 == 0 else r.choice([1, 2, 3, 5, 40])
        same = [("user", "a common opening"), ("assistant", "yes ")] * 2  # a third of all begin alike, many are copies
        turns = (same if conv % 3 else [])[: max(1, n)] + [(r.choice(["user", "assistant"]), r.choice(["yes", "no no", "", "a b c"])) for _ in range(n)]
        rows += [(conv, i, *t) for i, t in enumerate(turns)]
    default = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        assert found(prefix_nodes(turn_paths(spark.createDataFrame(rows, SCHEMA)), shard_turns)) == plain(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "null first"), (1, 0, None, None), (1, 0, None, None), (2, 5, "", ""), (2, 5, "b", "x"), (2, 5, "b", "w w"), (None, 0, "user", "nobody's"),
        (3, 0, "user", "word " * 100_000), (4, 0, "user", "word " * 100_000), (5, 0, "us", "er:x"), (6, 0, "user", ":x"), *[(7, i, "user", "on and on") for i in range(1500)],
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("path", "key", "part", "t", "turns", "depth", "ids")})
    assert found(conversation_tree(df)) == plain(rows)
    assert conversation_tree(df.limit(0)).collect() == []


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(4, bytearray()), (2, bytearray()), (3, bytearray(TURN))], "conv_id long, path binary")
    root, only = sorted(found(prefix_nodes(paths)), key=lambda r: r[1])
    assert root == (2, 0, None, 3, 1, 1, 0, hashlib.sha256(b"2,4").hexdigest()) and only[:5] == (3, 1, 2, 1, 0)
    assert found(prefix_nodes(paths.filter("conv_id <> 3"))) == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]


def test_double_array_leads_down_and_back_up():
    trie, r = DoubleArray(4), random.Random(3)
    edges, level = {}, [0]
    for _ in range(6):
        parents = [p for p in level for _ in range(r.choice([0, 1, 1, 9]))] or [level[0]]
        turns = [t for p in dict.fromkeys(parents) for t in r.sample(range(500), parents.count(p))]
        trie.add(np.array(parents), np.array(turns))
        level = trie.child(np.array(parents), np.array(turns)).tolist()
        edges |= dict(zip(level, parents, strict=True))
    assert all(trie.check[child] == parent for child, parent in edges.items()) and len(edges) == np.sum(trie.check >= 0)
