"""Byte-level BPE against the tiktoken library, and as a round trip. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from huddle.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def encoder():
    return byte_pairs.ByteEncoder(byte_pairs.read_ranks(jobs.byte_ranks()))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_ids_are_those_of_the_library(encoder, library):
    r = random.Random(1)
    texts = ["".join(r.choices("ab z'slve \n\t\r0é中́ 　!<|😀\0", k=r.randint(0, 60))) for _ in range(5000)]
    texts += ["", None, "it's we'll", "<|endoftext|>", " " * 3000, "z" * 5000, "ab" * 4000 + " end"]
    found = encoder.encode(texts)
    assert [ids.tolist() for ids in found] == [library.encode_ordinary(t or "") for t in texts]
    assert [encoder.decode(ids) for ids in found] == [(t or "").encode() for t in texts]


def test_long_texts_and_forgotten_words_change_nothing(encoder, library, monkeypatch):
    text = " ".join(f"word{i % 977}x{i}" for i in range(3000))
    monkeypatch.setattr(byte_pairs, "LONG_TEXT", 100)
    monkeypatch.setattr(byte_pairs, "WORDS_AT_ONCE", 64)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 50)
    assert [ids.tolist() for ids in encoder.encode(["short", text, None])] == [library.encode_ordinary(t) for t in ("short", text, "")]


def test_every_token_has_a_place_of_its_own(encoder):
    assert sorted(encoder.at.tolist()) == list(range(len(encoder.ranks)))
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(byte_pairs.PerfectHash(hashes)(hashes).tolist()) == list(range(5000))


def test_odd_rows(spark, library):
    rows = [(1, None), (2, ""), (3, "same text"), (3, "same text"), (None, "no id"), (4, "long " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("d", "n_tokens", "ids")})
    found = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.byte_pair_digests(docs, jobs.byte_ranks()).collect()}
    assert found == {
        (i, len(ids := library.encode_ordinary(t or "")), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t in rows
    }
    assert jobs.byte_pair_digests(docs.limit(0), jobs.byte_ranks()).collect() == []
    ids = docs.filter("doc_id = 3").select(byte_pairs.byte_pairs(jobs.byte_ranks())).collect()
    assert [r[0] for r in ids] == [library.encode_ordinary("same text")] * 2
