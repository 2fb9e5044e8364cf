"""Every stage of the corpus pipeline, and the whole run. All texts and labels are made up for the tests."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline as P
from huddle.llm.jobs import piece_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STEMS = {"xx": "bado keru limo suta nopi rava", "yy": "fjor grym skav tveb hrost blund"}
ODD = [(900, None, None, None, None), (901, "", "xx", "a", 0), (902, "123 456 !!", "xx", "a", 9), (None, "limo keru bado suta nopi rava limo", "xx", None, 3)]


def text(i, lang):
    r = random.Random(i)
    return " ".join("".join(r.choices(STEMS[lang].split(), k=r.randint(1, 3))) for _ in range(r.randint(30, 60)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(i, lang), lang, "big" if i % 10 else "small", 0) for i in range(400) for lang in [["xx", "yy"][i % 2]]]
    rows = [(i, f"{t} vileword vileword" if i % 8 == 3 else t, *rest) for i, t, *rest in rows]
    rows += [(1000 + i, rows[0][1] + " ", "xx", "big", 0) for i in range(100)] + [rows[1], *ODD]  # copies, a repeated row, odd rows
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 3)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_the_columns_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(P.STAGES)
    assert [name for name, _ in P.STAGES] == ["language identification", "toxicity", "near-duplicate removal", "source mixing", "piece encoding"]
    ids = {}
    for name, stage in P.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        ids[name] = [r.doc_id for r in kept.select("doc_id").collect()]
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert not {900, 901, 902} & set(ids["language identification"]) and len(ids["language identification"]) >= 498
    assert not {i for i in range(400) if i % 8 == 3} & set(ids["toxicity"]) and len(ids["toxicity"]) >= 440
    assert sorted(i for i in ids["near-duplicate removal"] if i is not None and i < 400) == list(range(400))
    assert not {i for i in ids["near-duplicate removal"] if i and i >= 1000} and len({900, 901} & set(ids["near-duplicate removal"])) == 1
    assert stages["source mixing"](spark, docs.limit(0), folder).count() == 0


def test_every_part_of_the_mix_has_the_target_weights(spark, folder):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("ten words are in every text of this made up table").alias("text"), F.lit("xx").alias("lang"),
        F.when(F.col("id") % 5 == 0, "small").otherwise("big").alias("source"), F.lit(0).cast("long").alias("n_chars"),
    )
    mixed = dict(P.STAGES)["source mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns
    small = [r.source == "small" for r in mixed.collect()]
    share = sum(small) / len(small)
    assert share > 0.25  # more than its 0.2 of the documents
    assert all(abs(sum(small[i : i + 500]) / 500 - share) < 0.07 for i in range(0, len(small) - 500, 500))


def test_the_whole_run_gives_exact_ids(spark, folder):
    rows = P.run(spark, folder).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len({r.doc_id for r in rows}) > 300
    assert all(r.ids == library.encode(texts[r.doc_id], add_bos=True, add_eos=True) and r.n_tokens == len(r.ids) for r in rows)
