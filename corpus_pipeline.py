"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before
it kept. All but the last return the columns of ``documents``; ``root`` is the
folder that also holds ``labels.parquet``. :func:`run` writes every stage's result
as Parquet and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import language, mixing, near_duplicates, pieces, toxicity
from huddle.llm.columns import fresh
from huddle.llm.jobs import piece_model
from huddle.session import work_dir


def _small_batches(spark: SparkSession) -> None:
    """Sends texts to Python 8 MB at a time: an executor holds these batches beside its heap, several at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter (null and empty texts too) and those whose language can't be told."""
    _small_batches(spark)
    return language.keep_identified(docs, language.fit_languages(docs))


def civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops toxic documents. Each row is judged by its own text, so repeated rows share their fate."""
    _small_batches(spark)
    return toxicity.keep_civil(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each class of near duplicates, and one of all null and empty texts."""
    _small_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target weights, in every part of the result.

    Rows are in order of their position in the mix, from one task to the next. A null source is a source of its own.
    """
    copy, position = fresh(docs, "copy"), fresh(docs, "position")
    return mixing.mix_sources(docs, mixing.plan_mix(docs), copy, position).orderBy(position).drop(copy, position)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, n_tokens, ids, exact``: token ids with begin and end, and whether they decode to the very text.

    Null texts are encoded like empty ones.
    """
    _small_batches(spark)

    def encode(encoder: pieces.PieceEncoder, text: str | None) -> tuple:
        ids = encoder.with_ends(encoder.encode(text)[0])
        return len(ids), ids.astype(np.int32), encoder.decode(ids) == (text or "")

    column = pieces.piece_column(piece_model(), encode, "n_tokens long, ids array<int>, exact boolean")
    return docs.select("doc_id", column(F.col("text")).alias("e")).select("doc_id", "e.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("toxicity", civil),
    ("near-duplicate removal", distinct),
    ("source mixing", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
