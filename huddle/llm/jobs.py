"""Jobs over a data folder: each reads its tables, applies one operator and returns a row for every document or page.

Every job takes ``(spark, root)``; ``root`` holds ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import byte_pairs, fingerprints, language, licences, masked_lm, mixing, near_duplicates, page_text, pieces, quality, toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(_table(spark, root, "documents"))


def pseudo_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score by a masked model trained on all of them."""
    docs = _table(spark, root, "documents")
    return masked_lm.score_documents(docs, masked_lm.train_model(docs))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprints.fingerprint_edits(_table(spark, root, "documents"))


def piece_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model file; by default that in the folder which TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, covered_bytes`` of every document.

    Ids include begin and end; covered_bytes is how many bytes of the text the
    pieces' spans cover. Other columns are ignored, a null text is an empty one.
    """

    def digest(encoder: pieces.PieceEncoder, text: str | None) -> tuple:
        ids, starts, ends = encoder.encode(text)
        ids = encoder.with_ends(ids)
        decoded = encoder.decode(ids).encode("utf-8", "surrogatepass")
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest(), int(np.sum(ends - starts))

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    return docs.select("doc_id", pieces.piece_column(model, digest, kind)(F.col("text")).alias("d")).select("doc_id", "d.*")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as digests."""
    return piece_digests(_table(spark, root, "documents"), piece_model())


def byte_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the one for many languages in the folder which TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def byte_pair_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, by byte-level BPE.

    Other columns are ignored, a null text is an empty one.
    """

    def digest(encoder: byte_pairs.ByteEncoder, ids: np.ndarray) -> tuple:
        return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    column = byte_pairs.byte_pair_column(ranks, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", column(F.col("text")).alias("d")).select("doc_id", "d.*")


def byte_pair_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as digests."""
    return byte_pair_digests(_table(spark, root, "documents"), byte_ranks())


def quality_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    return quality.apply_quality_rules(_table(spark, root, "documents"), _table(spark, root, "labels"))


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language."""
    docs = _table(spark, root, "documents")
    return language.identify_languages(docs, language.fit_languages(docs))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_duplicates.duplicate_classes(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return page_text.extract_pages(_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, source, copy, position``: every use of a document in a mix of sources by temperature."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs.select("doc_id", "source"), mixing.plan_mix(docs))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score."""
    docs = _table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, root, "labels")))
