"""The operators with production parameters, applied to the tables of a folder.

Each function takes ``(spark, tables_dir)`` and reads ``documents``, ``embeddings``, ``pages`` or ``benchmark`` there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreg.llm import (
    byte_pairs,
    decontamination,
    exact_dedup,
    importance,
    language,
    main_text,
    pieces,
    quality,
    simhash,
    token_files,
    whitening,
)
from linkreg.session import new_work_dir

PIECE_MODEL, BYTE_TOKENIZER, BYTE_RANKS = "piece_bpe_32k.model", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that learned from weak labels of the same documents."""
    docs = _table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.train_quality_model(docs))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with profiles of three quarters of them; ``held_out`` marks the rest."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.train_language_profiles(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = language.identify_languages(docs, profiles)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and check that decoding restores it."""
    model = pieces.PieceModel.read(tokenizer_path(PIECE_MODEL))
    return pieces.encode_documents(_table(spark, tables_dir, "documents"), model)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its copies stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and return what the files hold for each."""
    folder = new_work_dir(spark, "token-files")
    manifest = token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), folder)
    return token_files.document_checksums(token_files.read_token_files(manifest))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's projections on the first eight principal components, scaled to unit variance."""
    return whitening.whiten_embeddings(_table(spark, tables_dir, "embeddings"), components=8)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, with better chances for those that resemble the benchmark texts."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return importance.resample_documents(docs, target, percent=10, least_words=20, buckets=10_000)


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids and return digests of both."""
    vocabulary = byte_pairs.BytePairs.read(tokenizer_path(BYTE_RANKS))
    encoded = byte_pairs.encode_texts(_table(spark, tables_dir, "documents"), vocabulary)
    return byte_pairs.encoding_digests(byte_pairs.decode_ids(encoded, vocabulary))
