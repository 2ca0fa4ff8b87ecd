"""From raw documents to token ids for language-model training, as a sequence of stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and reread before the next stage. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkreg.llm import decontamination, exact_dedup, pieces, quality, simhash
from linkreg.llm.queries import PIECE_MODEL, tokenizer_path
from linkreg.session import materialize, new_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    return quality.drop_low_quality(docs, quality.train_quality_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document that is left."""
    return pieces.encode_documents(docs, pieces.PieceModel.read(tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{work}/{number}")
    return docs
