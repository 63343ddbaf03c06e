"""From raw documents to token ids: filter, remove copies, mix sources, encode.

Each stage reads the documents that the stage before it has written, and all
but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.llm import exact_copies, near_copies, piece_bpe, quality_rules, source_mix
from tidyspark.llm.jobs import piece_model
from tidyspark.llm.stored import documents, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that agrees but for white space."""
    return exact_copies.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the text they decode to."""
    return piece_bpe.encode_documents(docs, piece_model())


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each to what the one before it wrote."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
