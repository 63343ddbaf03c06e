"""The corpus jobs as functions of (spark, data_dir), over the whole table of documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidyspark.llm import (
    alignment, exact_copies, language, near_copies, packing, piece_bpe, quality_rules, repeated_passages, secrets, sequences, source_mix,
    trusted_model,
)
from tidyspark.llm.stored import documents

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    return tokenizer(PIECE_MODEL)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every text, by known formats and by formats learned from them."""
    return secrets.secret_report(secrets.find_secrets(documents(spark, data_dir)))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text as SentencePiece ids and back, as digests."""
    return piece_bpe.token_digests(piece_bpe.encode_documents(documents(spark, data_dir), piece_model()))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left per document after removing passages of 50 words seen in an earlier document."""
    return repeated_passages.repeat_digests(documents(spark, data_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from the labelled part of the corpus."""
    return language.identify_languages(documents(spark, data_dir))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85% alike."""
    return near_copies.find_near_copies(documents(spark, data_dir), shingle_words=3, similarity=0.85)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return source_mix.mix_sources(source_mix.document_sizes(documents(spark, data_dir)))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every text and the verdict that its rules' votes add up to."""
    return quality_rules.judge_quality(documents(spark, data_dir).select("doc_id", "text"))


def score_against_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every text under a model of the documents labelled as good."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return trusted_model.score_documents(documents(spark, data_dir), good, piece_model())


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that agree but for white space, and the one of each that stays."""
    return exact_copies.find_copies(documents(spark, data_dir))


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids, ready for training."""
    return packing.pack_documents(documents(spark, data_dir), piece_model())


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 4,096 token ids as possible."""
    return sequences.piece_digests(sequences.pack_corpus(documents(spark, data_dir), tokenizer(WORD_TOKENIZER)))


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every text."""
    return alignment.alignment_digests(alignment.align_tokens(documents(spark, data_dir), tokenizer(BYTE_TOKENIZER), piece_model()))
