"""The corpus jobs over a folder of tables, each from ``(spark, tables_dir)`` to its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamledger.llm import (
    alignment,
    decontamination,
    fingerprints,
    language_model,
    licenses,
    mixing,
    phrases,
    sentences,
    shards,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from streamledger.llm.tokenizer_files import tokenizer_path
from streamledger.session import run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names or words."""
    return licenses.license_scan(table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and offending offsets of every document."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, counted through a cache in a folder of this run."""
    cache = run_dir(spark, "token-counts")
    return token_counts.token_limits(table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), cache)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shards.assign_shards(table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as packed token ids, and what the files then hold for each."""
    folder = f"{run_dir(spark, 'token-files')}/ids"
    return token_files.token_file_report(table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), folder)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it."""
    return fingerprints.edit_report(table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_group_report(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaked_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document."""
    return language_model.language_scores(table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of their decoded text."""
    return sentences.piece_digests(table(spark, tables_dir, "documents"), tokenizer_path(PIECE_TOKENIZER))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return phrases.strongest_phrases(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources at their target weights takes from every document."""
    return mixing.mix_report(table(spark, tables_dir, "documents"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = table(spark, tables_dir, "documents")
    return alignment.alignment_report(docs, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
