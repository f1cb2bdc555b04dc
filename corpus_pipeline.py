"""From raw documents to SentencePiece ids: toxic documents, near copies and benchmark leaks go first.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the stage before
it kept. The filters return the columns they were given; the last stage adds the ids and
the text that they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamledger.llm import decontamination, sentences, simhash, toxicity
from streamledger.llm.queries import PIECE_TOKENIZER, table
from streamledger.llm.tokenizer_files import tokenizer_path
from streamledger.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose words the trained field finds clean."""
    return toxicity.without_toxic(docs, table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's ids, closed by the end id, and the text that they decode to."""
    return sentences.encode_pieces(docs, tokenizer_path(PIECE_TOKENIZER)).select("*", "pieces.*").drop("pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages in order, each written as Parquet and read back by the next."""
    docs = table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
