"""Token counts kept in a table of text digests, so that a text is encoded once."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.llm.tokenizer_files import byte_level, read_model
from streamledger.llm.workers import share

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the library's count for each whole text; a null text counts as empty.

    ``cache_dir`` holds one row per content digest and tokenizer digest, as Parquet that
    any executor can reach. Texts without a row are encoded once each, however many
    copies there are, and their counts are appended before the result is read. A new
    folder is an empty cache. Two runs that append the same text at once leave equal
    rows, of which one is used.
    """
    spark = docs.sparkSession
    content = read_model(tokenizer_path)
    version = hashlib.sha256(content).hexdigest()
    model = share(spark, content)
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.md5(body.cast("binary"))

    @F.arrow_udf("long")
    def counted(column: pa.Array) -> pa.Array:
        table = byte_level(model.value)
        width = np.dtype(table.dtype).itemsize
        return pa.array([len(ids) // width for ids in table.ids(column.to_pylist())], pa.int64())

    def stored() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
        return cache.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    misses = (
        docs.select(digest.alias("content"), body.alias("body"))
        .join(stored().select("content"), "content", "left_anti")
        .dropDuplicates(["content"])
    )
    misses.select("content", F.lit(version).alias("tokenizer"), counted("body").alias("n_tokens")).write.mode(
        "append"
    ).parquet(cache_dir)
    counts = stored().select(F.col("content").alias("_content"), F.col("n_tokens").alias("_n_tokens"))
    rows = docs.drop("n_tokens").withColumn("_digest", digest)
    return rows.join(counts, F.col("_digest") == F.col("_content")).withColumnRenamed(
        "_n_tokens", "n_tokens"
    ).drop("_digest", "_content")


def token_limits(docs: DataFrame, tokenizer_path: str, cache_dir: str, limit: int = 512) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than ``limit``."""
    sized = docs.select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return count_tokens(sized, tokenizer_path, cache_dir).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
