"""Stored tables of the ingestion service, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamledger.sources.records import table_path

OFFSET_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("commit_time", T.TimestampType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("message_hash", T.BinaryType()),
        T.StructField("insert_date", T.TimestampNTZType()),
    ]
)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("error_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("message_hash", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

LOGIN_SCHEMA = T.StructType(
    [
        T.StructField("login_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("insert_date", T.TimestampNTZType()),
        T.StructField("update_date", T.TimestampNTZType()),
    ]
)

LOGOUT_SCHEMA = T.StructType(
    [
        T.StructField("logout_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("insert_date", T.TimestampNTZType()),
        T.StructField("update_date", T.TimestampNTZType()),
    ]
)

CONSUMER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_time", T.TimestampNTZType()),
        T.StructField("host", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("first_offset", T.LongType()),
    ]
)

#: What one flush took from a source partition, and how long the whole flush ran.
FLUSHES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("received", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("ms", T.LongType()),
    ]
)

SCHEMAS = {
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "message_ledger": LEDGER_SCHEMA,
    "dead_letters": DEAD_LETTER_SCHEMA,
    "login_sessions": LOGIN_SCHEMA,
    "logout_sessions": LOGOUT_SCHEMA,
    "consumer_log": CONSUMER_LOG_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of a folder of tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
