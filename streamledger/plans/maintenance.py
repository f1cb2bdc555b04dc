"""Table maintenance: compact state tables, clean legacy dead letters, publish state back to topics.

Rewrites never touch the input folder: the new table is written under
``output_dir`` (by default a fresh folder under the shared checkpoint folder) and
read back from there, so it can replace the old table once written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.functions.event_time import instant
from streamledger.functions.json_text import encode_record
from streamledger.operators.batching import ordered_index
from streamledger.operators.decode import decode_fields, failed, valid
from streamledger.operators.tables import compact_state, dead_letter_dedup as dedup_rows
from streamledger.plans.apply import now_utc
from streamledger.session import run_dir, shared_dir, use_utc
from streamledger.sources.records import RECORD_SCHEMA
from streamledger.sources.tables import read_table
from streamledger.spec import LOGIN, LOGOUT


def _rewrite(spark: SparkSession, rows: DataFrame, output_dir: str | None, job: str, table: str) -> DataFrame:
    root = output_dir or run_dir(spark, job)
    path = f"{root}/{table}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def login_state_compact(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The login table with one row per exact session id; running it twice changes nothing."""
    use_utc(spark)
    rows = compact_state(read_table(spark, tables_dir, "login_sessions"), "login_id")
    return _rewrite(spark, rows, output_dir, "login_state_compact", "login_sessions")


def logout_state_compact(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The logout table with one row per exact session id; running it twice changes nothing."""
    use_utc(spark)
    rows = compact_state(read_table(spark, tables_dir, "logout_sessions"), "logout_id")
    return _rewrite(spark, rows, output_dir, "logout_state_compact", "logout_sessions")


def dead_letter_dedup(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rewrite the legacy dead letters without replayed repeats; report each kept row and its copies."""
    use_utc(spark)
    root = output_dir or run_dir(spark, "dead_letter_dedup")
    report = dedup_rows(read_table(spark, tables_dir, "dead_letters"))
    written = _rewrite(spark, report, root, "dead_letter_dedup", "dead_letters_report")
    table = written.select(
        "error_id", "topic", "partition", "offset", "message", F.unhex("message_hash").alias("message_hash"), "error"
    )
    table.write.mode("overwrite").parquet(f"{root}/dead_letters")
    return written


def topic_publish(spark: SparkSession, tables_dir: str, partitions: int = 8, published_at: _dt.datetime | None = None,
                  output_dir: str | None = None) -> DataFrame:
    """Publish every stored login and logout row to its topic as a keyless compact JSON record.

    The records are written with the record layout (``key, value, topic, partition,
    offset, timestamp, timestampType``) so the record readers consume them; the
    partition is a hash of the row id, and offsets run from 0 within each partition.
    """
    use_utc(spark)
    at = published_at or now_utc()
    login = read_table(spark, tables_dir, "login_sessions").select(
        F.lit(LOGIN.topic).alias("topic"), F.col("login_id").alias("row_id"), encode_record(LOGIN).alias("value")
    )
    logout = read_table(spark, tables_dir, "logout_sessions").select(
        F.lit(LOGOUT.topic).alias("topic"), F.col("logout_id").alias("row_id"), encode_record(LOGOUT).alias("value")
    )
    rows = login.unionByName(logout).withColumn("partition", F.pmod(F.xxhash64("row_id"), F.lit(partitions)).cast("int"))
    shared_dir(spark)
    numbered = ordered_index(rows, ["topic", "partition"], ["row_id"], "offset")
    records = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic", "partition", "offset",
        instant(at).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    root = output_dir or run_dir(spark, "topic_publish")
    path = f"{root}/records"
    records.select(*[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA.fields]).write.mode("overwrite").parquet(path)
    published = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return published.select("topic", F.col("offset").alias("_offset"), "partition", "key",
                            F.col("value").cast("string").alias("value")).join(
        numbered.select("topic", "partition", F.col("offset").alias("_offset"), "row_id"),
        ["topic", "partition", "_offset"],
    ).select("topic", "row_id", "key", "value")


def kafka_publish(rows: DataFrame, bootstrap_servers: str) -> None:
    """Write ``topic, value`` rows to a broker as keyless records (needs Spark's Kafka connector)."""
    rows.select("topic", F.col("value").cast("string").alias("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()


def state_from_ledger(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """New login and logout tables from the raw-message ledger alone, for when both are lost and the topics have expired.

    A session's first values come from its first ledger row in storage order: insert date,
    position, payload hash. Row ids are new and unique. Ledger rows that no longer decode
    go to an ``undecodable`` table of their own.
    """
    use_utc(spark)
    root = output_dir or run_dir(spark, "state_from_ledger")
    ledger = read_table(spark, tables_dir, "message_ledger").select(
        F.col("message").cast("binary").alias("value"), "topic", "partition", "offset", "insert_date"
    )
    decoded = decode_fields(ledger, keep=["insert_date"])
    columns = ["topic", "partition", "offset", "message", "message_hash", "insert_date", "error"]
    failed(decoded).select(*columns).write.mode("overwrite").parquet(f"{root}/undecodable")
    stored = F.struct("insert_date", "partition", "offset", "message_hash")
    # The least of these has the greatest time and, of equals, the first ledger row.
    latest = F.struct((-F.unix_micros(F.col("time").cast("timestamp"))).alias("back"), stored.alias("row"))
    sessions = valid(decoded).groupBy("topic", "session_id").agg(
        F.min_by("email", stored).alias("email"), F.max("time").alias("time"), F.min("insert_date").alias("insert_date"),
        F.min_by("time", stored).alias("first_time"), F.min(latest)["row"]["insert_date"].alias("reached"),
    )
    advanced = (F.col("topic") == LOGOUT.topic) & (F.col("time") > F.col("first_time"))
    rows = sessions.select(
        "topic", (F.monotonically_increasing_id() + 1).alias("row_id"), "email", "time", "session_id", "insert_date",
        F.when(advanced, F.col("reached")).alias("update_date"),
    )
    # One folder per topic: the new login table and the new logout table.
    rows.write.mode("overwrite").partitionBy("topic").parquet(f"{root}/sessions")
    return spark.read.schema(rows.schema).parquet(f"{root}/sessions").select(*rows.columns)
