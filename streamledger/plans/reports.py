"""Read-only reports over a folder of tables.

Each function takes a session and the folder holding the tables (``topic_records``,
``offset_commits``, ``message_ledger``, ``dead_letters``, ``login_sessions``,
``logout_sessions``, ``consumer_log``) and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators import consumer_log as logs
from streamledger.operators import positions as pos
from streamledger.operators import records as rec
from streamledger.operators import sessions as ses
from streamledger.operators import tables as tab
from streamledger.operators.decode import (
    constraint_view,
    decode,
    decode_fields,
    dead_letter_rows,
    event_time_view,
    failed,
    spec_rows,
    valid,
)
from streamledger.operators.batching import batch_metrics as metrics
from streamledger.operators.batching import size_batches
from streamledger.operators.timed_batches import timed_batches
from streamledger.session import shared_dir, use_utc
from streamledger.sources.records import RECORDS_TABLE, read_records, table_path
from streamledger.sources.tables import read_table
from streamledger.spec import LOGIN, LOGOUT, SESSION_SPECS


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_records(spark, table_path(tables_dir, RECORDS_TABLE))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode(records(spark, tables_dir))


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid(decoded(spark, tables_dir)).select(
        "topic", "partition", "offset", "message", "message_hash", "session_id", "email", "time"
    )


def _valid_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decode_fields(records(spark, tables_dir))
    return valid(d).select("topic", "partition", "offset", "timestamp", "message_hash", "session_id", "email", "time")


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery decoded: position, payload, hex SHA-1, error code, session id, email, time."""
    return decoded(spark, tables_dir).select(
        "topic", "partition", "offset", "message", "message_hash", "error", "session_id", "email", "time"
    )


def decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed delivery as a dead-letter row with its reason code, repeats kept."""
    return dead_letter_rows(decoded(spark, tables_dir))


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records checked against the stored tables' limits."""
    return constraint_view(records(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time text of each JSON-object record and the UTC instant it names."""
    return event_time_view(records(spark, tables_dir)).select(
        "topic", "partition", "offset", "time_text", "event_time"
    )


def round_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records' event time and the stored time rounded to 1/300 s."""
    return rec.rounded_times(records(spark, tables_dir))


def payload_sha1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-1 fingerprint of every delivery's exact payload bytes."""
    return rec.payload_fingerprints(records(spark, tables_dir))


def split_valid_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and failed deliveries and distinct positions per topic."""
    return rec.split_counts(decoded(spark, tables_dir))


def login_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid logins flattened to position, email, stored time and session id."""
    return spec_rows(decoded(spark, tables_dir), LOGIN).select("partition", "offset", "email", "time", "session_id")


def logout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid logouts flattened to position, stored time and session id."""
    return spec_rows(decoded(spark, tables_dir), LOGOUT).select("partition", "offset", "time", "session_id")


def route_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per exact topic name and the sink each is routed to."""
    return rec.route(records(spark, tables_dir))


def decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts per topic and reason code with distinct positions and share."""
    return rec.error_summary(decoded(spark, tables_dir))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical compact JSON of every valid record and its hash."""
    return rec.canonical_json(records(spark, tables_dir))


def time_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time text layouts by topic, zone style and fraction digits."""
    return rec.time_format_profile(event_time_view(records(spark, tables_dir)))


def future_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose event time lies ahead of broker arrival."""
    return rec.future_event_times(records(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Valid records later than a threshold, per topic and arrival day."""
    return rec.late_arrivals(records(spark, tables_dir), threshold_seconds)


def error_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly failure rate per topic by arrival time."""
    return rec.error_rate_hourly(decoded_with_time(spark, tables_dir))


def decoded_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decode_fields(records(spark, tables_dir))
    return d.select("topic", "partition", "offset", "timestamp", "message", "message_hash", "error", "session_id")


def event_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per topic."""
    return rec.event_lag_percentiles(records(spark, tables_dir))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, failures, sessions, share and bytes per source partition."""
    return rec.partition_skew(decoded(spark, tables_dir))


def approx_distinct_sessions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per topic and arrival hour."""
    return ses.approx_sessions_hourly(_valid_with_arrival(spark, tables_dir))


def heavy_hitter_sessions(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sessions holding at least one percent of their topic's valid records."""
    return ses.heavy_hitters(valid_records(spark, tables_dir), min_share)


def session_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions that logged in, out, or both."""
    return ses.activity_daily(valid_records(spark, tables_dir))


def email_domain_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and distinct emails per email domain."""
    return ses.email_domains(spec_rows(decoded(spark, tables_dir), LOGIN))


def email_variants_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with more than one login email, and the one the first-record rule keeps."""
    rows = _valid_with_arrival(spark, tables_dir).where(F.col("topic") == LOGIN.topic)
    return ses.email_variants(rows)


def top_sessions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The sessions with most valid records per topic."""
    return ses.top_sessions(valid_records(spark, tables_dir), k)


def batch_reduce_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole record set as one batch reduced to one row per topic and session."""
    return ses.reduce_batch(_valid_with_arrival(spark, tables_dir))


def session_state_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Session state from the records that had arrived by ``as_of``."""
    return ses.state_as_of(_valid_with_arrival(spark, tables_dir), as_of)


def redelivered_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions delivered more than once."""
    return pos.redelivered(records(spark, tables_dir))


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads written at more than one position of a topic."""
    return pos.producer_retries(records(spark, tables_dir))


def reused_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions carrying two or more different payloads."""
    return pos.reused(records(spark, tables_dir))


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of every group on every partition."""
    return pos.committed_positions(read_table(spark, tables_dir, "offset_commits"))


def commit_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that move a group's position backwards."""
    return pos.commit_resets(read_table(spark, tables_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of the ingestion group per partition."""
    return pos.consumer_lag(records(spark, tables_dir), read_table(spark, tables_dir, "offset_commits"))


def resume_from_offsets(spark: SparkSession, tables_dir: str, group: str = pos.INGEST_GROUP) -> DataFrame:
    """Records at or after the group's committed position of their partition."""
    rows = pos.records_from(records(spark, tables_dir), read_table(spark, tables_dir, "offset_commits"), group)
    return rows.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("message"))


def progress_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume positions rebuilt from the ledger and dead letters."""
    return pos.progress_from_tables(
        read_table(spark, tables_dir, "message_ledger"), read_table(spark, tables_dir, "dead_letters")
    )


def logged_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest flushed offset per partition from the consumer log, against the committed position."""
    return logs.logged_progress(
        read_table(spark, tables_dir, "consumer_log"), read_table(spark, tables_dir, "offset_commits")
    )


def flush_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate flush duration percentiles per host and handler."""
    return logs.flush_latency(read_table(spark, tables_dir, "consumer_log"))


def flush_throughput_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flushed per minute per host and handler."""
    return logs.flush_throughput(read_table(spark, tables_dir, "consumer_log"))


def flush_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flush triggers and failures per host."""
    return logs.flush_outcomes(read_table(spark, tables_dir, "consumer_log"))


def logged_failures_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions logged as undecodable but never stored as dead letters."""
    return logs.failures_missing(
        read_table(spark, tables_dir, "consumer_log"), read_table(spark, tables_dir, "dead_letters")
    )


def session_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session keys a case- and trailing-blank-insensitive store would merge."""
    return tab.key_collisions(
        read_table(spark, tables_dir, "login_sessions"), read_table(spark, tables_dir, "logout_sessions")
    )


def state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed of a backfill: inserted and advanced sessions."""
    return tab.state_changes(
        valid_records(spark, tables_dir),
        read_table(spark, tables_dir, "login_sessions"),
        read_table(spark, tables_dir, "logout_sessions"),
    )


def state_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions missing from or behind in the stored tables."""
    return tab.reconcile(
        valid_records(spark, tables_dir),
        read_table(spark, tables_dir, "offset_commits"),
        read_table(spark, tables_dir, "login_sessions"),
        read_table(spark, tables_dir, "logout_sessions"),
    )


def ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed valid records that never reached the message ledger."""
    return tab.ledger_gaps(
        valid_records(spark, tables_dir),
        read_table(spark, tables_dir, "offset_commits"),
        read_table(spark, tables_dir, "message_ledger"),
    )


def dead_letter_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy dead letters with a stable reason code and a hash check."""
    use_utc(spark)
    return tab.dead_letter_recode(read_table(spark, tables_dir, "dead_letters"))


def failure_samples(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 17) -> DataFrame:
    """Up to ``k`` randomly chosen distinct failures per topic and reason code."""
    return rec.failure_samples(failed(decoded(spark, tables_dir)), k, seed)


def batch_by_size(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Flush batches of ``size`` records per topic in arrival order, failures included."""
    shared_dir(spark)
    return size_batches(decoded_with_time(spark, tables_dir), size)


def batch_by_time(spark: SparkSession, tables_dir: str, size: int = 100, delay_seconds: float = 15) -> DataFrame:
    """Flush batches per topic that close when full, or a delay after their first record arrived."""
    shared_dir(spark)
    return timed_batches(records(spark, tables_dir), size, delay_seconds)


def batch_metrics(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Per flush batch: rows received, valid and failed, sessions touched, offsets reached."""
    shared_dir(spark)
    return metrics(decoded_with_time(spark, tables_dir), size)


def schema_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic name: the spec its payloads decode with (null for unknown topics) and its fields."""
    specs = spark.createDataFrame(
        [(s.topic, s.table, [f"{f.name}:{f.kind}" for f in s.fields]) for s in SESSION_SPECS],
        "topic string, spec string, fields array<string>",
    )
    counts = records(spark, tables_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("deliveries"))
    return counts.join(specs, "topic", "left").select("topic", "spec", "fields", "deliveries")


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery as an envelope: position, payload, fingerprint, typed item (null on failure), error."""
    d = decoded(spark, tables_dir)
    item = F.when(
        F.col("error").isNull(),
        F.struct(F.col("email").alias("Email"), F.col("time").alias("Time"), F.col("session_id").alias("SessionId")),
    )
    return d.select("topic", "partition", "offset", "message", item.alias("item"), "error", "message_hash")


def ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records projected to the ledger's columns, repeats kept."""
    d = valid(decoded(spark, tables_dir))
    return d.select("topic", "partition", "offset", "message", "message_hash")


def dead_letter_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a batch over all records offers the dead-letter table: one per failed position and payload."""
    rows = dead_letter_rows(decoded(spark, tables_dir))
    return rows.dropDuplicates(["topic", "partition", "offset", "message_hash"])


def offset_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: deliveries, failures, largest offset seen and the next offset to read."""
    d = decoded(spark, tables_dir)
    return d.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") + 1).alias("next_offset"),
    )


def arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and session: the arrival (partition, offset, time) of the record that decides first values."""
    rows = _valid_with_arrival(spark, tables_dir)
    first = F.min(F.struct("partition", "offset", "timestamp")).alias("_first")
    return rows.groupBy("topic", "session_id").agg(first, F.count(F.lit(1)).alias("records")).select(
        "topic", "session_id",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.timestamp").alias("first_timestamp"),
        "records",
    )
