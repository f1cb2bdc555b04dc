"""Source positions: redeliveries, producer retries, reused positions, commits, lag and resume points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamledger.functions.hashing import payload_text, sha1_hex

INGEST_GROUP = "session-ingest"
PARTITION_KEY = ["topic", "partition"]
#: Most source partitions whose positions are broadcast; more are joined by shuffle.
BROADCAST_PARTITIONS = 100_000


def small_side(rows: DataFrame, most: int = BROADCAST_PARTITIONS) -> DataFrame:
    """``rows`` ready to broadcast if there are at most ``most`` of them, else as they are."""
    first = rows.limit(most + 1).collect()
    return rows if len(first) > most else F.broadcast(rows.sparkSession.createDataFrame(first, rows.schema))


def redelivered(records: DataFrame) -> DataFrame:
    """Positions delivered more than once: deliveries, distinct payloads (null is one), first and last arrival."""
    payload_id = F.coalesce(sha1_hex(F.col("value")), F.lit("null"))
    return (
        records.groupBy("topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(payload_id).alias("payloads"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("deliveries") > 1)
    )


def producer_retries(records: DataFrame) -> DataFrame:
    """Payloads (byte for byte) written at two or more positions of a topic."""
    positions = (
        records.where(F.col("value").isNotNull())
        .select("topic", F.sha1(F.col("value")).alias("message_hash"), "partition", "offset")
        .distinct()
    )
    return (
        positions.groupBy("topic", "message_hash")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_distinct("partition").alias("partitions"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("positions") >= 2)
        .select("topic", "message_hash", "positions", "partitions", "first_offset", "last_offset")
    )


def reused(records: DataFrame) -> DataFrame:
    """Positions carrying two or more distinct payload hashes, and the hash that arrived last."""
    rows = records.select("topic", "partition", "offset", "timestamp", sha1_hex(payload_text("value")).alias("h"))
    per_hash = rows.groupBy("topic", "partition", "offset", "h").agg(F.max("timestamp").alias("ts"))
    return (
        per_hash.groupBy("topic", "partition", "offset")
        .agg(
            F.array_sort(F.collect_list("h")).alias("hashes"),
            F.max_by("h", F.struct("ts", "h")).alias("latest_hash"),
        )
        .where(F.size("hashes") >= 2)
    )


def distinct_commits(commits: DataFrame) -> DataFrame:
    """The commit log with exact repeated rows counted once."""
    return commits.distinct()


def committed_positions(commits: DataFrame) -> DataFrame:
    """Per group and partition: the latest commit (ties to the larger offset), commit count, highest offset."""
    latest = F.struct("commit_time", "offset")
    return distinct_commits(commits).groupBy("group_id", "topic", "partition").agg(
        F.max_by("offset", latest).alias("position"),
        F.max("commit_time").alias("committed_at"),
        F.max_by("metadata", F.struct("commit_time", "offset", F.col("metadata").isNull())).alias("metadata"),
        F.count(F.lit(1)).alias("commits"),
        F.max("offset").alias("highest"),
    )


def group_positions(commits: DataFrame, group: str = INGEST_GROUP) -> DataFrame:
    """Latest and highest committed offsets of one group per partition."""
    return committed_positions(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", "position", "highest"
    )


def commit_resets(commits: DataFrame) -> DataFrame:
    """Commits that move a group's position below the commit just before it."""
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_time", "offset")
    ordered = distinct_commits(commits).withColumn("from_offset", F.lag("offset").over(w))
    return ordered.where(F.col("offset") < F.col("from_offset")).select(
        "group_id",
        "topic",
        "partition",
        "commit_time",
        "from_offset",
        F.col("offset").alias("to_offset"),
        (F.col("from_offset") - F.col("offset")).alias("rewound"),
        "metadata",
    )


def resume_positions(records: DataFrame, commits: DataFrame, group: str = INGEST_GROUP) -> DataFrame:
    """Start offset per partition: the group's latest commit, else the partition's smallest offset."""
    extent = records.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("min_offset"))
    committed = group_positions(commits, group).select(*PARTITION_KEY, "position")
    return extent.join(committed, PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce("position", "min_offset").alias("start_offset"), "position"
    )


def records_from(records: DataFrame, commits: DataFrame, group: str = INGEST_GROUP) -> DataFrame:
    """Records at or after their partition's committed position (all records of uncommitted partitions).

    The positions have one row per partition. Up to ``BROADCAST_PARTITIONS`` of them are
    broadcast, so that the records are filtered where they are read.
    """
    committed = small_side(group_positions(commits, group).select(*PARTITION_KEY, "position"))
    joined = records.join(committed, PARTITION_KEY, "left")
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")


def consumer_lag(records: DataFrame, commits: DataFrame, group: str = INGEST_GROUP) -> DataFrame:
    """Per partition: end offset, the group's position, lag, and rows still to read."""
    committed = group_positions(commits, group).select(*PARTITION_KEY, F.col("position").alias("committed"))
    joined = records.select(*PARTITION_KEY, "offset").join(committed, PARTITION_KEY, "left")
    agg = joined.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.min("offset").alias("min_offset"),
        F.first("committed", ignorenulls=True).alias("committed"),
        F.count_if(F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))).alias("pending_rows"),
    )
    lag = F.greatest(F.col("end_offset") - F.coalesce("committed", "min_offset"), F.lit(0))
    return agg.select(*PARTITION_KEY, "end_offset", "committed", lag.alias("lag"), "pending_rows")


def next_offsets(positions: DataFrame, group: str = INGEST_GROUP) -> DataFrame:
    """The position to commit per partition: the largest offset seen plus one, failures included; and the least seen."""
    seen = positions.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset"), F.min("offset").alias("first_offset"))
    return seen.select(F.lit(group).alias("group_id"), *PARTITION_KEY, "next_offset", "first_offset")


def progress_from_tables(ledger: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Resume position per partition rebuilt from what the ledger and dead letters hold."""
    stored = ledger.select(*PARTITION_KEY, "offset").unionByName(dead_letters.select(*PARTITION_KEY, "offset"))
    return stored.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("stored_rows")
    )
