"""Audits and repairs of the stored tables: compaction, key collisions, changes, gaps, legacy dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.operators.decode import decode_fields
from streamledger.operators.positions import INGEST_GROUP, group_positions
from streamledger.spec import SESSION_SPECS

def compact_state(state: DataFrame, id_column: str) -> DataFrame:
    """One row per exact session id: smallest id and its values, max time, first insert, last update."""
    value_columns = [c for c in state.columns if c not in (id_column, "session_id", "time", "insert_date", "update_date")]
    aggs = [F.min(id_column).alias(id_column)]
    aggs += [F.min_by(c, id_column).alias(c) for c in value_columns]
    aggs += [
        F.max("time").alias("time"),
        F.min("insert_date").alias("insert_date"),
        F.max("update_date").alias("update_date"),
    ]
    return state.groupBy("session_id").agg(*aggs).select(*state.columns)


def folded_key(session_id) -> F.Column:
    """The key a case- and trailing-blank-insensitive store compares: trailing blanks cut, lower case."""
    return F.lower(F.rtrim(session_id))


def key_collisions(login_state: DataFrame, logout_state: DataFrame) -> DataFrame:
    """Folded keys held by more than one stored row, with their exact variants."""
    rows = login_state.select(F.lit("login").alias("kind"), "session_id").unionByName(
        logout_state.select(F.lit("logout").alias("kind"), "session_id")
    )
    per_exact = rows.groupBy("kind", folded_key(F.col("session_id")).alias("folded_key"), "session_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_exact.groupBy("kind", "folded_key")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("exact_keys"),
            F.array_sort(F.collect_list("session_id")).alias("variants"),
        )
        .where(F.col("rows") > 1)
    )


def stored_times(login_state: DataFrame, logout_state: DataFrame) -> DataFrame:
    """Maximum stored time per ``(topic, exact session_id)`` over both state tables."""
    return (
        login_state.select(F.lit("LogIn").alias("topic"), "session_id", "time")
        .unionByName(logout_state.select(F.lit("LogOut").alias("topic"), "session_id", "time"))
        .groupBy("topic", "session_id")
        .agg(F.max("time").alias("stored"))
    )


def state_changes(valid_rows: DataFrame, login_state: DataFrame, logout_state: DataFrame) -> DataFrame:
    """Sessions a backfill inserts or advances, with the old and new time."""
    batch = valid_rows.groupBy("topic", "session_id").agg(F.max("time").alias("new_time"))
    joined = batch.join(stored_times(login_state, logout_state), ["topic", "session_id"], "left")
    return joined.where(F.col("stored").isNull() | (F.col("stored") < F.col("new_time"))).select(
        "topic",
        "session_id",
        F.when(F.col("stored").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.col("stored").alias("old_time"),
        "new_time",
    )


def covered(valid_rows: DataFrame, commits: DataFrame, group: str = INGEST_GROUP) -> DataFrame:
    """Valid records below the highest offset the group ever committed for their partition."""
    highest = group_positions(commits, group).select("topic", "partition", "highest")
    return valid_rows.join(highest, ["topic", "partition"]).where(F.col("offset") < F.col("highest")).drop("highest")


def reconcile(valid_rows: DataFrame, commits: DataFrame, login_state: DataFrame, logout_state: DataFrame,
              group: str = INGEST_GROUP) -> DataFrame:
    """Sessions the stored tables should reflect but hold no row for, or hold an older time."""
    expected = covered(valid_rows, commits, group).groupBy("topic", "session_id").agg(
        F.max("time").alias("expected")
    )
    joined = expected.join(stored_times(login_state, logout_state), ["topic", "session_id"], "left")
    return joined.where(F.col("stored").isNull() | (F.col("stored") < F.col("expected"))).select(
        "topic", "session_id", "expected", "stored",
        F.when(F.col("stored").isNull(), F.lit("missing")).otherwise(F.lit("behind")).alias("status"),
    )


def ledger_gaps(valid_rows: DataFrame, commits: DataFrame, ledger: DataFrame, group: str = INGEST_GROUP) -> DataFrame:
    """Covered valid records that never reached the message ledger (lost flushes)."""
    key = ["topic", "partition", "offset", "message_hash"]
    candidates = covered(valid_rows, commits, group).select(*key).distinct()
    stored = ledger.select("topic", "partition", "offset", F.lower(F.hex("message_hash")).alias("message_hash"))
    return candidates.join(stored, key, "left_anti")


def dead_letter_dedup(dead_letters: DataFrame) -> DataFrame:
    """The legacy dead-letter table with replayed repeats removed, keeping the first insert."""
    keyed = dead_letters.withColumn("message_hash", F.lower(F.hex("message_hash")))
    return keyed.groupBy("topic", "partition", "offset", "message_hash").agg(
        F.min("error_id").alias("error_id"),
        F.min_by("message", "error_id").alias("message"),
        F.min_by("error", "error_id").alias("error"),
        F.count(F.lit(1)).alias("copies"),
    ).select("error_id", "topic", "partition", "offset", "message_hash", "message", "error", "copies")


def dead_letter_recode(dead_letters: DataFrame, specs=None) -> DataFrame:
    """Each legacy dead letter with the stable code its payload gets today, and a hash check."""
    as_records = dead_letters.select(
        "error_id",
        "topic",
        "partition",
        "offset",
        F.col("message").cast("binary").alias("value"),
        F.col("error").alias("legacy_error"),
        (F.lower(F.hex("message_hash")) == F.sha1(F.col("message").cast("binary"))).alias("hash_ok"),
    )
    decoded = decode_fields(as_records, specs or SESSION_SPECS, keep=("error_id", "legacy_error", "hash_ok"))
    return decoded.select("error_id", "topic", "partition", "offset", F.col("error").alias("code"), "legacy_error",
                          "hash_ok")

