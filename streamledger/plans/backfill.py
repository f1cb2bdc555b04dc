"""Backfill jobs: apply a folder's delivered records to its stored tables and return the result.

Every job reads the records and the earlier run's tables from ``tables_dir`` (never
written), and writes its own tables batch by batch into ``output_dir`` (by default a
fresh folder under the session's shared checkpoint folder). The earlier run's tables
are the base the job starts from; its writes go to new batch folders, so rerunning a
job on the same ``output_dir`` inserts nothing twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamledger.operators.merge import fold_state, folded
from streamledger.operators.positions import INGEST_GROUP, records_from
from streamledger.operators.sessions import session_state
from streamledger.operators.decode import decode_fields, valid
from streamledger.plans.apply import ALL_OUTPUTS, apply_batch, now_utc
from streamledger.session import run_dir, use_utc
from streamledger.sources.records import RECORDS_TABLE, read_records, table_path
from streamledger.sources.store import BatchStore
from streamledger.sources.tables import read_table
from streamledger.spec import LOGIN, LOGOUT, SESSION_SPECS, TopicSpec

LEGACY = {
    "login": "login_sessions",
    "logout": "logout_sessions",
    "message_ledger": "message_ledger",
    "dead_letters": "dead_letters",
}

#: Most ranges of offsets that a replay is applied in.
MOST_RANGES = 4


def open_store(spark: SparkSession, tables_dir: str | None, output_dir: str | None, job: str,
               bases: Sequence[str] = tuple(LEGACY)) -> BatchStore:
    """The job's output tables, starting from the earlier run's tables of ``tables_dir``."""
    root = output_dir or run_dir(spark, job)
    base_paths = {t: table_path(tables_dir, LEGACY[t]) for t in bases} if tables_dir else {}
    return BatchStore(spark, root, base_paths)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_records(spark, table_path(tables_dir, RECORDS_TABLE))


def _hex(df: DataFrame) -> DataFrame:
    return df.withColumn("message_hash", F.lower(F.hex("message_hash")))


def ingest_topic(spark: SparkSession, tables_dir: str, spec: TopicSpec, batch_ts: _dt.datetime | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Decode one topic's records, append its failures, upsert its state, insert its ledger rows.

    The whole record set is one batch. Returns the whole new state table.
    """
    store = open_store(spark, tables_dir, output_dir, f"{spec.table}_ingest")
    rows = _records(spark, tables_dir).where(F.col("topic") == spec.topic)
    apply_batch(store, rows, store.last_committed() + 1, batch_ts or now_utc(), specs=(spec,))
    return store.current(spec.table, spec.row_id).select(*[f.name for f in store.schemas[spec.table].fields])


def login_ingest(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Backfill of logins: the whole new login table after merging every valid login."""
    return ingest_topic(spark, tables_dir, LOGIN, batch_ts, output_dir)


def logout_ingest(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                  output_dir: str | None = None) -> DataFrame:
    """Backfill of logouts: the whole new logout table, with update stamps where times advanced."""
    return ingest_topic(spark, tables_dir, LOGOUT, batch_ts, output_dir)


def _apply_all(spark, tables_dir, output_dir, job, outputs, bases=tuple(LEGACY), batch_ts=None):
    store = open_store(spark, tables_dir, output_dir, job, bases)
    batch_id = store.last_committed() + 1
    apply_batch(store, _records(spark, tables_dir), batch_id, batch_ts or now_utc(), outputs=outputs)
    return store, batch_id


def _batch_rows(store: BatchStore, table: str, batch_id: int) -> DataFrame:
    return store.read(table).where(F.col("batch_id") == batch_id).drop("batch_id")


def dead_letter_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append failures of every topic not yet stored; returns only the appended rows."""
    store, batch_id = _apply_all(spark, tables_dir, output_dir, "dead_letter_ingest", ("dead_letters",))
    return _hex(_batch_rows(store, "dead_letters", batch_id))


def ledger_ingest(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                  output_dir: str | None = None) -> DataFrame:
    """Insert valid payloads whose position and hash are not stored; returns only the inserted rows."""
    store, batch_id = _apply_all(spark, tables_dir, output_dir, "ledger_ingest", ("message_ledger",),
                                 batch_ts=batch_ts)
    return _hex(_batch_rows(store, "message_ledger", batch_id))


def offset_commit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The commit written after a run over all records: next offset per partition, failures included."""
    store, batch_id = _apply_all(spark, tables_dir, output_dir, "offset_commit", (), bases=())
    return _batch_rows(store, "offsets", batch_id).drop("first_offset")


def batch_commit(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Apply all records as one batch to every table, then commit; returns rows written per table."""
    store, batch_id = _apply_all(spark, tables_dir, output_dir, "batch_commit", ALL_OUTPUTS, batch_ts=batch_ts)
    written = None
    for table in ("dead_letters", "login", "logout", "message_ledger", "offsets"):
        counts = _batch_rows(store, table, batch_id).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(batch_id).alias("batch_id"), F.lit(table).alias("table"), "rows"
        )
        written = counts if written is None else written.unionByName(counts)
    return written


def state_rows(store: BatchStore) -> DataFrame:
    """Login and logout state as ``kind, row_id, email, time, session_id, insert_date, update_date``."""
    login = store.current("login", "login_id").select(
        F.lit("login").alias("kind"), F.col("login_id").alias("row_id"), "email", "time", "session_id",
        "insert_date", "update_date",
    )
    logout = store.current("logout", "logout_id").select(
        F.lit("logout").alias("kind"), F.col("logout_id").alias("row_id"), F.lit(None).cast("string").alias("email"),
        "time", "session_id", "insert_date", "update_date",
    )
    return login.unionByName(logout)


def resume_ingest(spark: SparkSession, tables_dir: str, group: str = INGEST_GROUP,
                  batch_ts: _dt.datetime | None = None, output_dir: str | None = None) -> DataFrame:
    """Restart at the group's committed positions and merge the rest into existing state."""
    store = open_store(spark, tables_dir, output_dir, "resume_ingest")
    rows = records_from(_records(spark, tables_dir), read_table(spark, tables_dir, "offset_commits"), group)
    apply_batch(store, rows, store.last_committed() + 1, batch_ts or now_utc(), group=group)
    return state_rows(store)


def loose_key_ingest(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Merge all records into existing state with session ids that differ only in case or trailing blanks as one.

    The session keeps the id and email of its oldest stored row, or of its first record.
    Both state tables are then rewritten with one row per session. ``stored_rows`` tells how
    many rows of the earlier run went into it.
    """
    store = open_store(spark, tables_dir, output_dir, "loose_key_ingest")
    specs = [replace(spec, loose_key=True) for spec in SESSION_SPECS]
    apply_batch(store, _records(spark, tables_dir), store.last_committed() + 1, batch_ts or now_utc(), specs=specs)
    out = None
    for spec in specs:
        store.compact(spec.table, spec.row_id, partial(fold_state, spec=spec))
        earlier = read_table(spark, tables_dir, LEGACY[spec.table]).groupBy(folded(spec.key).alias("folded_key")).agg(
            F.count(F.lit(1)).alias("stored_rows")
        )
        rows = store.current(spec.table, spec.row_id).withColumn("folded_key", folded(spec.key))
        email = F.col("email") if "email" in rows.columns else F.lit(None).cast("string")
        rows = rows.join(earlier, "folded_key", "left").select(
            F.lit(spec.topic).alias("topic"), "folded_key", "session_id", email.alias("email"), "time",
            F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def session_table_state(store: BatchStore) -> DataFrame:
    """Both state tables as ``topic, session_id, email, time, updated``."""
    return state_rows(store).select(
        F.when(F.col("kind") == "login", F.lit(LOGIN.topic)).otherwise(F.lit(LOGOUT.topic)).alias("topic"),
        "session_id",
        "email",
        "time",
        F.when(F.col("kind") == "logout", F.col("update_date").isNotNull()).alias("updated"),
    )


def offset_ranges(records: DataFrame, width: int, unit: int = 1, most: int = MOST_RANGES) -> list[DataFrame]:
    """``records`` cut into successive ranges of ``width`` offsets, whatever their partition.

    Where that gives more than ``most`` ranges, there are at most ``most`` of about as many
    records each, which begin at multiples of ``unit``. So the number of ranges does not grow
    with the records. Only the least and the largest offset and the cuts are read ahead;
    each range's filter reaches the scan.
    """
    shares = F.percentile_approx("offset", [i / most for i in range(1, most)]) if most > 1 else F.array()
    low, high, cuts = records.agg(F.min("offset"), F.max("offset"), shares).first()
    if low is None:
        return []
    start = low // width * width
    if high - start < most * width:
        starts = list(range(start, high + 1, width))
    else:
        starts = sorted({low // unit * unit, *(cut // unit * unit for cut in cuts)})
    return [records.where(F.col("offset").between(a, b - 1)) for a, b in zip(starts, [*starts[1:], high + 1])]


def replay_safe_ingest(spark: SparkSession, tables_dir: str, batch_size: int = 100, batches_at_once: int = 16,
                       output_dir: str | None = None) -> DataFrame:
    """Records applied range by range, each delivered twice before the next; the result equals one clean pass.

    Batch ``b`` holds the records with ``floor(offset / batch_size) = b``. A range is
    ``batches_at_once`` batches in a row, or more where there would be over ``MOST_RANGES``
    ranges: an application costs some seconds however few records it has. With ``b`` leading
    the arrival order, a range leaves the same tables as its batches one by one. The second
    delivery writes no row.
    """
    store = open_store(spark, None, output_dir, "replay_safe_ingest", ())
    ts = now_utc()
    for rows in offset_ranges(_records(spark, tables_dir), batch_size * batches_at_once, batch_size):
        rows = rows.withColumn("b", F.floor(F.col("offset") / batch_size).cast("long"))
        for _ in ("delivered", "delivered again"):
            apply_batch(store, rows, store.last_committed() + 1, ts, order_prefix=("b",), keep=("b",))
    return session_table_state(store)


def apply_in_batches(spark: SparkSession, records: DataFrame, batch_column: str, store: BatchStore,
                     batch_ts: _dt.datetime | None = None, specs: Sequence[TopicSpec] = SESSION_SPECS) -> BatchStore:
    """Apply records batch after batch in ascending ``batch_column`` order.

    The records are written once, in a folder per batch, so that whatever builds them runs
    once and each batch reads only its own. The batch numbers are few (a list of them is
    collected); each batch is one idempotent application.
    """
    spark = records.sparkSession
    folder = f"{run_dir(spark, 'delivered_batches')}/records"
    records.write.partitionBy(batch_column).parquet(folder)
    delivered = spark.read.schema(records.schema).parquet(folder)
    numbers = [r[0] for r in delivered.select(batch_column).distinct().orderBy(batch_column).collect()]
    ts = batch_ts or now_utc()
    for n in numbers:
        rows = delivered.where(F.col(batch_column) == n)
        apply_batch(store, rows, store.last_committed() + 1, ts, specs=specs, order_prefix=(batch_column,),
                    keep=(batch_column,))
    return store


def login_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First email and latest stored login time per session, from all valid logins."""
    rows = valid(decode_fields(_records(spark, tables_dir))).where(F.col("topic") == LOGIN.topic)
    return session_state(rows).select("session_id", "email", "time")


def _apply_topic(spark, tables_dir, spec, outputs, job, batch_ts=None, output_dir=None) -> tuple[BatchStore, int]:
    store = open_store(spark, tables_dir, output_dir, job)
    batch_id = store.last_committed() + 1
    rows = _records(spark, tables_dir).where(F.col("topic") == spec.topic)
    apply_batch(store, rows, batch_id, batch_ts or now_utc(), specs=(spec,), outputs=outputs)
    return store, batch_id


def login_upsert(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                 output_dir: str | None = None) -> DataFrame:
    """Only the state merge of logins into the stored login table; returns the whole new table."""
    store, _ = _apply_topic(spark, tables_dir, LOGIN, ("state",), "login_upsert", batch_ts, output_dir)
    return store.current("login", "login_id").select(*[f.name for f in store.schemas["login"].fields])


def logout_upsert(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                  output_dir: str | None = None) -> DataFrame:
    """Only the state merge of logouts into the stored logout table; returns the whole new table."""
    store, _ = _apply_topic(spark, tables_dir, LOGOUT, ("state",), "logout_upsert", batch_ts, output_dir)
    return store.current("logout", "logout_id").select(*[f.name for f in store.schemas["logout"].fields])


def login_ledger_merge(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Insert-only merge of valid login payloads into the ledger; returns the inserted rows."""
    store, batch_id = _apply_topic(spark, tables_dir, LOGIN, ("message_ledger",), "login_ledger_merge", batch_ts,
                                   output_dir)
    return _hex(_batch_rows(store, "message_ledger", batch_id))


def logout_ledger_merge(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Insert-only merge of valid logout payloads into the ledger; returns the inserted rows."""
    store, batch_id = _apply_topic(spark, tables_dir, LOGOUT, ("message_ledger",), "logout_ledger_merge", batch_ts,
                                   output_dir)
    return _hex(_batch_rows(store, "message_ledger", batch_id))


def _changed_state(store: BatchStore, batch_id: int) -> DataFrame:
    login = _batch_rows(store, "login", batch_id).select(
        F.lit("login").alias("kind"), F.col("login_id").alias("row_id"), "session_id", "time", "insert_date",
        "update_date",
    )
    logout = _batch_rows(store, "logout", batch_id).select(
        F.lit("logout").alias("kind"), F.col("logout_id").alias("row_id"), "session_id", "time", "insert_date",
        "update_date",
    )
    return login.unionByName(logout)


def audit_timestamps(spark: SparkSession, tables_dir: str, batch_ts: _dt.datetime | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """The state rows a backfill inserts or advances, with the insert and update stamps it gives them."""
    store, batch_id = _apply_all(spark, tables_dir, output_dir, "audit_timestamps", ("state",), batch_ts=batch_ts)
    return _changed_state(store, batch_id)


def surrogate_keys(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ids a backfill gives new rows (logins, logouts, dead letters), next to the largest id stored before."""
    store, batch_id = _apply_all(spark, tables_dir, output_dir, "surrogate_keys", ALL_OUTPUTS)
    out = None
    for table, id_column in (("login", "login_id"), ("logout", "logout_id"), ("dead_letters", "error_id")):
        previous = store.read(table).where(F.col("batch_id") < batch_id).agg(F.max(id_column)).first()[0]
        previous = int(previous) if previous is not None else 0
        fresh = _batch_rows(store, table, batch_id).where(F.col(id_column) > previous).select(
            F.lit(table).alias("table"), F.col(id_column).alias("row_id"), F.lit(previous).cast("long").alias("previous_max")
        )
        out = fresh if out is None else out.unionByName(fresh)
    return out
