"""Apply one batch of delivered records to the stored tables, idempotently.

For each batch, in order: decode every record once (persisted, since several writes
read it), append new dead letters, upsert each spec's state table, insert new
ledger rows, and only then write the commit entry with the next offset per
partition. Every write reads stored rows only from batches before this one, so a
rerun of a failed batch writes exactly the same rows, and applying the same records
again as a later batch changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from streamledger.operators.decode import decode_fields, failed, valid
from streamledger.operators.merge import (
    FOLDED,
    dead_letter_inserts,
    fold_state,
    ledger_inserts,
    reduce_for_spec,
    upsert,
)
from streamledger.operators.positions import INGEST_GROUP, next_offsets
from streamledger.sources.store import OFFSETS, BatchStore
from streamledger.spec import SESSION_SPECS, TopicSpec

ALL_OUTPUTS = ("dead_letters", "state", "message_ledger")


@dataclass
class BatchResult:
    batch_id: int
    outputs: tuple[str, ...]


def now_utc() -> _dt.datetime:
    """The batch stamp: current UTC time, cut to milliseconds."""
    t = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def decoded_batch(
    records: DataFrame,
    specs: Sequence[TopicSpec] = SESSION_SPECS,
    outputs: Sequence[str] = ALL_OUTPUTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The decoded columns that ``outputs`` need.

    Payloads are kept only for the tables that store them. A commit alone needs positions,
    so its scan reads no payload and nothing is decoded.
    """
    positions = ["topic", "partition", "offset"]
    if not outputs:
        return records.select(*positions)
    columns = [
        *positions, *[c for c in ("timestamp", *keep) if c in records.columns], "error",
        *sorted({f.column for s in specs for f in s.fields}),
    ]
    if "dead_letters" in outputs or "message_ledger" in outputs:
        columns += ["message", "message_hash"]
    return decode_fields(records, specs, keep=keep).select(*columns)


def batch_bounds(rows: DataFrame) -> Row:
    """Number of rows, and the least and largest topic and offset of a batch."""
    return rows.agg(
        F.count(F.lit(1)).alias("rows"), F.min("topic").alias("first_topic"), F.max("topic").alias("last_topic"),
        F.min("offset").alias("lo"), F.max("offset").alias("hi"),
    ).first()


def offset_bounds(rows: DataFrame) -> DataFrame:
    """Least and largest offset of each source partition of a batch."""
    return rows.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))


def narrow(stored: DataFrame, ranges: DataFrame, bounds: Row) -> DataFrame:
    """Stored rows inside the batch's offset range of each partition.

    One filter of fixed size reaches the Parquet scans; a join with the ranges, one row
    per source partition, does the rest.
    """
    near = stored.where(
        F.col("topic").between(bounds.first_topic, bounds.last_topic) & F.col("offset").between(bounds.lo, bounds.hi)
    )
    inside = near.join(ranges, ["topic", "partition"]).where(F.col("offset").between(F.col("_lo"), F.col("_hi")))
    return inside.drop("_lo", "_hi")


def next_ids(store: BatchStore, batch_id: int, tables: dict[str, str]) -> dict[str, int]:
    """First free row id of each table: one above the largest id stored before this batch.

    Each batch records the largest ids it leaves in the small ``ids`` table, so only
    the first batch over a base table scans that table's id column.
    """
    recorded = {
        r["table"]: r["max_id"]
        for r in store.read("ids", before=batch_id).groupBy("table").agg(F.max("max_id").alias("max_id")).collect()
    }
    out = {t: int(recorded[t]) + 1 for t in tables if recorded.get(t) is not None}
    scans = None
    for table, id_column in tables.items():
        if table in out:
            continue
        one = store.read(table, before=batch_id).agg(F.max(id_column).alias("m")).select(
            F.lit(table).alias("t"), "m"
        )
        scans = one if scans is None else scans.unionByName(one)
    if scans is not None:
        for r in scans.collect():
            out[r["t"]] = int(r["m"] or 0) + 1
    return out


def _record_ids(store: BatchStore, batch_id: int, written: dict[str, str], first: dict[str, int]) -> None:
    maxes = None
    for table, id_column in written.items():
        one = store.read_batch(table, batch_id).agg(F.max(id_column).alias("max_id")).select(
            F.lit(table).alias("table"), F.coalesce("max_id", F.lit(first[table] - 1)).alias("max_id")
        )
        maxes = one if maxes is None else maxes.unionByName(one)
    store.write("ids", batch_id, maxes)


def apply_batch(
    store: BatchStore,
    records: DataFrame,
    batch_id: int,
    batch_ts: _dt.datetime | None = None,
    specs: Sequence[TopicSpec] = SESSION_SPECS,
    outputs: Sequence[str] = ALL_OUTPUTS,
    order_prefix: Sequence[str] = (),
    group: str = INGEST_GROUP,
    keep: Sequence[str] = (),
    log_flush: bool = False,
) -> BatchResult | None:
    """Apply ``records`` as batch ``batch_id``; an empty batch writes nothing and returns None.

    A committed batch is final: readers may have seen its rows, so applying its id again,
    as a stream does after a crash between the two commits, also changes nothing. With
    ``log_flush``, the ``flushes`` table gets its rows, offsets and duration.
    """
    started = time.monotonic()
    if store.is_committed(batch_id):
        return None
    batch_ts = batch_ts or now_utc()
    decoded = decoded_batch(records, specs, outputs, keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = batch_bounds(decoded)
        if not bounds.rows:
            return None
        result = BatchResult(batch_id, tuple(outputs))

        written: dict[str, str] = {}
        if "dead_letters" in outputs:
            written["dead_letters"] = "error_id"
        if "state" in outputs:
            written.update({spec.table: spec.row_id for spec in specs})
        first = next_ids(store, batch_id, written)
        ranges = offset_bounds(decoded)
        # Tables with positions are read only where these offsets were delivered before.
        earlier = store.holding(ranges, bounds.lo, bounds.hi, batch_id) if {"dead_letters", "message_ledger"} & set(outputs) else []

        if "dead_letters" in outputs:
            stored = narrow(store.read("dead_letters", before=batch_id, batches=earlier), ranges, bounds)
            store.write("dead_letters", batch_id, dead_letter_inserts(failed(decoded), stored, first["dead_letters"]))

        if "state" in outputs:
            for spec in specs:
                rows = valid(decoded).where(F.col("topic") == spec.topic)
                reduced = reduce_for_spec(rows, spec, order_prefix)
                if spec.loose_key:
                    state = fold_state(store.current(spec.table, spec.row_id, before=batch_id), spec)
                    touched = state.join(reduced.select(FOLDED), FOLDED, "left_semi")
                else:
                    touched = store.current(spec.table, spec.row_id, before=batch_id, keys=reduced, key_column=spec.key)
                changed, _ = upsert(touched, reduced, spec, batch_ts, first[spec.table])
                store.write(spec.table, batch_id, changed)

        if "message_ledger" in outputs:
            stored = narrow(store.read("message_ledger", before=batch_id, batches=earlier), ranges, bounds)
            topics = [s.topic for s in specs]
            rows = ledger_inserts(valid(decoded).where(F.col("topic").isin(*topics)), stored, batch_ts)
            store.write("message_ledger", batch_id, rows)

        if written:
            _record_ids(store, batch_id, written, first)
        if log_flush:
            taken = decoded.groupBy("topic", "partition").agg(
                F.count(F.lit(1)).alias("received"), F.count("error").alias("failed"), (F.max("offset") + 1).alias("next_offset")
            )
            store.write("flushes", batch_id, taken.withColumn("ms", F.lit(round(1000 * (time.monotonic() - started)))))
        store.commit(batch_id, next_offsets(decoded, group))
        return result
    finally:
        decoded.unpersist()


def compact_when_due(store: BatchStore, specs: Sequence[TopicSpec] = SESSION_SPECS, batches: int = 200) -> bool:
    """Compact the tables that every batch reads once ``batches`` were committed since the last time.

    State is rewritten whole, in key buckets, so a large state wants a larger interval. The
    commit log goes last: a compaction that broke off is due again.
    """
    done = store.snapshot(OFFSETS)
    if len(store.committed(after=done[0] if done else -1)) < batches:
        return False
    for spec in specs:
        store.compact(spec.table, spec.row_id, key_column=spec.key)
    store.compact("ids", "table")
    store.compact(OFFSETS)
    return True
