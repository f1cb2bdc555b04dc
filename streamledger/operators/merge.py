"""Batch reduction and merges into keyed state, the message ledger and dead letters.

Semantics of a state merge, per key of the batch:

* a key with no stored row gets one new row, built from the batch's records;
* a stored row advances only when the batch's greatest time is strictly later than
  the stored time; columns with the ``first`` rule never change, ``max`` columns
  take the new maximum, ``at_max_time`` columns take the value of the record holding
  the greatest time, and specs that stamp updates set ``update_date``;
* every stored row of a key is treated alike.

Each batch is first reduced to one row per key with a partial aggregation, so the
join against stored state sees unique keys on the batch side and hot keys are
combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.functions.event_time import stamp
from streamledger.spec import AT_MAX_TIME, FIRST, MAX, TopicSpec

ARRIVAL = ("partition", "offset", "timestamp")


def _order(prefix: Sequence[str], columns: Sequence[str]) -> Column:
    cols = [c for c in (*prefix, *ARRIVAL) if c in columns]
    return F.struct(*[F.col(c) for c in cols])


#: Column that keys are compared by, where a spec compares them loosely.
FOLDED = "_folded"


def folded(key: str) -> Column:
    """A key without trailing blanks, in lower case."""
    return F.lower(F.rtrim(F.col(key)))


def fold_state(state: DataFrame, spec: TopicSpec) -> DataFrame:
    """One row per folded key, in column ``_folded``: the stored row with the least id, with the key's latest time and update."""
    latest = [spec.time_column, "update_date"]
    first = F.min_by(F.struct(*[c for c in state.columns if c not in latest]), F.col(spec.row_id)).alias("_first")
    rows = state.groupBy(folded(spec.key).alias(FOLDED)).agg(first, *[F.max(c).alias(c) for c in latest])
    return rows.select(FOLDED, *[c if c in latest else F.col(f"_first.{c}").alias(c) for c in state.columns])


def reduce_for_spec(rows: DataFrame, spec: TopicSpec, order_prefix: Sequence[str] = ()) -> DataFrame:
    """One row per key: each value column by its rule, plus ``_first_time`` and ``_records``.

    ``rows`` are the spec's valid records with their position; "first" is by
    ``(order_prefix..., partition, offset, timestamp)``.
    """
    order = _order(order_prefix, rows.columns)
    t = spec.time_column
    aggs = []
    for f in spec.fields:
        c = f.column
        if c == spec.key:
            continue
        if c == t or f.rule == MAX:
            aggs.append(F.max(c).alias(c))
        elif f.rule == FIRST:
            aggs.append(F.min_by(c, order).alias(c))
        elif f.rule == AT_MAX_TIME:
            aggs.append(F.max_by(c, F.struct(F.col(t), order)).alias(c))
    aggs.append(F.min_by(t, order).alias("_first_time"))
    aggs.append(F.count(F.lit(1)).alias("_records"))
    if spec.loose_key:
        return rows.groupBy(folded(spec.key).alias(FOLDED)).agg(F.min_by(spec.key, order).alias(spec.key), *aggs)
    return rows.groupBy(spec.key).agg(*aggs)


def state_columns(spec: TopicSpec) -> list[str]:
    return [spec.row_id, *[f.column for f in spec.fields if f.column != spec.key], spec.key, "insert_date", "update_date"]


def upsert(existing: DataFrame, reduced: DataFrame, spec: TopicSpec, batch_ts, first_id: int) -> tuple[DataFrame, DataFrame]:
    """Merge a reduced batch into stored state.

    Returns ``(changed, new_state)``: the rows this batch inserts or advances, and
    the whole new table. New rows get ids from ``first_id`` upward, unique across
    tasks. ``batch_ts`` stamps inserts (and updates, for specs that stamp them).
    """
    t = spec.time_column
    ts = stamp(batch_ts)
    joined = existing.alias("s").join(reduced.alias("b"), FOLDED if spec.loose_key else spec.key, "full_outer")
    is_new = F.col(f"s.{spec.row_id}").isNull()
    advances = F.col(f"b.{t}") > F.col(f"s.{t}")
    out: list[Column] = [
        F.when(is_new, F.lit(first_id) + F.monotonically_increasing_id())
        .otherwise(F.col(f"s.{spec.row_id}"))
        .alias(spec.row_id)
    ]
    for f in spec.fields:
        c = f.column
        if c == spec.key:
            continue
        if c == t or f.rule in (MAX, AT_MAX_TIME):
            kept = F.when(advances, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}"))
        else:
            kept = F.col(f"s.{c}")
        out.append(F.when(is_new, F.col(f"b.{c}")).otherwise(kept).alias(c))
    own_key = F.when(is_new, F.col(f"b.{spec.key}")).otherwise(F.col(f"s.{spec.key}")) if spec.loose_key else F.col(spec.key)
    out.append(own_key.alias(spec.key))
    out.append(F.when(is_new, ts).otherwise(F.col("s.insert_date")).alias("insert_date"))
    if spec.stamp_updates:
        new_update = F.when(F.col(f"b.{t}") > F.col("b._first_time"), ts)
        update = F.when(is_new, new_update).when(advances, ts).otherwise(F.col("s.update_date"))
    else:
        update = F.when(is_new, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("s.update_date"))
    out.append(update.cast("timestamp_ntz").alias("update_date"))
    out.append((is_new | F.coalesce(advances, F.lit(False))).alias("_changed"))
    out.append(F.col("b._records").isNotNull().alias("_in_batch"))
    merged = joined.select(*out)
    changed = merged.where(F.col("_changed") & F.col("_in_batch")).drop("_changed", "_in_batch")
    return changed, merged.drop("_changed", "_in_batch")


def insert_if_absent(candidates: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Candidates whose key is not stored yet, one row per key (the insert-only merge)."""
    return candidates.dropDuplicates(list(key)).join(stored.select(*key), list(key), "left_anti")


def ledger_inserts(valid_rows: DataFrame, ledger: DataFrame, batch_ts) -> DataFrame:
    """Valid records' payloads not yet in the ledger under the same position and hash.

    ``ledger`` holds the binary fingerprint; the comparison is on those 20 bytes.
    """
    key = ["topic", "partition", "offset", "_hash"]
    candidates = valid_rows.select(
        "topic", "partition", "offset", "message", F.unhex("message_hash").alias("_hash")
    )
    stored = ledger.select("topic", "partition", "offset", F.col("message_hash").alias("_hash"))
    return insert_if_absent(candidates, stored, key).select(
        "topic", "partition", "offset", "message", F.col("_hash").alias("message_hash"),
        stamp(batch_ts).alias("insert_date"),
    )


def dead_letter_inserts(failures: DataFrame, dead_letters: DataFrame, first_id: int) -> DataFrame:
    """Failures not stored yet under the same position and payload, with new increasing ids."""
    key = ["topic", "partition", "offset", "_hash"]
    candidates = failures.select(
        "topic", "partition", "offset", "message", F.unhex("message_hash").alias("_hash"), "error"
    )
    stored = dead_letters.select("topic", "partition", "offset", F.col("message_hash").alias("_hash"))
    return insert_if_absent(candidates, stored, key).select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("error_id"),
        "topic", "partition", "offset", "message", F.col("_hash").alias("message_hash"), "error",
    )
