"""Flush batches cut by record count, and per-batch metrics.

A topic's deliveries are numbered in arrival order without a global window: the
rows are range-partitioned and sorted by ``(topic, timestamp, partition, offset)``,
each task numbers its rows in order, and a small table of per-task counts (one row
per task and topic) turns the local numbers into positions within the topic. The
numbered rows are checkpointed so both passes see one numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOCAL_BITS = 33


def ordered_index(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "index") -> DataFrame:
    """Add the 0-based position of each row within its group under ``order`` (ties in any order)."""
    keys = [*group, *order]
    numbered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    task = F.shiftright("_mid", LOCAL_BITS).alias("_task")
    local = (F.col("_mid") - F.shiftleft(F.shiftright("_mid", LOCAL_BITS), LOCAL_BITS)).alias("_local")
    rows = numbered.select("*", task, local)
    per_task = rows.groupBy("_task", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first_local")
    )
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = rows.join(per_task, ["_task", *group])
    position = F.col("_before") + F.col("_local") - F.col("_first_local")
    return out.withColumn(name, position.cast("long")).drop("_mid", "_task", "_local", "_n", "_first_local", "_before")


ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def assign_size_batches(decoded: DataFrame, size: int = 100) -> DataFrame:
    """Each delivery's flush batch: rows ``k*size`` to ``k*size + size - 1`` of its topic's arrival order."""
    indexed = ordered_index(decoded, ["topic"], ARRIVAL_ORDER, "_row")
    return indexed.withColumn("batch", F.floor(F.col("_row") / size).cast("long")).drop("_row")


def size_batches(decoded: DataFrame, size: int = 100) -> DataFrame:
    """Per topic and batch: rows, failures, first and last arrival, distinct partitions."""
    b = assign_size_batches(decoded.select("topic", "partition", "offset", "timestamp", "error"), size)
    return b.groupBy("topic", "batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct("partition").alias("partitions"),
    )


def batch_metrics(decoded: DataFrame, size: int = 100) -> DataFrame:
    """Per flush batch: received, valid and failed rows, distinct sessions, largest offset per partition."""
    b = assign_size_batches(
        decoded.select("topic", "partition", "offset", "timestamp", "error", "session_id"), size
    )
    per_partition = b.groupBy("topic", "batch", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("error").isNull()).alias("n_valid"),
        F.max("offset").alias("max_offset"),
    )
    totals = per_partition.groupBy("topic", "batch").agg(
        F.sum("n").alias("received"),
        F.sum("n_valid").alias("valid"),
        F.sum(F.col("n") - F.col("n_valid")).alias("failed"),
        F.sort_array(F.collect_list(F.struct("partition", "max_offset"))).alias("_maxes"),
    )
    sessions = (
        b.where(F.col("error").isNull())
        .groupBy("topic", "batch", "session_id").agg(F.count(F.lit(1)).alias("_k"))
        .groupBy("topic", "batch").agg(F.count(F.lit(1)).alias("sessions"))
    )
    text = F.transform("_maxes", lambda m: F.concat(m["partition"].cast("string"), F.lit("@"), m["max_offset"].cast("string")))
    return totals.join(sessions, ["topic", "batch"], "left").select(
        "topic", "batch", "received", "valid", "failed",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        text.alias("max_offsets"),
    )
