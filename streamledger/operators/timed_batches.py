"""Flush batches of stored records, closed when full or after a delay.

A topic's batch opens with the first record after a flush. It closes with its ``size``-th
record or, if that is late, ``delay`` after it opened. Where a batch begins thus depends on
all batches before it. To find the cuts without one task that walks through a whole topic,
the records are dealt into blocks of fixed length. A batch that begins in one block ends
among the first ``size`` records of the next, so each block is walked once from each of those
places. Jumps from block to block are then joined with themselves, which doubles their
reach, until the place where the topic's real batches enter each block is known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamledger.operators.batching import ARRIVAL_ORDER, ordered_index

BLOCK = 100_000
NODE = ["topic", "block", "entry"]


def next_starts(micros: np.ndarray, size: int, delay: int) -> np.ndarray:
    """For each record in order of arrival, where the next batch would begin had one begun there."""
    return np.minimum(np.searchsorted(micros, micros + delay), np.arange(len(micros)) + size)


def block_jumps(rows: pd.DataFrame, size: int, delay: int, block: int) -> pd.DataFrame:
    """From each of a block's first ``size`` records: where batches enter the next block, and how many began here."""
    rows = rows.sort_values("row")
    following = next_starts(rows["micros"].to_numpy(), size, delay).tolist()
    exits, begun = {}, {}
    own = min(block, len(following))
    for i in reversed(range(own)):
        to = following[i]
        exits[i], begun[i] = (to - block, 1) if to >= own else (exits[to], begun[to] + 1)
    entries = range(min(size, own))
    number = int(rows["row"].iloc[0]) // block
    return pd.DataFrame({
        "topic": rows["topic"].iloc[0], "block": number, "entry": entries, "to_block": number + 1,
        "to_entry": [exits[i] for i in entries], "batches": [begun[i] for i in entries],
    })


def number_batches(rows: pd.DataFrame, size: int, delay: int) -> pd.DataFrame:
    """The batch of each record of a block, given where the first new batch begins and how many came before."""
    rows = rows.sort_values("row")
    following = next_starts(rows["micros"].to_numpy(), size, delay).tolist()
    starts = np.zeros(len(rows), "int64")
    at = int(rows["entry"].iloc[0])
    while at < len(rows):
        starts[at] = 1
        at = following[at]
    return rows.assign(batch=rows["before"].iloc[0] - 1 + np.cumsum(starts))[["topic", "partition", "offset", "timestamp", "batch"]]


def block_entries(jumps: DataFrame, blocks: int) -> DataFrame:
    """Where the batches that begin with a topic's first record enter each block, and how many came before."""
    reached = jumps.where("block = 0 and entry = 0").select(*NODE, F.lit(0).cast("long").alias("before")).checkpoint()
    for _ in range(int(blocks).bit_length()):
        further = reached.join(jumps, NODE).select(
            "topic", F.col("to_block").alias("block"), F.col("to_entry").alias("entry"),
            (F.col("before") + F.col("batches")).alias("before"),
        )
        reached = reached.unionByName(further).checkpoint()
        onward = jumps.select(
            "topic", F.col("block").alias("to_block"), F.col("entry").alias("to_entry"),
            F.col("to_block").alias("end_block"), F.col("to_entry").alias("end_entry"), F.col("batches").alias("more"),
        )
        jumps = jumps.join(onward, ["topic", "to_block", "to_entry"]).select(
            *NODE, F.col("end_block").alias("to_block"), F.col("end_entry").alias("to_entry"),
            (F.col("batches") + F.col("more")).alias("batches"),
        ).checkpoint()
    return reached


def assign_timed_batches(records: DataFrame, size: int = 100, delay_seconds: float = 15, block: int = BLOCK) -> DataFrame:
    """``topic, partition, offset, timestamp`` of every delivery with the ``batch`` (from 0) that flushes it.

    Records arrive at their broker time; one that comes just when a delay ends is in the next batch.
    """
    if size > block:
        raise ValueError("a block holds at least one full batch")
    delay = round(delay_seconds * 1_000_000)
    rows = ordered_index(records.select("topic", "partition", "offset", "timestamp"), ["topic"], ARRIVAL_ORDER, "row")
    rows = rows.withColumn("micros", F.unix_micros("timestamp")).withColumn("block", F.floor(F.col("row") / block)).checkpoint()
    # Each block also sees the start of the next one, where its last batch may end.
    seen_by = F.when((F.col("row") % block < size) & (F.col("block") > 0), F.array("block", F.col("block") - 1)).otherwise(F.array("block"))
    jumps = rows.select("topic", "row", "micros", F.explode(seen_by).alias("block")).groupBy("topic", "block").applyInPandas(
        lambda rows: block_jumps(rows, size, delay, block),
        "topic string, block long, entry long, to_block long, to_entry long, batches long",
    ).checkpoint()
    entries = block_entries(jumps, rows.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0])
    return rows.join(entries, ["topic", "block"]).groupBy("topic", "block").applyInPandas(
        lambda rows: number_batches(rows, size, delay),
        "topic string, partition int, offset long, timestamp timestamp, batch long",
    )


def timed_batches(records: DataFrame, size: int = 100, delay_seconds: float = 15) -> DataFrame:
    """Per flush: its rows, first and last arrival, what closed it (``size`` or ``timeout``) and when."""
    flushes = assign_timed_batches(records, size, delay_seconds).groupBy("topic", "batch").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_distinct("partition").alias("partitions"),
    )
    full = F.col("rows") == size
    ended = F.timestamp_micros(F.unix_micros("first_ts") + round(delay_seconds * 1_000_000))
    return flushes.withColumn("closed_by", F.when(full, "size").otherwise("timeout")).withColumn(
        "flushed_at", F.when(full, F.col("last_ts")).otherwise(ended)
    )
