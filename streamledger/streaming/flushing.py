"""Topics ingested side by side, each flushed when full or after a delay.

Every topic has a query, tables and a commit log of its own, so a slow topic holds no other
back. What a topic's query delivers is held in its ``waiting`` table until ``size`` records
wait or ``delay`` seconds have passed since the last flush; then all of it is applied as one
batch. A flush carries the number of the last micro-batch in it and is committed last, so
after a crash everything beyond that number still waits or is delivered again, and nothing
is counted twice.
"""

from __future__ import annotations

import functools
import threading
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.operators.positions import INGEST_GROUP
from streamledger.plans.apply import apply_batch, compact_when_due
from streamledger.session import run_dir, use_utc
from streamledger.sources.records import RECORDS_TABLE, read_record_stream, table_path
from streamledger.sources.store import BatchStore
from streamledger.spec import SESSION_SPECS, TopicSpec

#: How often a waiting topic looks at the clock, in seconds.
TICK = 0.5


class TopicIngest:
    """One topic's records on their way into its own store."""

    def __init__(self, store: BatchStore, spec: TopicSpec, size: int = 100, delay: float = 15, group: str = INGEST_GROUP):
        self.store, self.spec, self.size, self.delay, self.group = store, spec, size, delay, group
        # Micro-batches and the clock flush from different threads.
        self.lock = threading.Lock()
        self.last_flush = time.monotonic()

    def late(self) -> bool:
        """Whether the delay has passed since the last flush."""
        return time.monotonic() - self.last_flush >= self.delay

    def waiting(self, before: int | None = None) -> tuple[list[int], list[DataFrame]]:
        """Numbers and records of the micro-batches that no flush has taken yet."""
        numbers = [n for n in self.store.uncommitted("waiting") if before is None or n < before]
        return numbers, [self.store.read_batch("waiting", n) for n in numbers]

    def apply(self, parts: Sequence[DataFrame], number: int) -> None:
        """Flush records as one batch; the delay starts anew when it is written."""
        rows = functools.reduce(DataFrame.unionByName, parts)
        apply_batch(self.store, rows, number, specs=(self.spec,), group=self.group, log_flush=True)
        self.last_flush = time.monotonic()
        compact_when_due(self.store, (self.spec,))

    def take(self, batch: DataFrame, number: int) -> None:
        """Flush a micro-batch with all that waits, or let it wait too."""
        with self.lock:
            if number <= self.store.last_committed():
                return
            _, parts = self.waiting(before=number)
            parts = [*parts, batch]
            if self.late() or sum(part.count() for part in parts) >= self.size:
                self.apply(parts, number)
            else:
                self.store.write("waiting", number, batch)

    def flush(self) -> None:
        """Flush what waits, if anything does."""
        with self.lock:
            numbers, parts = self.waiting()
            if parts:
                self.apply(parts, numbers[-1])
            self.last_flush = time.monotonic()

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the topic's query on a stream of records."""
        writer = stream.where(F.col("topic") == self.spec.topic).writeStream.foreachBatch(self.take)
        trigger = {"availableNow": True} if available_now else {"processingTime": "0 seconds"}
        return writer.option("checkpointLocation", f"{self.store.root}/_checkpoint").trigger(**trigger).start()

    def run(self, stream: DataFrame, available_now: bool = True) -> None:
        """Ingest until the query stops; input that ends is flushed to the last record."""
        query = self.start(stream, available_now)
        while not query.awaitTermination(TICK):
            if self.late():
                self.flush()
        self.flush()


def topic_stores(spark: SparkSession, root: str, specs: Sequence[TopicSpec] = SESSION_SPECS) -> dict[str, BatchStore]:
    """Each topic's own tables under one folder. Row ids are unique within a topic."""
    return {spec.topic: BatchStore(spark, f"{root}/{spec.topic}") for spec in specs}


def run_topics(topics: Sequence[TopicIngest], stream: DataFrame, available_now: bool = True) -> None:
    """Ingest several topics of one source, none waiting for another; the first failure is raised when all have ended."""
    with ThreadPoolExecutor(len(topics)) as pool:
        runs = [pool.submit(topic.run, stream, available_now) for topic in topics]
    for run in runs:
        run.result()


def flush_report(stores: Sequence[BatchStore]) -> DataFrame:
    """Per source partition: records flushed, failures, next offset, flushes that took some of it, and their duration."""
    log = functools.reduce(DataFrame.unionByName, [store.read("flushes") for store in stores])
    return log.groupBy("topic", "partition").agg(
        F.sum("received").alias("received"), F.sum("failed").alias("failed"), F.max("next_offset").alias("next_offset"),
        F.count(F.lit(1)).alias("flushes"), F.sum("ms").alias("busy_ms"),
    )


def live_flush_report(spark: SparkSession, tables_dir: str, size: int = 100, delay: float = 15,
                      output_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Ingest logins and logouts as two services until the records run out, and sum up their flush logs."""
    use_utc(spark)
    stores = topic_stores(spark, output_dir or run_dir(spark, "live_flush_report"))
    stream = read_record_stream(spark, table_path(tables_dir, RECORDS_TABLE), files_per_trigger)
    run_topics([TopicIngest(stores[spec.topic], spec, size, delay) for spec in SESSION_SPECS], stream)
    return flush_report(list(stores.values()))
