"""Continuous ingestion with Structured Streaming.

The record stream is read with the declared record schema (Parquet files offline,
Spark's Kafka source against a broker). Each micro-batch is handed to
``apply_batch`` through ``foreachBatch``: it appends new dead letters, upserts
login and logout state, inserts new ledger rows and writes the commit entry last.
The micro-batch id comes from the query's checkpoint, so after a crash Spark reruns
the unfinished batch with the same id and the same records, and the batch writes
exactly what it would have written the first time. Keyed state lives in the tables
and never expires: there is no watermark, and arbitrarily late records still count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamledger.operators.decode import decode_fields, failed
from streamledger.plans.apply import ALL_OUTPUTS, apply_batch, compact_when_due, now_utc
from streamledger.plans.backfill import session_table_state
from streamledger.session import run_dir, use_utc
from streamledger.sources.records import (
    RECORDS_TABLE,
    kafka_source_options,
    read_kafka_stream,
    read_record_stream,
    scan_columns,
    table_path,
)
from streamledger.sources.store import BatchStore
from streamledger.spec import SESSION_SPECS, TopicSpec


@dataclass
class IngestSettings:
    """Settings of the ingestion service.

    ``source`` is a folder of record files, or ``kafka://host:port[,host:port]`` for a
    broker. On a broker a micro-batch starts as soon as ``batch_size`` records are there,
    and takes in all of them, or after ``batch_timeout`` with fewer; ``parallelism`` is the
    minimum of source splits. Offline, ``files_per_trigger`` caps a micro-batch's files and
    ``batch_timeout`` is the trigger; ``batch_size`` does not apply, all topics of the
    files are read, and other ``topics`` or a ``parallelism`` are refused.
    """

    source: str
    output_dir: str
    group: str = "session-ingest"
    topics: Sequence[str] = ("LogIn", "LogOut")
    batch_size: int = 100
    batch_timeout: str = "15 seconds"
    parallelism: int | None = None
    checkpoint: str | None = None
    files_per_trigger: int | None = None
    specs: Sequence[TopicSpec] = field(default=SESSION_SPECS)
    compact_every: int = 200


def record_stream(spark: SparkSession, settings: IngestSettings) -> DataFrame:
    """The subscribed topics as one unbounded stream of records."""
    if settings.source.startswith("kafka://"):
        options = kafka_source_options(
            settings.source[len("kafka://"):],
            list(settings.topics),
            min_offsets_per_trigger=settings.batch_size,
            max_trigger_delay=settings.batch_timeout,
            min_partitions=settings.parallelism,
        )
        return read_kafka_stream(spark, options)
    if settings.parallelism or tuple(settings.topics) != IngestSettings.topics:
        raise ValueError("topics and parallelism apply to a broker, not to record files")
    return read_record_stream(spark, settings.source, settings.files_per_trigger)


def start_ingest(
    spark: SparkSession,
    stream: DataFrame,
    store: BatchStore,
    checkpoint: str,
    outputs: Sequence[str] = ALL_OUTPUTS,
    specs: Sequence[TopicSpec] = SESSION_SPECS,
    group: str = "session-ingest",
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 200,
) -> StreamingQuery:
    """Start a query that applies every micro-batch to ``store`` and compacts it every ``compact_every`` batches."""
    use_utc(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, batch, batch_id, now_utc(), specs=specs, outputs=outputs, group=group)
        compact_when_due(store, specs, compact_every)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_service(spark: SparkSession, settings: IngestSettings, until_stopped: bool = True) -> StreamingQuery:
    """Start the ingestion service from settings; with ``until_stopped`` it runs until stopped."""
    store = BatchStore(spark, settings.output_dir)
    checkpoint = settings.checkpoint or f"{settings.output_dir}/_checkpoint"
    # A broker's source times its own batches; a fixed trigger would hold full ones back.
    on_broker = settings.source.startswith("kafka://")
    query = start_ingest(
        spark, record_stream(spark, settings), store, checkpoint,
        specs=settings.specs, group=settings.group, compact_every=settings.compact_every,
        available_now=not until_stopped, processing_time=None if on_broker else settings.batch_timeout,
    )
    return query


def _run(spark: SparkSession, tables_dir: str, job: str, outputs: Sequence[str], output_dir: str | None):
    root = output_dir or run_dir(spark, job)
    store = BatchStore(spark, root)
    stream = read_record_stream(spark, table_path(tables_dir, RECORDS_TABLE))
    query = start_ingest(spark, stream, store, f"{root}/_checkpoint", outputs)
    query.awaitTermination()
    return store


def session_stream_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Both topics as one stream into login and logout state, ledger, dead letters and progress.

    Runs until the available records are consumed; returns the session state.
    """
    return session_table_state(_run(spark, tables_dir, "session_stream_ingest", ALL_OUTPUTS, output_dir))


def dead_letter_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streaming dead-letter sink: each failed position and payload stored once."""
    store = _run(spark, tables_dir, "dead_letter_stream", ("dead_letters",), output_dir)
    return store.read("dead_letters").drop("batch_id").withColumn("message_hash", F.lower(F.hex("message_hash")))


def stream_ledger_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streaming raw-message ledger: each valid payload inserted once per position and hash."""
    store = _run(spark, tables_dir, "stream_ledger_ingest", ("message_ledger",), output_dir)
    return store.read("message_ledger").drop("batch_id").withColumn("message_hash", F.lower(F.hex("message_hash")))


def ingest_entry(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The service started from its default settings over the folder's records, until input runs out."""
    root = output_dir or run_dir(spark, "ingest_entry")
    settings = IngestSettings(source=table_path(tables_dir, RECORDS_TABLE), output_dir=root)
    run_service(spark, settings, until_stopped=False).awaitTermination()
    return session_table_state(BatchStore(spark, root))


def stream_failure_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Running failure counts per topic and reason code, from a streaming aggregation."""
    use_utc(spark)
    root = output_dir or run_dir(spark, "stream_failure_counts")
    stream = read_record_stream(spark, table_path(tables_dir, RECORDS_TABLE))
    counts = failed(decode_fields(stream)).groupBy("topic", "error").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("timestamp").alias("last_seen")
    )
    target = f"{root}/failure_counts"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(each_batch)
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(target)


def topic_scan(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """All topics read as one stream of records with position, broker time and payload text."""
    use_utc(spark)
    root = output_dir or run_dir(spark, "topic_scan")
    stream = read_record_stream(spark, table_path(tables_dir, RECORDS_TABLE))
    query = (
        scan_columns(stream).writeStream.format("parquet").option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/records")
