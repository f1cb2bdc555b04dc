"""The delivered-record source.

Records carry the stream-source layout: ``key, value, topic, partition, offset,
timestamp, timestampType``. The schema is declared up front and never inferred.
Offline the records are Parquet files with that layout; against a live broker the
same columns come from Spark's Kafka source, for which the options are built here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORDS_TABLE = "topic_records"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


#: Session setting: deal bounded reads of records out to so many partitions.
PARTITIONS_KEY = "streamledger.records.partitions"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of delivered records at ``path`` with the declared record schema.

    Decoding is CPU-bound. A large table arrives in many file splits, one task each; for
    a small one in few row groups, set ``streamledger.records.partitions`` to the number
    of cores so that each decodes a share.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    partitions = spark.conf.get(PARTITIONS_KEY, None)
    return records.repartition(int(partitions)) if partitions else records


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams as is; a single file streams through a one-file glob of its folder."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        name = p.getName()
        return f"{p.getParent().toString()}/{name[:-1]}[{name[-1]}]"
    return path


def read_record_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unbounded read of record files arriving under ``path``; one micro-batch per trigger."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def kafka_source_options(
    bootstrap_servers: str,
    topics: list[str],
    max_offsets_per_trigger: int | None = None,
    min_offsets_per_trigger: int | None = None,
    max_trigger_delay: str | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribing to several topics.

    A fresh checkpoint starts at the earliest record; afterwards the checkpoint holds
    the position. ``max_offsets_per_trigger`` caps a micro-batch (batch by size);
    ``min_offsets_per_trigger`` with ``max_trigger_delay`` closes a partial batch
    after a delay (size or timeout).
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_offsets_per_trigger:
        opts["minOffsetsPerTrigger"] = str(min_offsets_per_trigger)
    if max_trigger_delay:
        opts["maxTriggerDelay"] = max_trigger_delay
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Unbounded read from a broker; needs Spark's Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**options).load()


def scan_columns(records: DataFrame) -> DataFrame:
    """Records as ``topic, partition, offset, timestamp, message``; keys are ignored."""
    return records.select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("message")
    )
