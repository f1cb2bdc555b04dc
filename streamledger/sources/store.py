"""Tables written batch by batch under one folder, applied all-or-nothing per batch.

Each table keeps one folder per batch, ``<root>/<table>/thousand=<n // 1000>/batch_id=<n>``;
a batch overwrites only its own folders, so rerunning a failed batch is idempotent. The
commit log (``offsets``) is written last: a batch counts once its commit entry exists, and
readers open no other folder. State tables hold the rows a batch inserted or advanced; the
current row of an id is its latest version. A table may start from a read-only base table
(an earlier run's output), which counts as batch ``-1``.

What a small batch costs does not grow with the number of batches. Compacted tables are
read from one snapshot and the batches since, state snapshots only in the buckets that hold
the batch's keys, and tables with positions only in the batches that hold the same offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamledger.sources.records import RECORD_SCHEMA
from streamledger.sources.tables import (
    DEAD_LETTER_SCHEMA,
    FLUSHES_SCHEMA,
    LEDGER_SCHEMA,
    LOGIN_SCHEMA,
    LOGOUT_SCHEMA,
    OFFSETS_SCHEMA,
)

BATCH = "batch_id"
OFFSETS = "offsets"
SNAPSHOT = "__snapshot"
#: Folder level that keeps listings short however many batches there were.
THOUSAND = "thousand"
#: Key buckets of a state snapshot.
BUCKETS = 64

IDS_SCHEMA = T.StructType([T.StructField("table", T.StringType()), T.StructField("max_id", T.LongType())])

SCHEMAS = {
    "ids": IDS_SCHEMA,
    "dead_letters": DEAD_LETTER_SCHEMA,
    "message_ledger": LEDGER_SCHEMA,
    "login": LOGIN_SCHEMA,
    "logout": LOGOUT_SCHEMA,
    OFFSETS: OFFSETS_SCHEMA,
    "flushes": FLUSHES_SCHEMA,
    "waiting": RECORD_SCHEMA,
}


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def bucket_of(key_column: str, buckets: int) -> Column:
    """The snapshot bucket that holds a key."""
    return F.pmod(F.xxhash64(key_column), F.lit(buckets)).cast("int")


class BatchStore:
    """A folder of batch-partitioned tables with an all-or-nothing commit per batch."""

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None,
                 schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self.schemas = {**SCHEMAS, **(schemas or {})}
        # A commit is final, so each is looked up once.
        self._committed: set[int] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: int) -> str:
        """Folder of one batch's rows of a table."""
        return f"{self.path(table)}/{THOUSAND}={batch_id // 1000}/{BATCH}={batch_id}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _numbers(self, folder: str, name: str) -> list[int]:
        """Numbers of the folders ``<name>=<n>`` in a folder, in order."""
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        found = [status.getPath().getName().partition("=") for status in fs.listStatus(p)]
        return sorted(int(number) for start, _, number in found if start == name)

    def _finished(self, folder: str) -> bool:
        fs, p = self._fs(f"{folder}/_SUCCESS")
        return fs.exists(p)

    def _batch_ids(self, table: str, after: int = -1) -> list[int]:
        """Batches above ``after`` with a folder of the table, finished or not, in order."""
        thousands = [n for n in self._numbers(self.path(table), THOUSAND) if n >= after // 1000]
        numbers = [n for t in thousands for n in self._numbers(f"{self.path(table)}/{THOUSAND}={t}", BATCH)]
        return [n for n in numbers if n > after]

    def is_committed(self, batch_id: int) -> bool:
        """Whether the batch's commit entry is written."""
        if batch_id not in self._committed and self._finished(self.batch_path(OFFSETS, batch_id)):
            self._committed.add(batch_id)
        return batch_id in self._committed

    def committed(self, after: int = -1) -> list[int]:
        """Batches above ``after`` whose commit entry is written, in order."""
        return [n for n in self._batch_ids(OFFSETS, after) if self.is_committed(n)]

    def last_committed(self) -> int:
        """The latest committed batch, or -1."""
        for thousand in reversed(self._numbers(self.path(OFFSETS), THOUSAND)):
            for batch_id in reversed(self._numbers(f"{self.path(OFFSETS)}/{THOUSAND}={thousand}", BATCH)):
                if self.is_committed(batch_id):
                    return batch_id
        return -1

    def snapshot(self, table: str, before: int | None = None) -> tuple[int, int] | None:
        """Last batch and number of buckets of the newest snapshot that a reader of batches below ``before`` can use."""
        folder = f"{self.path(table)}{SNAPSHOT}"
        for upto in reversed(self._numbers(folder, "upto")):
            if before is None or upto < before:
                for buckets in self._numbers(f"{folder}/upto={upto}", "buckets"):
                    if self._finished(f"{folder}/upto={upto}/buckets={buckets}"):
                        return upto, buckets
        return None

    def read(self, table: str, before: int | None = None, keys: DataFrame | None = None,
             key_column: str | None = None, batches: Collection[int] | None = None) -> DataFrame:
        """Rows of the table from the base and from committed batches below ``before``.

        After a compaction, the snapshot replaces the base and the batches it covers. With
        ``keys``, the snapshot is read only in the buckets of their ``key_column``. With
        ``batches``, only those are read beside the base or snapshot.
        """
        schema = _with_batch(self.schemas[table])
        columns = schema.fieldNames()
        parts: list[DataFrame] = []
        after = -1
        found = self.snapshot(table, before)
        base = self.bases.get(table)
        if found is not None:
            after, buckets = found
            rows = self.spark.read.schema(schema).parquet(f"{self.path(table)}{SNAPSHOT}/upto={after}/buckets={buckets}")
            if keys is not None and buckets > 1:
                # At most one number per bucket.
                wanted = [r[0] for r in keys.select(bucket_of(key_column, buckets)).distinct().collect()]
                rows = rows.where(F.col("bucket").isin(wanted))
            parts.append(rows.select(*columns))
        elif base:
            parts.append(self.spark.read.schema(self.schemas[table]).parquet(base).withColumn(BATCH, F.lit(-1).cast("long")))
        numbers = self._batch_ids(table, after) if batches is None else [n for n in batches if n > after]
        folders = [self.batch_path(table, n) for n in numbers if (before is None or n < before) and self.is_committed(n)]
        if folders:
            rows = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders)
            parts.append(rows.select(*columns))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self, table: str, id_column: str, before: int | None = None,
                keys: DataFrame | None = None, key_column: str | None = None) -> DataFrame:
        """The latest version of every row id of a state table.

        With ``keys``, only rows whose ``key_column`` is among them are read (a semi
        join before the per-id reduction), which narrows the state to a batch's keys.
        """
        rows = self.read(table, before, keys, key_column)
        if keys is not None:
            rows = rows.join(keys.select(key_column).distinct(), key_column, "left_semi")
        cols = [c for c in rows.columns if c != BATCH]
        latest = rows.groupBy(id_column).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row"))
        return latest.select("_row.*")

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """The rows one batch wrote to a table, committed or not."""
        return self.spark.read.schema(self.schemas[table]).parquet(self.batch_path(table, batch_id))

    def uncommitted(self, table: str) -> list[int]:
        """Batches written to a table after the last commit, in order."""
        later = self._batch_ids(table, self.last_committed())
        return [batch_id for batch_id in later if self._finished(self.batch_path(table, batch_id))]

    def write(self, table: str, batch_id: int, rows: DataFrame) -> None:
        """Write (or rewrite, on a rerun) one batch's rows of a table."""
        schema = self.schemas[table]
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(
            self.batch_path(table, batch_id)
        )

    def commit(self, batch_id: int, offsets: DataFrame) -> None:
        """Write the batch's commit entry; only now do its rows become visible."""
        self.write(OFFSETS, batch_id, offsets)

    def compact(self, table: str, id_column: str | None = None, reduce: Callable[[DataFrame], DataFrame] | None = None,
                key_column: str | None = None, buckets: int = BUCKETS) -> int:
        """Write the latest version of every row id up to the last committed batch as a snapshot.

        Without ``id_column``, all rows are kept. With ``key_column``, the snapshot is laid out
        in buckets of that key. Readers then start from the snapshot instead of the base and
        every covered batch; the batch folders stay in place and are simply no longer read.
        Returns the batch the snapshot covers.
        """
        upto = self.last_committed()
        done = self.snapshot(table)
        if done is not None and done[0] == upto:
            return upto
        cols = [f.name for f in self.schemas[table].fields]
        rows = self.read(table)
        if id_column:
            latest = rows.groupBy(id_column).agg(F.max_by(F.struct(*cols, BATCH), F.col(BATCH)).alias("_row"))
            rows = latest.select("_row.*")
        rows = (reduce(rows) if reduce else rows).select(*cols, BATCH)
        folder = f"{self.path(table)}{SNAPSHOT}/upto={upto}"
        if key_column:
            rows = rows.withColumn("bucket", bucket_of(key_column, buckets)).repartition("bucket")
            rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/buckets={buckets}")
        else:
            rows.write.mode("overwrite").parquet(f"{folder}/buckets=1")
        return upto

    def holding(self, ranges: DataFrame, low: int, high: int, before: int) -> list[int]:
        """Committed batches below ``before`` that may hold offsets of ``ranges(topic, partition, _lo, _hi)``.

        ``low`` and ``high`` bound all ranges. New records are above every earlier batch's,
        so the list is empty unless some were delivered before.
        """
        log = self.read(OFFSETS, before).where((F.col("next_offset") > low) & (F.col("first_offset") <= high))
        near = log.join(ranges, ["topic", "partition"]).where(
            (F.col("next_offset") > F.col("_lo")) & (F.col("first_offset") <= F.col("_hi"))
        )
        return sorted(row[0] for row in near.select(BATCH).distinct().collect())

    def positions(self) -> DataFrame:
        """Committed position per partition: the largest next offset committed."""
        return self.read(OFFSETS).groupBy("group_id", "topic", "partition").agg(
            F.max("next_offset").alias("next_offset")
        )
