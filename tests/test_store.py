"""What a small batch reads of tables that many batches have written."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamledger.operators import positions
from streamledger.plans.apply import apply_batch, compact_when_due
from streamledger.sources.records import RECORDS_TABLE, read_records, table_path
from streamledger.sources.store import BatchStore, bucket_of
from streamledger.sources.tables import read_table
from streamledger.spec import LOGIN

from records import login, records

STAMP = dt.datetime(2026, 3, 8)


def batch(spark, number, session):
    """Two logins of one session at the next offsets, made up for the test."""
    rows = [("LogIn", 0, 2 * number + i, login("a", f"2024-01-01T10:{number:02d}:0{i}Z", session)) for i in range(2)]
    return records(spark, rows)


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def compacted(spark, tmp_path_factory):
    store = BatchStore(spark, str(tmp_path_factory.mktemp("store")))
    for number in range(4):
        apply_batch(store, batch(spark, number, f"s{number}"), number, STAMP, specs=(LOGIN,))
        compact_when_due(store, (LOGIN,), batches=4)
    return store


def test_a_small_batch_reads_only_its_buckets(spark, compacted):
    keys = spark.createDataFrame([("s1",)], "session_id string")
    bucket = keys.select(bucket_of("session_id", 64)).first()[0]
    rows = compacted.current("login", "login_id", keys=keys, key_column="session_id")
    assert [r.session_id for r in rows.collect()] == ["s1"]
    assert "(bucket#" in plan(rows) and f"= {bucket})" in plan(rows).split("PartitionFilters")[1].split("]")[0]


def test_folders_opened_stay_bounded(spark, compacted, monkeypatch):
    assert [compacted.snapshot(t) for t in ("login", "ids", "offsets")] == [(3, 64), (3, 1), (3, 1)]
    opened = []
    path = BatchStore.batch_path
    monkeypatch.setattr(BatchStore, "batch_path", lambda own, table, n: opened.append((table, n)) or path(own, table, n))
    apply_batch(compacted, batch(spark, 4, "s1"), 4, STAMP, specs=(LOGIN,))
    # Nothing of the four batches before is opened, of the ledger neither.
    assert {n for _, n in opened} == {4}
    assert {r.session_id: r.time.minute for r in compacted.current("login", "login_id").collect()} == {
        "s0": 0, "s1": 4, "s2": 2, "s3": 3,
    }
    assert compacted.read("message_ledger").count() == 10


def test_repeated_offsets_are_looked_up_in_their_batch(spark, compacted):
    again = batch(spark, 2, "s2").unionByName(batch(spark, 8, "s8"))
    ranges = again.groupBy("topic", "partition").agg(F.lit(4).alias("_lo"), F.lit(5).alias("_hi"))
    assert compacted.holding(ranges, 4, 5, before=9) == [2]
    before = compacted.read("message_ledger").count()
    apply_batch(compacted, again, 9, STAMP, specs=(LOGIN,))
    assert compacted.read("message_ledger").count() == before + 2


def test_an_abandoned_batch_stays_invisible(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    apply_batch(store, batch(spark, 0, "s0"), 0, STAMP, specs=(LOGIN,))
    store.write("message_ledger", 1, store.read("message_ledger"))
    apply_batch(store, batch(spark, 2, "s2"), 2, STAMP, specs=(LOGIN,))
    assert store.committed() == [0, 2] and store.read("message_ledger").count() == 4


def test_resuming_does_not_shuffle_the_records(spark, odd, monkeypatch):
    rows = read_records(spark, table_path(odd, RECORDS_TABLE))
    commits = read_table(spark, odd, "offset_commits")
    found = positions.records_from(rows, commits)
    assert "BroadcastHashJoin" in plan(found) and "Exchange hashpartitioning" not in plan(found)
    monkeypatch.setattr(positions.small_side, "__defaults__", (0,))
    assert positions.records_from(rows, commits).count() == found.count()
