import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from streamledger.plans.apply import apply_batch, decoded_batch
from streamledger.sources.records import RECORDS_TABLE, kafka_source_options, read_records, table_path
from streamledger.sources.store import BatchStore
from streamledger.streaming import ingest


def test_kafka_options_subscribe_both_topics_and_cap_batches():
    opts = kafka_source_options("broker:9092", ["LogIn", "LogOut"], max_offsets_per_trigger=100,
                                min_offsets_per_trigger=10, max_trigger_delay="15s", min_partitions=16)
    assert opts["subscribe"] == "LogIn,LogOut"
    assert opts["startingOffsets"] == "earliest"
    assert (opts["maxOffsetsPerTrigger"], opts["minOffsetsPerTrigger"], opts["maxTriggerDelay"]) == ("100", "10", "15s")
    assert opts["minPartitions"] == "16"


def test_broker_batches_start_when_full_or_after_the_delay(spark, monkeypatch):
    started = {}
    monkeypatch.setattr(ingest, "read_kafka_stream", lambda _, options: options)
    monkeypatch.setattr(ingest, "start_ingest", lambda _, stream, *args, **kwargs: started.update(stream, **kwargs))
    ingest.run_service(spark, ingest.IngestSettings("kafka://broker:9092", "unused", parallelism=6))
    assert (started["minOffsetsPerTrigger"], started["maxTriggerDelay"], started["minPartitions"]) == ("100", "15 seconds", "6")
    assert "maxOffsetsPerTrigger" not in started and started["processing_time"] is None
    with pytest.raises(ValueError):
        ingest.record_stream(spark, ingest.IngestSettings("files", "unused", topics=("LogIn",)))


def test_a_committed_batch_is_final(spark, odd, tmp_path):
    records = read_records(spark, table_path(odd, RECORDS_TABLE))
    store = BatchStore(spark, str(tmp_path / "store"))
    apply_batch(store, records, 0, dt.datetime(2026, 3, 8, 12))
    before = {t: sorted(map(str, store.read(t).collect())) for t in ("login", "logout", "dead_letters", "message_ledger")}
    apply_batch(store, records, 0, dt.datetime(2026, 3, 9, 12))
    assert before == {t: sorted(map(str, store.read(t).collect())) for t in before}
    assert {r.insert_date for r in store.read("login").collect()} == {dt.datetime(2026, 3, 8, 12)}


def test_batches_read_and_keep_only_what_their_tables_need(spark, odd):
    records = read_records(spark, table_path(odd, RECORDS_TABLE))
    positions = decoded_batch(records, outputs=())
    assert positions.columns == ["topic", "partition", "offset"]
    plan = positions._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
    assert not {"message", "message_hash"} & set(decoded_batch(records, outputs=("state",)).columns)
    assert {"message", "message_hash", "error"} <= set(decoded_batch(records, outputs=("dead_letters",)).columns)
