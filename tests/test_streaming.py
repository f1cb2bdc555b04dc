import tempfile

from pyspark.sql import functions as F

from streamledger.operators.decode import decode
from streamledger.plans.backfill import session_table_state
from streamledger.sources.records import read_record_stream
from streamledger.sources.store import BatchStore
from streamledger.streaming.ingest import start_ingest

from records import login, logout, records


def _rows(lo, hi):
    # Made-up deliveries, one deliberately truncated payload per chunk.
    out = []
    for i in range(lo, hi):
        out.append(("LogIn", i % 2, i, login(f"e{i % 3}", f"2024-01-01T10:{i:02d}:00Z", f"s{i % 4}"), i))
        out.append(("LogOut", i % 2, i, logout(f"2024-01-01T11:{(59 - i):02d}:00Z", f"s{i % 4}"), i))
    out.append(("LogIn", 0, 1000 + lo, "{oops", lo))
    return out


def _state(store):
    return sorted(tuple(r) for r in session_table_state(store).collect())


def test_restart_from_checkpoint_matches_one_clean_run(spark):
    source = tempfile.mkdtemp(prefix="run-src-")
    records(spark, _rows(0, 20)).coalesce(1).write.mode("append").parquet(source)
    root = tempfile.mkdtemp(prefix="run-stream-")
    store = BatchStore(spark, root)
    stream = read_record_stream(spark, source, 1)
    start_ingest(spark, stream, store, f"{root}/_checkpoint").awaitTermination()
    first = store.last_committed()
    # More records arrive, some redelivered; the query restarts from its checkpoint.
    records(spark, _rows(15, 40)).coalesce(1).write.mode("append").parquet(source)
    start_ingest(spark, read_record_stream(spark, source, 1), store, f"{root}/_checkpoint").awaitTermination()
    assert store.last_committed() > first

    clean_root = tempfile.mkdtemp(prefix="run-clean-")
    clean = BatchStore(spark, clean_root)
    start_ingest(spark, read_record_stream(spark, source, 10), clean, f"{clean_root}/_checkpoint").awaitTermination()
    assert _state(store) == _state(clean)
    assert store.read("dead_letters").count() == clean.read("dead_letters").count() == 2
    ledger = store.read("message_ledger").select("topic", "partition", "offset", "message_hash").distinct().count()
    assert ledger == store.read("message_ledger").count()


def test_published_records_decode_back_to_their_rows(spark, sf001):
    from streamledger.plans.maintenance import topic_publish
    from streamledger.sources.tables import read_table

    published = topic_publish(spark, sf001)
    as_records = published.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), F.col("row_id").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    d = decode(as_records)
    login_rows = read_table(spark, sf001, "login_sessions").where(
        (F.length("session_id") <= 50) & (F.length("email") <= 100)
    )
    got = d.where("topic = 'LogIn'").join(login_rows.select(F.col("login_id").alias("offset"), F.col("email").alias("e"),
                                                           F.col("time").alias("t"), F.col("session_id").alias("s")), "offset")
    assert got.where("error is not null").count() == 0
    assert got.where("email <=> e and time <=> t and session_id <=> s").count() == login_rows.count()


def test_streaming_dead_letters_store_each_failure_once(spark, odd):
    from compare import assert_same, duck
    from streamledger.plans.sql import over_decoded
    from streamledger.streaming.ingest import dead_letter_stream

    got = dead_letter_stream(spark, odd)
    assert got.select("error_id").distinct().count() == got.count()
    want = over_decoded(
        'SELECT DISTINCT topic, "partition", "offset", message, message_hash, error FROM decoded WHERE error IS NOT NULL'
    )
    assert_same(got.drop("error_id"), duck(odd), want)
