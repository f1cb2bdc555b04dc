"""Topics that flush on their own when full or late, and batches that fail half-way."""

import datetime as dt
import threading

import pytest

from streamledger.plans import apply
from streamledger.plans.backfill import session_table_state
from streamledger.plans.reports import offset_high_water
from streamledger.sources.records import read_record_stream, read_records
from streamledger.sources.store import BatchStore
from streamledger.spec import SESSION_SPECS
from streamledger.streaming.flushing import TopicIngest, flush_report, live_flush_report, run_topics, topic_stores
from streamledger.streaming.ingest import session_stream_ingest

from records import login, logout, records

TABLES = ("login", "logout", "dead_letters", "message_ledger", "offsets")


def state(*stores):
    return sorted(str(row) for store in stores for row in session_table_state(store).collect())


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Six files of ten made-up logins and logouts each, with one deliberately broken payload a file."""
    folder = str(tmp_path_factory.mktemp("records"))
    for n in range(6):
        rows = [("LogIn", i % 2, i, login(f"e{i}", f"2024-01-01T10:{i:02d}:00Z", f"s{i % 7}")) for i in range(10 * n, 10 * n + 9)]
        rows += [("LogOut", 0, i, logout(f"2024-01-01T11:{i:02d}:00Z", f"s{i % 7}")) for i in range(10 * n, 10 * n + 10)]
        records(spark, [*rows, ("LogIn", 1, 10 * n + 9, "{oops")]).coalesce(1).write.mode("append").parquet(folder)
    return folder


def topics(spark, folder, **settings):
    return {topic: TopicIngest(store, next(s for s in SESSION_SPECS if s.topic == topic), **settings)
            for topic, store in topic_stores(spark, str(folder)).items()}


def test_flush_log_accounts_for_every_record(spark, odd, tmp_path):
    got = {(r.topic, r.partition): r for r in live_flush_report(spark, odd, output_dir=str(tmp_path)).collect()}
    want = {(r.topic, r.partition): r for r in offset_high_water(spark, odd).collect() if r.topic in ("LogIn", "LogOut")}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert (row.received, row.failed, row.next_offset) == (want[key].deliveries, want[key].failed, want[key].next_offset)
        assert 1 <= row.flushes <= row.received and row.busy_ms > 0
    together = session_stream_ingest(spark, odd, str(tmp_path / "one"))
    assert state(*topic_stores(spark, str(tmp_path)).values()) == sorted(map(str, together.collect()))


@pytest.mark.parametrize(("size", "delay", "flushed"), [(25, 1e9, [30, 30]), (40, 1e9, [40, 20]), (1000, 1e9, [60]), (1000, 0, [10] * 6)])
def test_batches_wait_until_full_or_late(spark, source, tmp_path, size, delay, flushed):
    topic = topics(spark, tmp_path, size=size, delay=delay)["LogOut"]
    topic.run(read_record_stream(spark, source, 1))
    log = topic.store.read("flushes").orderBy("batch_id").collect()
    assert [row.received for row in log] == flushed
    assert all(row.ms >= 0 for row in log)


def test_a_stalled_topic_holds_no_other_back(spark, source, tmp_path, monkeypatch):
    own = topics(spark, tmp_path)
    other_done, seen = threading.Event(), []
    run, flush = own["LogOut"].run, own["LogIn"].apply

    def run_and_tell(*args):
        run(*args)
        other_done.set()

    def stalled(*args):
        assert other_done.wait(120)
        seen.append(own["LogOut"].store.last_committed())
        flush(*args)

    monkeypatch.setattr(own["LogOut"], "run", run_and_tell)
    monkeypatch.setattr(own["LogIn"], "apply", stalled)
    run_topics(list(own.values()), read_record_stream(spark, source))
    assert seen == [0] and own["LogIn"].store.last_committed() == 0


def test_a_restart_counts_no_record_twice(spark, source, tmp_path, monkeypatch):
    stream = read_record_stream(spark, source, 1)
    clean = topics(spark, tmp_path / "clean", size=20)["LogIn"]
    clean.run(stream)
    broken = topics(spark, tmp_path / "broken", size=20)["LogIn"]
    commit, calls = BatchStore.commit, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made up for the test: the commit is lost")
        commit(*args)

    monkeypatch.setattr(BatchStore, "commit", fail_once)
    with pytest.raises(Exception, match="the commit is lost"):
        broken.run(stream)
    again = topics(spark, tmp_path / "broken", size=20)["LogIn"]
    again.run(stream)
    sums = [sorted(tuple(r)[:5] for r in flush_report([t.store]).collect()) for t in (clean, again)]
    assert sums[0] == sums[1] and sum(row[2] for row in sums[0]) == 60
    assert state(again.store) == state(clean.store)


def test_crashes_at_every_write_leave_what_a_clean_run_leaves(spark, source, tmp_path, monkeypatch):
    rows = read_records(spark, source)
    stamp = dt.datetime(2026, 3, 8)

    def run(store):
        apply.apply_batch(store, rows.where("offset < 30"), 0, stamp)
        apply.apply_batch(store, rows.where("offset >= 20"), 1, stamp)

    def contents(store):
        ids = {"login": "login_id", "logout": "logout_id", "dead_letters": "error_id"}
        return {t: sorted(map(str, store.read(t).drop(ids.get(t, "")).collect())) for t in TABLES}

    clean = BatchStore(spark, str(tmp_path / "clean"))
    run(clean)
    store, write, crashed = BatchStore(spark, str(tmp_path / "broken")), BatchStore.write, []

    def crash(own, table, batch_id, frame):
        """Each run gets one write further than the run before."""
        if batch_id == 1 and table not in crashed:
            crashed.append(table)
            raise OSError("made up for the test: the writer is gone")
        write(own, table, batch_id, frame)

    monkeypatch.setattr(BatchStore, "write", crash)
    for _ in ("dead_letters", "login", "logout", "message_ledger", "ids", "offsets"):
        with pytest.raises(OSError):
            run(store)
        # Until the commit, readers see the first batch alone.
        assert store.last_committed() == 0
    assert {row.batch_id for t in TABLES for row in store.read(t).collect()} == {0}
    run(store)
    assert len(crashed) == 6
    assert contents(store) == contents(clean)
