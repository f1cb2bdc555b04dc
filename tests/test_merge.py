import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from streamledger.operators.decode import decode_fields, valid
from streamledger.operators.sessions import session_state
from streamledger.plans.apply import apply_batch
from streamledger.plans.backfill import apply_in_batches, offset_ranges, replay_safe_ingest, session_table_state
from streamledger.sources.store import BatchStore

from records import login, logout, records

TS = dt.datetime(2024, 6, 1, 12, 0, 0)


def store(spark):
    return BatchStore(spark, tempfile.mkdtemp(prefix="run-merge-"))


def state(s, table, id_column):
    return {r.session_id: r for r in s.current(table, id_column).collect()}


def t(h, m=0, s=0, ms=0):
    return f"2024-01-01T{h:02d}:{m:02d}:{s:02d}.{ms:03d}Z"


def when(h, m=0, s=0, ms=0):
    return dt.datetime(2024, 1, 1, h, m, s, ms * 1000)


# (stored rows as (email, time), batch rows as (email, time), login result, logout update_date set)
CASES = {
    "new session": ([], [("a", t(10))], ("a", when(10)), False),
    "newer": ([("a", t(10))], [("b", t(11))], ("a", when(11)), True),
    "older or equal": ([("a", t(10))], [("b", t(9)), ("c", t(10))], ("a", when(10)), False),
    "equal after rounding": ([("a", t(10))], [("b", t(10, ms=1))], ("a", when(10)), False),
    "repeated rising": ([], [("a", t(10)), ("b", t(11))], ("a", when(11)), True),
    "repeated falling": ([], [("a", t(11)), ("b", t(10))], ("a", when(11)), False),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_merge_cases(spark, case):
    stored, batch, (email, time), updated = CASES[case]
    s = store(spark)
    offset = 0
    if stored:
        rows = []
        for e, tm in stored:
            rows += [("LogIn", 0, offset, login(e, tm)), ("LogOut", 0, offset, logout(tm))]
            offset += 1
        apply_batch(s, records(spark, rows), 0, TS)
    rows = []
    for e, tm in batch:
        rows += [("LogIn", 0, offset, login(e, tm)), ("LogOut", 0, offset, logout(tm))]
        offset += 1
    apply_batch(s, records(spark, rows), 1, TS + dt.timedelta(hours=1))
    got = state(s, "login", "login_id")["s1"]
    assert (got.email, got.time) == (email, time)
    out = state(s, "logout", "logout_id")["s1"]
    assert out.time == time
    assert (out.update_date is not None) == updated
    assert got.update_date is None


def test_ledger_keeps_each_position_and_payload_once(spark):
    s = store(spark)
    p = login("a", t(10))
    rows = [("LogIn", 0, 0, p), ("LogIn", 0, 0, p), ("LogIn", 0, 0, login("b", t(10))), ("LogIn", 0, 1, p)]
    apply_batch(s, records(spark, rows), 0, TS)
    assert s.read("message_ledger").count() == 3
    apply_batch(s, records(spark, rows), 1, TS)
    assert s.read("message_ledger").count() == 3


def test_dead_letters_once_and_ids_increase(spark):
    s = store(spark)
    # Deliberately broken payloads, made up for the test.
    bad = [("LogIn", 0, 0, "{"), ("LogIn", 0, 0, "{"), ("LogOut", 1, 5, None), ("Other", 0, 0, "{}")]
    apply_batch(s, records(spark, bad), 0, TS)
    first = s.read("dead_letters").collect()
    assert sorted(r.error for r in first) == ["malformed_json", "null_value", "unknown_topic"]
    apply_batch(s, records(spark, bad + [("LogIn", 0, 9, "[]")]), 1, TS)
    rows = s.read("dead_letters").collect()
    assert len(rows) == 4
    assert min(r.error_id for r in rows if r.batch_id == 1) > max(r.error_id for r in first)
    assert len({r.error_id for r in rows}) == 4


def test_rerun_of_a_failed_batch_writes_the_same_rows(spark):
    s = store(spark)
    rows = records(spark, [("LogIn", 0, i, login(f"e{i}", t(10, i), f"s{i % 3}")) for i in range(9)])
    apply_batch(s, rows, 0, TS)
    before = sorted(tuple(r) for r in s.current("login", "login_id").collect())
    apply_batch(s, rows, 0, TS)
    after = sorted(tuple(r) for r in s.current("login", "login_id").collect())
    assert before == after


def test_uncommitted_batch_is_invisible(spark):
    s = store(spark)
    rows = records(spark, [("LogIn", 0, 0, login("a", t(10)))])
    apply_batch(s, rows, 0, TS)
    s.write("login", 1, s.current("login", "login_id").withColumn("time", F.lit(when(23))))
    assert state(s, "login", "login_id")["s1"].time == when(10)


def _mixed(spark):
    rows = []
    for i in range(60):
        session = f"s{i % 7}"
        minute = (i * 37) % 50
        rows.append(("LogIn", i % 3, i, login(f"e{i % 4}", t(10, minute), session), i))
        rows.append(("LogOut", i % 2, i, logout(t(11, minute), session), i))
    rows.append(("LogIn", 0, 99, "{bad", 99))
    return records(spark, rows).withColumn("b", F.floor(F.col("offset") / 10).cast("long"))


def test_batch_by_batch_equals_one_ordered_pass(spark):
    recs = _mixed(spark)
    s = apply_in_batches(spark, recs, "b", store(spark))
    step = sorted(tuple(r) for r in session_table_state(s).collect())
    v = valid(decode_fields(recs, keep=("b",)))
    closed = session_state(v.select("topic", "b", "partition", "offset", "timestamp", "session_id", "email", "time"), ("b",))
    want = sorted(tuple(r) for r in closed.select("topic", "session_id", "email", "time", "updated").collect())
    assert step == want


def test_reapplying_a_batch_changes_nothing(spark):
    recs = _mixed(spark)
    s = store(spark)
    apply_batch(s, recs, 0, TS, order_prefix=("b",), keep=("b",))
    apply_batch(s, recs, 1, TS, order_prefix=("b",), keep=("b",))
    for table in ("login", "logout", "message_ledger", "dead_letters"):
        assert s.read(table).where(F.col("batch_id") == 1).count() == 0


def test_compacted_state_reads_the_same(spark):
    recs = _mixed(spark)
    s = apply_in_batches(spark, recs, "b", store(spark))
    before = sorted(tuple(r) for r in session_table_state(s).collect())
    versions = s.read("login").count()
    s.compact("login", "login_id")
    s.compact("logout", "logout_id")
    assert sorted(tuple(r) for r in session_table_state(s).collect()) == before
    assert s.read("login").count() <= versions
    more = records(spark, [("LogIn", 0, 500, login("late", t(23), "s1"), 500)]).withColumn("b", F.lit(99).cast("long"))
    apply_batch(s, more, s.last_committed() + 1, TS, keep=("b",), order_prefix=("b",))
    after = {r.session_id: r for r in s.current("login", "login_id").collect()}
    assert after["s1"].time == when(23)


def test_ranges_delivered_twice_write_nothing_the_second_time(spark, odd, tmp_path):
    replay_safe_ingest(spark, odd, batches_at_once=30, output_dir=str(tmp_path))
    store = BatchStore(spark, str(tmp_path))
    assert store.committed() == [0, 1, 2, 3]
    for table in ("login", "logout", "message_ledger", "dead_letters"):
        assert {row.batch_id for row in store.read(table).select("batch_id").distinct().collect()} == {0, 2}


def test_number_of_ranges_does_not_grow_with_the_offsets(spark):
    recs = records(spark, [("LogIn", i % 2, 1000 * i + 7, None) for i in range(40)])
    ranges = [sorted(r.offset for r in part.select("offset").collect()) for part in offset_ranges(recs, 100, unit=10, most=4)]
    assert len(ranges) == 4
    assert [offset for part in ranges for offset in part] == [1000 * i + 7 for i in range(40)]
    assert all(9 <= len(part) <= 11 for part in ranges)


def test_a_range_holds_whole_batches(spark):
    recs = records(spark, [("LogIn", 0, i, None) for i in range(95)])
    ranges = [{r.offset // 10 for r in part.select("offset").collect()} for part in offset_ranges(recs, 10, unit=10, most=4)]
    assert len(ranges) == 4 and sorted(b for part in ranges for b in part) == list(range(10))


def test_records_of_all_batches_are_built_once(spark, tmp_path):
    recs = _mixed(spark).where(F.col("b") < 4).coalesce(1)

    def noted(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        yield from batches

    s = apply_in_batches(spark, recs.mapInArrow(noted, recs.schema), "b", store(spark))
    assert s.committed() == [0, 1, 2, 3]
    assert len(list(tmp_path.iterdir())) == 1
