"""Jobs that merge records into an earlier run's sessions, against a loop over records."""

import datetime as dt
from collections import defaultdict

import pytest

from streamledger.plans import backfill, reports
from streamledger.sources.records import RECORDS_TABLE, read_records, table_path
from streamledger.sources.tables import read_table
from streamledger.streaming.ingest import ingest_entry

from reference_decode import decode_rows

STAMP = dt.datetime(2030, 1, 1)
TABLES = {"LogIn": ("login_sessions", "login_id"), "LogOut": ("logout_sessions", "logout_id")}


@pytest.fixture(scope="module")
def source(spark, odd):
    """Each record's topic, partition, offset, payload, hash, error, session, email and time, with its arrival."""
    rows = read_records(spark, table_path(odd, RECORDS_TABLE)).collect()
    decoded = decode_rows([(r.topic, r.partition, r.offset, None if r.value is None else bytes(r.value)) for r in rows])
    return [(*d, r.timestamp) for d, r in zip(decoded, rows)]


def merged(stored, records, topic):
    """Rows by id, and (emails it may have, time, stamped) of each new session."""
    own = defaultdict(list)
    for t, partition, offset, _, _, error, session, email, time, arrival in records:
        if t == topic and error is None:
            own[session].append(((partition, offset, arrival), email, time))
    rows = {}
    for r in stored:
        email, update = getattr(r, "email", None), r.update_date
        latest = max((time for _, _, time in own.get(r.session_id, [])), default=None)
        if latest is not None and latest > r.time:
            rows[r[0]] = (r.session_id, email, latest, r.insert_date, STAMP if topic == "LogOut" else update)
        else:
            rows[r[0]] = (r.session_id, email, r.time, r.insert_date, update)
    known, new = {r.session_id for r in stored}, {}
    for session, found in own.items():
        if session not in known:
            start, latest = min(order for order, *_ in found), max(time for *_, time in found)
            first = [(email, time) for order, email, time in found if order == start]
            new[session] = {email for email, _ in first}, latest, topic == "LogOut" and latest > first[0][1]
    return rows, new


def check(got, stored, records, topic):
    """``got``: (id, session, email, time, insert_date, update_date) of the whole new table."""
    rows, new = merged(stored, records, topic)
    assert {r[0]: r[1:] for r in got if r[0] in rows} == rows
    added = [r for r in got if r[0] not in rows]
    assert {r[1] for r in added} == new.keys() and len(added) == len(new)
    for row_id, session, email, time, insert_date, update_date in added:
        emails, latest, stamped = new[session]
        assert email in emails and (time, insert_date, update_date) == (latest, STAMP, STAMP if stamped else None)
        assert row_id > max(rows)


@pytest.mark.parametrize(("topic", "job"), [("LogIn", backfill.login_upsert), ("LogOut", backfill.logout_upsert)])
def test_upserts(spark, odd, source, topic, job):
    table, row_id = TABLES[topic]
    got = [(r[row_id], r.session_id, r.asDict().get("email"), r.time, r.insert_date, r.update_date)
           for r in job(spark, odd, STAMP).collect()]
    check(got, read_table(spark, odd, table).collect(), source, topic)


def test_resuming_merges_only_records_from_the_committed_positions(spark, odd, source):
    latest = {}
    for c in read_table(spark, odd, "offset_commits").where("group_id = 'session-ingest'").collect():
        key = (c.topic, c.partition)
        latest[key] = max(latest.get(key, (c.commit_time, c.offset)), (c.commit_time, c.offset))
    rest = [r for r in source if (r[0], r[1]) not in latest or r[2] >= latest[r[0], r[1]][1]]
    got = backfill.resume_ingest(spark, odd, batch_ts=STAMP).collect()
    for kind, topic in (("login", "LogIn"), ("logout", "LogOut")):
        rows = [(r.row_id, r.session_id, r.email, r.time, r.insert_date, r.update_date) for r in got if r.kind == kind]
        check(rows, read_table(spark, odd, TABLES[topic][0]).collect(), rest, topic)


def test_stamps_and_ids_of_changed_rows(spark, odd, source):
    stamped = backfill.audit_timestamps(spark, odd, STAMP).collect()
    ids = backfill.surrogate_keys(spark, odd).collect()
    for kind, topic in (("login", "LogIn"), ("logout", "LogOut")):
        stored = read_table(spark, odd, TABLES[topic][0]).collect()
        rows, new = merged(stored, source, topic)
        advanced = {r[0] for r in stored if rows[r[0]][2] != r.time}
        own = [r for r in stamped if r.kind == kind]
        assert {r.row_id for r in own if r.row_id in rows} == advanced
        assert {r.session_id for r in own if r.row_id not in rows} == new.keys()
        given = [r for r in ids if r.table == kind]
        assert len({r.row_id for r in given}) == len(given) == len(new)
        assert all(r.row_id > r.previous_max == max(rows) for r in given)


def test_a_batch_reports_its_rows_per_table(spark, odd, source):
    got = {r.table: r.rows for r in backfill.batch_commit(spark, odd, STAMP).collect()}
    for kind, topic in (("login", "LogIn"), ("logout", "LogOut")):
        stored = read_table(spark, odd, TABLES[topic][0]).collect()
        rows, new = merged(stored, source, topic)
        assert got[kind] == len(new) + len({r[0] for r in stored if rows[r[0]][2] != r.time})
    assert got["offsets"] == len({r[:2] for r in source})


def test_the_service_starts_from_nothing(spark, odd, source):
    got = {(r.topic, r.session_id): r.time for r in ingest_entry(spark, odd).collect()}
    assert got == {(t, session): latest for t in TABLES for session, (_, latest, _) in merged([], source, t)[1].items()}


def test_envelopes_and_schemas(spark, odd, source):
    got = sorted(
        (r.topic, r.partition, r.offset, r.message_hash, r.error or "", str(r.item and (r.item.SessionId, r.item.Email, r.item.Time)))
        for r in reports.json_decode(spark, odd).collect()
    )
    assert got == sorted((t, p, o, h, e or "", str(None if e else (s, m, at))) for t, p, o, _, h, e, s, m, at, _ in source)
    specs = {r.topic: (r.spec, r.deliveries) for r in reports.schema_by_topic(spark, odd).collect()}
    topics = [r[0] for r in source]
    assert specs == {t: ({"LogIn": "login", "LogOut": "logout"}.get(t), topics.count(t)) for t in set(topics)}
