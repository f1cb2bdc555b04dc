"""Reports checked against plain-Python computations over the record-at-a-time decoder."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from streamledger.plans import reports

from reference_decode import decode_rows


def _decoded(folder):
    table = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
    rows = decode_rows([(r["topic"], r["partition"], r["offset"], r["value"]) for r in table])
    ts = [r["timestamp"].replace(tzinfo=None) if r["timestamp"].tzinfo is None else
          r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None) for r in table]
    return [(*row, t) for row, t in zip(rows, ts)]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, _decoded(folder)


def test_split_valid_invalid(spark, case):
    folder, rows = case
    want = {}
    for topic in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == topic]
        ok = [r for r in mine if r[5] is None]
        bad = [r for r in mine if r[5] is not None]
        want[topic] = (len(mine), len(ok), len(bad), len({(r[1], r[2], r[4]) for r in ok}),
                       len({(r[1], r[2], r[4]) for r in bad}))
    got = {r.topic: (r.deliveries, r.valid_rows, r.failed_rows, r.distinct_valid, r.distinct_failed)
           for r in reports.split_valid_invalid(spark, folder).collect()}
    assert got == want


def test_batch_reduce_sessions(spark, case):
    folder, rows = case
    groups = defaultdict(list)
    for topic, partition, offset, _, _, error, sid, email, time, ts in rows:
        if error is None:
            groups[(topic, sid)].append(((partition, offset, ts), email, time))
    want = {}
    for key, items in groups.items():
        first = min(items, key=lambda x: x[0])
        want[key] = (first[1] if key[0] == "LogIn" else None, first[2], max(i[2] for i in items), len(items))
    got = {(r.topic, r.session_id): (r.first_email, r.first_time, r.max_time, r.records)
           for r in reports.batch_reduce_sessions(spark, folder).collect()}
    assert got == want


def test_top_sessions(spark, case):
    folder, rows = case
    counts = Counter((r[0], r[6]) for r in rows if r[5] is None)
    emails = defaultdict(set)
    for r in rows:
        if r[5] is None and r[0] == "LogIn":
            emails[r[6]].add(r[7])
    totals = Counter(r[0] for r in rows if r[5] is None)
    want = []
    for topic in totals:
        ranked = sorted(((n, s) for (t, s), n in counts.items() if t == topic), key=lambda x: (-x[0], x[1]))[:20]
        for i, (n, s) in enumerate(ranked, 1):
            want.append((topic, i, s, n, round(n / totals[topic], 9), len(emails[s]) if topic == "LogIn" else 0))
    got = [(r.topic, r.rank, r.session_id, r.records, round(r.share, 9), r.distinct_emails)
           for r in reports.top_sessions(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_decode_error_summary(spark, case):
    folder, rows = case
    totals = Counter(r[0] for r in rows)
    per = defaultdict(list)
    for r in rows:
        if r[5] is not None:
            per[(r[0], r[5])].append((r[1], r[2], r[4]))
    want = {k: (len(v), len(set(v)), round(len(v) / totals[k[0]], 9)) for k, v in per.items()}
    got = {(r.topic, r.error): (r.deliveries, r.positions, round(r.share, 9))
           for r in reports.decode_error_summary(spark, folder).collect()}
    assert got == want


def test_session_activity_daily(spark, case):
    folder, rows = case
    days = defaultdict(lambda: (set(), set(), Counter()))
    for r in rows:
        if r[5] is None:
            ins, outs, n = days[r[8].date()]
            (ins if r[0] == "LogIn" else outs).add(r[6])
            n[r[0]] += 1
    want = {d: (len(i), len(o), len(i & o), n["LogIn"], n["LogOut"]) for d, (i, o, n) in days.items()}
    got = {r.day: (r.login_sessions, r.logout_sessions, r.both, r.login_records, r.logout_records)
           for r in reports.session_activity_daily(spark, folder).collect()}
    assert got == want


def _legacy(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("topic", ["LogIn", "LogOut"])
def test_backfill_upserts_stored_state(spark, case, topic):
    from streamledger.plans import backfill

    folder, rows = case
    stamp = dt.datetime(2030, 1, 1, 0, 0, 0)
    groups = defaultdict(list)
    for t, partition, offset, _, _, error, sid, email, time, ts in rows:
        if error is None and t == topic:
            groups[sid].append(((partition, offset, ts), email, time))
    legacy = _legacy(folder, "login_sessions" if topic == "LogIn" else "logout_sessions")
    id_col = "login_id" if topic == "LogIn" else "logout_id"
    want = Counter()
    stored_keys = {r["session_id"] for r in legacy}
    for r in legacy:
        items = groups.get(r["session_id"])
        time, update = r["time"], r["update_date"]
        if items and max(i[2] for i in items) > time:
            time = max(i[2] for i in items)
            if topic == "LogOut":
                update = stamp
        want[(r[id_col], r.get("email"), time, r["session_id"], r["insert_date"], update)] += 1
    new = Counter()
    for sid, items in groups.items():
        if sid in stored_keys:
            continue
        first = min(items, key=lambda x: x[0])
        top = max(i[2] for i in items)
        update = stamp if topic == "LogOut" and top > first[2] else None
        new[(first[1] if topic == "LogIn" else None, top, sid, stamp, update)] += 1
    fn = backfill.login_ingest if topic == "LogIn" else backfill.logout_ingest
    out = fn(spark, folder, batch_ts=stamp).collect()
    max_old = max(r[id_col] for r in legacy)
    old = Counter((r[id_col], r["email"] if topic == "LogIn" else None, r.time, r.session_id, r.insert_date, r.update_date)
                  for r in out if r[id_col] <= max_old)
    fresh = [r for r in out if r[id_col] > max_old]
    assert old == want
    assert Counter((r["email"] if topic == "LogIn" else None, r.time, r.session_id, r.insert_date, r.update_date)
                   for r in fresh) == new
    assert len({r[id_col] for r in fresh}) == len(fresh)
