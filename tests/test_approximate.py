"""Approximate reports checked against exact values within their stated error bounds."""

import math

import pytest

from streamledger.plans import reports
from streamledger.plans.sql import over_decoded

from compare import duck


def _exact(con, sql):
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_sessions_within_five_percent(spark, scale, request):
    folder = request.getfixturevalue(scale)
    con = duck(folder)
    exact = {
        (t, h.replace(tzinfo=None)): (n, r)
        for t, h, n, r in _exact(con, over_decoded("""
        SELECT topic, make_timestamp(epoch_us("timestamp") - ((epoch_us("timestamp") % 3600000000) + 3600000000) % 3600000000),
               count(DISTINCT session_id), count(*)
        FROM valid_records GROUP BY ALL"""))
    }
    got = reports.approx_distinct_sessions_hourly(spark, folder).collect()
    assert len(got) == len(exact)
    for row in got:
        n, records = exact[(row.topic, row.hour)]
        assert row.records == records
        assert abs(row.approx_sessions - n) <= 0.05 * n


def _rank_ok(values, value, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < value) + 1
    hi = sum(1 for v in values if v <= value)
    return lo - tolerance * n <= target <= hi + tolerance * n


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_lag_percentiles_within_one_percent_rank(spark, scale, request):
    folder = request.getfixturevalue(scale)
    con = duck(folder)
    lags = {}
    for topic, lag in _exact(con, over_decoded("""
        SELECT topic, (epoch_us("timestamp") - event_micros) / 1000000.0 FROM valid_records""")):
        lags.setdefault(topic, []).append(lag)
    for row in reports.event_lag_percentiles(spark, folder).collect():
        values = lags[row.topic]
        assert row.records == len(values)
        assert abs(row.max_s - max(values)) < 1e-6
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_flush_percentiles_within_one_percent_rank(spark, scale, request):
    folder = request.getfixturevalue(scale)
    con = duck(folder)
    pattern = r"^(\w+): (\d+) rows has been inserted, \[(.*)\], (\d+) ms$"
    groups = {}
    for host, handler, n, ms in _exact(con, f"""
        SELECT host, regexp_extract(message, '{pattern}', 1), CAST(regexp_extract(message, '{pattern}', 2) AS BIGINT),
               CAST(regexp_extract(message, '{pattern}', 4) AS BIGINT)
        FROM consumer_log WHERE regexp_matches(message, '{pattern}')"""):
        groups.setdefault((host, handler), []).append((n, ms))
    got = reports.flush_latency_percentiles(spark, folder).collect()
    assert len(got) == len(groups)
    for row in got:
        items = groups[(row.host, row.handler)]
        ms = [m for _, m in items]
        assert (row.flushes, row.rows, row.max_ms) == (len(items), sum(n for n, _ in items), max(ms))
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(ms, v, q)
