"""Small record sets built by the tests; every payload is made up for the test."""

from __future__ import annotations

import datetime as dt

from streamledger.sources.records import RECORD_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def login(email: str, time: str, session: str = "s1") -> str:
    return '{"Email":"%s","Time":"%s","SessionId":"%s"}' % (email, time, session)


def logout(time: str, session: str = "s1") -> str:
    return '{"SessionId":"%s","Time":"%s"}' % (session, time)


def records(spark, rows):
    """``rows``: (topic, partition, offset, payload or None[, arrival seconds])."""
    data = []
    for r in rows:
        topic, partition, offset, value = r[:4]
        seconds = r[4] if len(r) > 4 else offset
        data.append((None, None if value is None else value.encode("utf-8"), topic, partition, offset,
                     BASE + dt.timedelta(seconds=seconds), 0))
    return spark.createDataFrame(data, RECORD_SCHEMA)
