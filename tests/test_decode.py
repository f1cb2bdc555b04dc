import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from streamledger.operators.decode import decode
from streamledger.sources.records import RECORD_SCHEMA, read_records

from reference_decode import decode_rows

T10 = '"2024-01-01T10:00:00Z"'


def _records(spark, rows):
    data = [(None, v if v is None else v.encode("utf-8"), t, 0, i, dt.datetime(2024, 1, 1), 0)
            for i, (t, v) in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


# Hand-written decode cases, made up for the test, some deliberately corrupted:
# (topic, payload, expected code).
CASES = [
    ("LogOut", '{"SessionId":"a","Time":' + T10 + "}", None),
    ("LogOut", '{"SessionId":"a","Time":' + T10 + ',"Extra":1}', None),
    ("LogOut", '{"SessionId":"","Time":' + T10 + "}", None),
    ("LogOut", '{"SessionId":"' + "x" * 50 + '","Time":' + T10 + "}", None),
    ("LogOut", '{\n  "SessionId": "a",\n  "Time": ' + T10 + "\n}", None),
    ("Other", '{"SessionId":"a","Time":' + T10 + "}", "unknown_topic"),
    ("logout", '{"SessionId":"a","Time":' + T10 + "}", "unknown_topic"),
    ("LogOut", None, "null_value"),
    ("LogOut", "", "malformed_json"),
    ("LogOut", '{"SessionId":"a","Time":' + T10, "malformed_json"),
    ("LogOut", "{'SessionId':'a','Time':" + T10 + "}", "malformed_json"),
    ("LogOut", '{"SessionId":"a","Time":' + T10 + ",}", "malformed_json"),
    ("LogOut", '{"SessionId":"a","Time":' + T10 + "} x", "malformed_json"),
    ("LogOut", '{"SessionId":"a","SessionId":"b","Time":' + T10 + "}", "malformed_json"),
    ("LogOut", "null", "json_null"),
    ("LogOut", "[]", "not_object"),
    ("LogOut", "42", "not_object"),
    ("LogOut", '{"SessionId":5,"Time":' + T10 + "}", "bad_type"),
    ("LogOut", '{"SessionId":"a","Time":null}', "bad_type"),
    ("LogOut", '{"SessionId":"a","Time":5}', "bad_type"),
    ("LogIn", '{"Email":["x"],"SessionId":"a","Time":' + T10 + "}", "bad_type"),
    ("LogOut", '{"SessionId":"a","Time":"now"}', "bad_time"),
    ("LogOut", '{"SessionId":"a","Time":"2024"}', "bad_time"),
    ("LogOut", '{"SessionId":"a","Time":"2024-01-01 10:00:00"}', "bad_time"),
    ("LogOut", '{"SessionId":"a","Time":"2024-02-30T00:00:00"}', "bad_time"),
    ("LogOut", '{"SessionId":"a","Time":"2024-01-01T25:00:00"}', "bad_time"),
    ("LogOut", "{}", "missing_field"),
    ("LogOut", '{"sessionid":"a","Time":' + T10 + "}", "missing_field"),
    ("LogOut", '{"SessionId":null,"Time":' + T10 + "}", "missing_field"),
    ("LogIn", '{"SessionId":"a","Time":' + T10 + "}", "missing_field"),
    ("LogOut", '{"SessionId":"' + "x" * 51 + '","Time":' + T10 + "}", "too_long"),
    ("LogIn", '{"Email":"' + "e" * 101 + '","SessionId":"a","Time":' + T10 + "}", "too_long"),
    ("LogOut", '{"SessionId":"a","Time":"1752-12-31T00:00:00"}', "time_out_of_range"),
    ("LogOut", '{"SessionId":"a","Time":"9999-12-31T23:59:59.999"}', "time_out_of_range"),
    ("LogOut", '{"SessionId":"a","Time":"1753-01-01"}', None),
]


def test_hand_written_cases(spark):
    out = decode(_records(spark, [(t, v) for t, v, _ in CASES])).orderBy("offset").collect()
    got = [r.error for r in out]
    assert got == [c for _, _, c in CASES]


# Rounding cases: event-time text and the stored UTC time.
TIMES = [
    ("2024-01-01T10:00:00.001Z", dt.datetime(2024, 1, 1, 10, 0, 0, 0)),
    ("2024-01-01T10:00:00.002Z", dt.datetime(2024, 1, 1, 10, 0, 0, 3000)),
    ("2024-01-01T10:00:00.005Z", dt.datetime(2024, 1, 1, 10, 0, 0, 7000)),
    ("2024-01-01T10:00:00.995Z", dt.datetime(2024, 1, 1, 10, 0, 0, 997000)),
    ("2024-01-01T23:59:59.999Z", dt.datetime(2024, 1, 2, 0, 0, 0, 0)),
    ("2024-01-01T10:00:00.1234567+03:00", dt.datetime(2024, 1, 1, 7, 0, 0, 123000)),
    ("2024-01-01", dt.datetime(2024, 1, 1)),
    ("2024-01-01T10:00", dt.datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01T10:00-05:00", dt.datetime(2024, 1, 1, 15, 0)),
]


def test_stored_time_rounding(spark):
    rows = [("LogOut", '{"SessionId":"a","Time":"' + t + '"}') for t, _ in TIMES]
    out = decode(_records(spark, rows)).orderBy("offset").collect()
    assert [r.error for r in out] == [None] * len(TIMES)
    assert [r.time for r in out] == [want for _, want in TIMES]


def _python_decode(path):
    table = pq.read_table(path, columns=["topic", "partition", "offset", "value"]).to_pylist()
    return decode_rows([(r["topic"], r["partition"], r["offset"], r["value"]) for r in table])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_record_at_a_time_decoder(spark, scale, request):
    folder = request.getfixturevalue(scale)
    path = f"{folder}/topic_records.parquet"
    spark_rows = decode(read_records(spark, path)).select(
        "topic", "partition", "offset", "message", "message_hash", "error", "session_id", "email", "time"
    ).collect()
    got = Counter(tuple(r) for r in spark_rows)
    want = Counter(_python_decode(path))
    assert got - want == Counter()
    assert want - got == Counter()
