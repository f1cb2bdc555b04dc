"""Rows that the ledger and dead-letter jobs add, against a record-at-a-time decoder."""

import pytest

from streamledger.plans import backfill, reports
from streamledger.sources.records import RECORDS_TABLE, read_records, table_path
from streamledger.sources.tables import read_table
from streamledger.streaming.ingest import stream_ledger_ingest

from reference_decode import decode_rows


def keys(rows):
    return {(r.topic, r.partition, r.offset, r.message_hash) for r in rows}


@pytest.fixture(scope="module")
def expected(spark, odd):
    """Positions and hashes: valid records, failures by code, and what is stored already."""
    source = read_records(spark, table_path(odd, RECORDS_TABLE)).select("topic", "partition", "offset", "value").collect()
    decoded = decode_rows([(r.topic, r.partition, r.offset, None if r.value is None else bytes(r.value)) for r in source])
    valid = {(t, p, o, h) for t, p, o, _, h, error, *_ in decoded if error is None}
    failed = {(t, p, o, h): error for t, p, o, _, h, error, *_ in decoded if error is not None}
    stored = {
        table: {(r.topic, r.partition, r.offset, r.message_hash.hex()) for r in read_table(spark, odd, table).collect()}
        for table in ("message_ledger", "dead_letters")
    }
    return valid, failed, stored


@pytest.mark.parametrize(("job", "topics"), [
    (backfill.ledger_ingest, ("LogIn", "LogOut")), (backfill.login_ledger_merge, ("LogIn",)), (backfill.logout_ledger_merge, ("LogOut",)),
])
def test_absent_payloads_enter_the_ledger_once(spark, odd, expected, job, topics):
    valid, _, stored = expected
    got = job(spark, odd).collect()
    assert keys(got) == {key for key in valid - stored["message_ledger"] if key[0] in topics}
    assert len(got) == len(keys(got))


def test_a_new_ledger_gets_every_valid_payload(spark, odd, expected):
    assert keys(stream_ledger_ingest(spark, odd).collect()) == expected[0]


def test_new_failures_are_appended_once(spark, odd, expected):
    _, failed, stored = expected
    got = backfill.dead_letter_ingest(spark, odd).collect()
    assert keys(got) == failed.keys() - stored["dead_letters"] and len(got) == len(keys(got))
    largest = max(r.error_id for r in read_table(spark, odd, "dead_letters").collect())
    assert min(r.error_id for r in got) > largest and len({r.error_id for r in got}) == len(got)


def test_samples_are_failures_of_their_code(spark, odd, expected):
    got = reports.failure_samples(spark, odd).collect()
    assert all(expected[1][(r.topic, r.partition, r.offset, r.message_hash)] == r.error for r in got)
    assert {(r.topic, r.error) for r in got} == {(key[0], error) for key, error in expected[1].items()}
