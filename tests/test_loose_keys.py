"""Session ids that count as one although their case or trailing blanks differ."""

import pytest

from streamledger.operators.decode import decode_fields, valid
from streamledger.plans.backfill import loose_key_ingest
from streamledger.sources.records import RECORDS_TABLE, read_records, table_path
from streamledger.sources.store import BatchStore
from streamledger.sources.tables import read_table


def merged(spark, folder):
    """The expected rows, from stored rows and valid records one by one."""
    out = {}
    for topic, table, row_id in (("LogIn", "login_sessions", "login_id"), ("LogOut", "logout_sessions", "logout_id")):
        for row in sorted(read_table(spark, folder, table).collect(), key=lambda row: row[row_id]):
            key = (topic, row.session_id.rstrip(" ").lower())
            first = out.setdefault(key, [row.session_id, row.email if topic == "LogIn" else None, row.time, 0])
            first[2], first[3] = max(first[2], row.time), first[3] + 1
    rows = valid(decode_fields(read_records(spark, table_path(folder, RECORDS_TABLE)))).collect()
    for row in sorted(rows, key=lambda row: (row.partition, row.offset, row.timestamp)):
        key = (row.topic, row.session_id.rstrip(" ").lower())
        first = out.setdefault(key, [row.session_id, row.email if row.topic == "LogIn" else None, row.time, 0])
        first[2] = max(first[2], row.time)
    return {(*key, *row) for key, row in out.items()}


@pytest.fixture(scope="module")
def once(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("loose"))
    return folder, {tuple(row) for row in loose_key_ingest(spark, odd, output_dir=folder).collect()}


def test_loose_keys_merge_stored_rows_and_records(spark, odd, once):
    want = merged(spark, odd)
    assert once[1] == want
    assert max(row[-1] for row in want) > 1 and min(row[-1] for row in want) == 0


def test_state_tables_hold_one_row_per_session_and_stay_so(spark, odd, once):
    folder, before = once
    again = {tuple(row) for row in loose_key_ingest(spark, odd, output_dir=folder).collect()}
    assert again == before
    store = BatchStore(spark, folder)
    assert store.read("login").count() + store.read("logout").count() == len(before)
