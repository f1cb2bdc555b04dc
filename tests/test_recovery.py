"""Session tables rebuilt from the ledger, against a loop over its rows."""

import pytest

from streamledger.plans.maintenance import state_from_ledger
from streamledger.sources.tables import read_table

from reference_decode import decode_one


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_state_from_ledger_equals_a_loop(spark, scale, request, tmp_path):
    folder = request.getfixturevalue(scale)
    rows, failures = [], 0
    for row in read_table(spark, folder, "message_ledger").collect():
        error, session, email, time = decode_one(row.topic, row.message.encode())
        failures += error is not None
        if error is None:
            rows.append((row.insert_date, row.partition, row.offset, row.message_hash.hex(), row.topic, session, email, time))
    want = {}
    for insert_date, _, _, _, topic, session, email, time in sorted(rows, key=lambda row: row[:4]):
        first = want.setdefault((topic, session), [email, time, insert_date, None])
        if time > first[1]:
            first[1], first[3] = time, insert_date if topic == "LogOut" else None
    got = state_from_ledger(spark, folder, str(tmp_path)).collect()
    assert {(r.topic, r.session_id): [r.email, r.time, r.insert_date, r.update_date] for r in got} == want
    assert len(got) == len(want) == len({(r.topic, r.row_id) for r in got})
    assert spark.read.parquet(f"{tmp_path}/undecodable").count() == failures
