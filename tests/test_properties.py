import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamledger.plans.backfill import apply_in_batches, session_table_state
from streamledger.sources.store import BatchStore

from records import login, logout, records

# Made-up deliveries: a few sessions, times and broken payloads. Each session stays in one
# partition, the condition under which first-record values do not depend on batching.
delivery = st.tuples(
    st.sampled_from(["LogIn", "LogOut"]),
    st.integers(0, 3),
    st.integers(0, 59),
    st.sampled_from(["ok", "ok", "ok", "broken", "null"]),
)


def _rows(items):
    rows, next_offset = [], {}
    for topic, session, minute, kind in items:
        partition = session % 3
        offset = next_offset.get((topic, partition), 0)
        next_offset[(topic, partition)] = offset + 1
        time = f"2024-01-01T10:{minute:02d}:00.00{minute % 10}Z"
        if kind == "broken":
            payload = "{"
        elif kind == "null":
            payload = None
        elif topic == "LogIn":
            payload = login(f"e{minute % 3}", time, f"s{session}")
        else:
            payload = logout(time, f"s{session}")
        rows.append((topic, partition, offset, payload, len(rows)))
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=5, max_size=30), st.lists(st.integers(0, 30), max_size=3))
def test_any_ordered_split_gives_the_same_state(spark, items, cuts):
    rows = _rows(items)
    cuts = sorted(set(c for c in cuts if 0 < c < len(rows)))
    batch_of = [sum(1 for c in cuts if i >= c) for i in range(len(rows))]
    recs = records(spark, rows)
    numbered = recs.withColumn("_i", F.col("timestamp").cast("long") - F.lit(int(1704067200)))
    split = numbered.withColumn(
        "b", F.element_at(F.array(*[F.lit(b) for b in batch_of]), (F.col("_i") + 1).cast("int")).cast("long")
    ).drop("_i")
    one = numbered.drop("_i").withColumn("b", F.lit(0).cast("long"))

    a = apply_in_batches(spark, split, "b", BatchStore(spark, tempfile.mkdtemp(prefix="run-prop-")))
    b = apply_in_batches(spark, one, "b", BatchStore(spark, tempfile.mkdtemp(prefix="run-prop-")))
    assert sorted(tuple(r) for r in session_table_state(a).collect()) == sorted(
        tuple(r) for r in session_table_state(b).collect()
    )
    distinct = recs.select("topic", "partition", "offset", F.sha1(F.coalesce(F.col("value"), F.lit(b"")))).distinct()
    assert a.read("message_ledger").count() + a.read("dead_letters").count() == distinct.count()
