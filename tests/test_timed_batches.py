"""Flushes of stored records against a plain loop over them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamledger.operators.timed_batches import assign_timed_batches, timed_batches
from streamledger.sources.records import RECORDS_TABLE, read_records, table_path

from records import records


def flushed(rows, size, delay):
    """Batch numbers of (topic, timestamp, partition, offset) rows, one record after another."""
    out, open_since, held, number = [], {}, {}, {}
    for row in sorted(rows):
        topic, at = row[:2]
        if topic in open_since and at >= open_since[topic] + delay:
            del open_since[topic]
            number[topic] += 1
        if topic not in open_since:
            open_since[topic], held[topic] = at, 0
            number.setdefault(topic, 0)
        out.append((*row, number[topic]))
        held[topic] += 1
        if held[topic] == size:
            del open_since[topic]
            number[topic] += 1
    return out


@pytest.mark.parametrize(("size", "block"), [(1, 9), (4, 16), (4, 7), (5, 64), (100, 1000)])
def test_batches_equal_a_loop_over_the_records(spark, size, block):
    draw = random.Random(size * block)
    clock, made = 0, []
    for i in range(400):
        clock += draw.choice((0, 0, 1, 1, 2, 9, 40))
        made.append((draw.choice(("LogIn", "LogOut", "LogOut")), i % 3, i, None, clock))
    made += made[:20]
    source = records(spark, made)
    rows = [tuple(r) for r in source.select("topic", "timestamp", "partition", "offset").collect()]
    got = assign_timed_batches(source, size, 15, block).select("topic", "timestamp", "partition", "offset", "batch")
    assert sorted(map(tuple, got.collect())) == sorted(flushed(rows, size, dt.timedelta(seconds=15)))


def test_stored_records_flush_when_full_or_late(spark, sf001):
    source = read_records(spark, table_path(sf001, RECORDS_TABLE))
    rows = [tuple(r) for r in source.select("topic", "timestamp", "partition", "offset").collect()]
    want = {}
    for topic, at, _, _, batch in flushed(rows, 100, dt.timedelta(hours=3)):
        want.setdefault((topic, batch), []).append(at)
    got = {(r.topic, r.batch): r for r in timed_batches(source, 100, 3 * 3600).collect()}
    assert got.keys() == want.keys()
    assert {r.closed_by for r in got.values()} == {"size", "timeout"}
    for key, times in want.items():
        late = times[0] + dt.timedelta(hours=3)
        assert (got[key].rows, got[key].flushed_at) == (len(times), times[-1] if len(times) == 100 else late)


def test_no_records_no_batches(spark):
    assert not timed_batches(records(spark, [("LogIn", 0, 0, None)]).where(F.lit(False))).collect()
