"""Late records kept, names corrected and the typed activity table, against plain loops over made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.late import OUTPUT, late_records_kept
from rivulet.plans.activity import activity_table
from rivulet.plans.counts import late_rows_kept
from rivulet.sources.topics import RECORD_SCHEMA
from tests.helpers import BASE, at, rows


def lagging_records():
    """Made-up records of three topic partitions; some lag, some hit a minute's end plus delay exactly."""
    rng = random.Random(5)
    out = []
    for topic, partition in (("a", 0), ("a", 1), ("b", 0)):
        for offset in range(200):
            seconds = offset * 5 - rng.choice([0, 0, 0, 60, 70, 200])
            out.append((b"k", b"%d" % offset, topic, partition, offset, at(seconds), 0))
        out += out[-200::9]
    return out


@pytest.mark.parametrize("portion", [64, 1000])
def test_no_record_is_lost_for_being_late(spark, scratch, portion):
    records = lagging_records()
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(f"{scratch}/in/topic_records.parquet")
    want, late, newest = {}, set(), {}
    for _, _, topic, partition, offset, time, _ in sorted(set(records), key=lambda r: r[2:5]):
        start = time.replace(second=0, microsecond=0)
        before = newest.get((topic, partition), at(-1e6))
        too_late = before >= start + dt.timedelta(seconds=70)
        want.setdefault((topic, partition, start.replace(tzinfo=None)), [0, 0])[too_late] += 1
        if too_late:
            late.add((topic, partition, offset))
        newest[topic, partition] = max(before, time)
    got = late_rows_kept(spark, f"{scratch}/in", portion=portion, folder=f"{scratch}/run")
    assert rows(got) == sorted(((*k, *n) for k, n in want.items()), key=repr)
    kept = late_records_kept(spark.read.schema(f"{OUTPUT}, late BOOLEAN").parquet(f"{scratch}/run/tables/late_rows_kept"))
    received = {(r[2], r[3], r[4]): (r[0], r[1], r[5].replace(tzinfo=None)) for r in records}
    found = {(r.topic, r.partition, r.offset): (bytes(r.key), bytes(r.value), r.timestamp) for r in kept.collect()}
    assert late and found == {k: received[k] for k in late}


def test_every_activity_record_is_typed_or_kept_with_its_problem(spark, scratch):
    """Made-up payloads, one for each problem and some near misses."""
    fine = b'{"account": "A", "action": "Buy", "amount": 2, "at": "2024-01-01T00:00:01.500Z", "more": [1]}'
    payloads = {
        fine: ("A", "Buy", 2.0, dt.datetime(2024, 1, 1, 0, 0, 1, 500000), None),
        b' {"account": "", "action": "x", "amount": "2", "at": "2024-02-30T00:00:00.000Z"} ': ("", "x", None, None, None),
        b'{"account": "a", "action": "x", "at": "2024-01-01 00:00:00"}': ("a", "x", None, None, None),
        None: "no_value", b"": "not_json_object", b"\xff{}": "not_utf8", b"[1]": "not_json_object",
        fine + fine: "not_json_object", fine + b"," + fine: "not_json_object", fine[:-1]: "not_json_object",
        b"{}": "missing_field", b'{"account": 1, "action": "x"}': "missing_field",
        b'{"account": "a", "action": null}': "missing_field",
    }
    data = [(b"k", p, "app.activity", 0, k, BASE + dt.timedelta(days=k % 3), 0) for k, p in enumerate(payloads)]
    data += data[::2] + [(None, b"5", "rate.ticks", 0, 99, BASE, 0)]
    table = f"{scratch}/topic_records.parquet"
    spark.createDataFrame(data, RECORD_SCHEMA).write.parquet(table)
    want = [
        (k, *((None,) * 4 + (w, p) if isinstance(w, str) else w + (None,))) for k, (p, w) in enumerate(payloads.items())
    ]
    for _ in range(2):  # the second session finds copies only
        got = activity_table(spark, scratch, folder=f"{scratch}/run").drop("partition", "timestamp")
        assert sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got.collect())) == want
        spark.createDataFrame(data[:5], RECORD_SCHEMA).write.mode("append").parquet(table)
    stored = spark.read.parquet(f"{scratch}/run/tables/activity_table")
    assert stored.where(F.col("day") != F.to_date("timestamp")).isEmpty() and stored.select("day").distinct().count() == 3
    rejects = spark.read.parquet(f"{scratch}/run/tables/activity_table_rejects")
    assert {bytes(r.key) for r in rejects.collect()} == {b"k"}
