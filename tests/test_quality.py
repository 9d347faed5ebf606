"""Record clean-up and checks against brute force on small made-up topic records."""

import datetime as dt
import random

from rivulet.operators.aggregates import approx_distinct_groups, newest_contacts
from rivulet.operators.quality import (
    dedupe_records,
    delivery_differences,
    late_records,
    offset_ranges,
)
from tests.helpers import rows

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
          "timestamp TIMESTAMP, timestampType INT")


def records(n=400, seed=3):
    rnd = random.Random(seed)
    out = []
    for p in range(3):
        for off in range(n // 3):
            if off == 7 and p == 1:
                continue  # a missing offset
            lag = rnd.choice([0, 0, 0, 5, 30, 600]) if off else 0
            ts = T0 + dt.timedelta(seconds=off * 3 - lag)
            key = None if off % 13 == 0 else f"acct-{off % 9}".encode()
            out.append((key, b"{}", "app", p, off, ts, 0))
    out += out[10:20]  # repeated deliveries, later in arrival order
    rnd.shuffle(out)
    return out


def brute_late(data, delay=10):
    seen = {}
    for r in data:
        seen[(r[2], r[3], r[4])] = r
    late = []
    by_part = {}
    for (topic, part, off), r in seen.items():
        by_part.setdefault((topic, part), []).append(r)
    for rs in by_part.values():
        rs.sort(key=lambda r: r[4])
        best = None
        for r in rs:
            if best is not None:
                lag = int((best - r[5]).total_seconds() * 1_000_000)
                if lag > delay * 1_000_000:
                    late.append((r[2], r[3], r[4], lag))
            best = r[5] if best is None else max(best, r[5])
    return sorted(late, key=repr)


def test_late_records_match_brute_force_across_chunks(spark):
    data = records()
    df = spark.createDataFrame(data, SCHEMA)
    for chunk in (1, 4, 1000):
        got = rows(late_records(df, 10, chunk=chunk), "topic", "partition", "offset", "lag_us")
        assert got == brute_late(data), chunk


def test_offsets_and_dedupe(spark):
    data = records()
    df = spark.createDataFrame(data, SCHEMA)
    ranges = {(r.topic, r.partition): r for r in offset_ranges(df).collect()}
    assert ranges[("app", 1)].missing == 1
    assert sum(r.deliveries for r in ranges.values()) == len(data)
    assert sum(r.records for r in ranges.values()) == len({(r[2], r[3], r[4]) for r in data})
    dd = dedupe_records(df)
    assert dd.count() == dd.select("topic", "partition", "offset").distinct().count()
    assert dd.count() == len({(r[2], r[3], r[4]) for r in data})


def test_approx_distinct_is_within_five_percent_and_split_independent(spark):
    keys = [(f"k{i}".encode(),) for i in range(20000)] + [(None,)] * 50 + [(b"k1",)] * 500
    df = spark.createDataFrame(keys, "key BINARY")
    a = approx_distinct_groups(df).first().groups
    b = approx_distinct_groups(df.repartition(7)).first().groups
    assert a == b
    assert abs(a - 20000) <= 0.05 * 20000
    tiny = spark.createDataFrame([(b"a",), (b"b",), (b"a",), (None,)], "key BINARY")
    assert approx_distinct_groups(tiny).first().groups == 2


def test_decode_records_round_trips_valid_text(spark, tables_root):
    from rivulet.plans.topics import decode_records

    folder = str(tables_root / "sf0.001")
    raw = spark.read.parquet(f"{folder}/topic_records.parquet").collect()
    out = decode_records(spark, folder).collect()
    assert len(out) == len(raw)

    def text(b):
        if b is None:
            return None
        try:
            return bytes(b).decode("utf-8")
        except UnicodeDecodeError:
            return "<open>"

    want = sorted(((text(r.key), text(r.value), r.topic, r.partition, r.offset, r.timestampType)
                   for r in raw), key=repr)
    got = sorted(((r.key, r.value, r.topic, r.partition, r.offset, r.timestampType)
                  for r in out), key=repr)
    # Rows whose bytes are not UTF-8 may carry any text; compare the others exactly.
    open_keys = {(w[2], w[3], w[4]) for w in want if w[1] == "<open>"}
    assert [w for w in want if (w[2], w[3], w[4]) not in open_keys] == [
        g for g in got if (g[2], g[3], g[4]) not in open_keys]


def test_delivery_differences(spark):
    sent = spark.createDataFrame([(1,), (2,), (2,), (3,), (-4,), (None,)], "value BIGINT")
    payloads = [b"1", b"2", b"3", b"3", b"-4", b"7", b"007", b"+1", b" 1", b"-0", b"", b"9" * 19, b"\xff", None]
    arrived = [(0, i, p) for i, p in enumerate(payloads)]
    arrived += arrived[:2]  # delivered twice
    records = spark.createDataFrame(arrived, "partition INT, offset BIGINT, value BINARY")
    assert rows(delivery_differences(sent, records)) == sorted(
        [(2, 2, 1, "missing"), (3, 1, 2, "surplus"), (7, 0, 1, "surplus"), (None, 0, 8, "unreadable")], key=repr
    )
    assert rows(delivery_differences(sent.limit(0), records.limit(0))) == []


def test_newest_contacts(spark):
    # Made-up contacts.
    late, early = T0 + dt.timedelta(seconds=9), T0
    lines = [
        (early, 3, 9, "Ann", "old", "a@x"),
        (late, 0, 7, "Ann", "first", "a@x"),
        (late, 1, 2, "", "second", "a@x"),
        (late, 1, 2, "", "second", "a@x"),
        (early, 0, 1, "Ann", "other", "A@x"),
    ]
    contacts = spark.createDataFrame(
        lines, "timestamp TIMESTAMP, partition INT, offset BIGINT, name STRING, department STRING, mail STRING"
    )
    got = rows(newest_contacts(contacts), "mail", "name", "department")
    assert got == [("A@x", "Ann", "other"), ("a@x", "", "second")]
