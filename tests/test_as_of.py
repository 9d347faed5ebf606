"""Names as of an event's time, against a plain loop over made-up events and renamings."""

import datetime as dt
import random

import pytest

from rivulet.operators.as_of import name_as_of, waiting_events, with_times
from rivulet.streaming import QueryGroup
from tests.helpers import BASE, at, rows

STAFF = "timestamp TIMESTAMP, value BIGINT, firstName STRING, lastName STRING, departmentId BIGINT"
DEPT = "timestamp TIMESTAMP, name STRING, departmentId BIGINT"


def made_up_streams(seed):
    rng = random.Random(seed)
    staff = [(at(rng.randint(0, 400)), 2**60 + k, "f", "l", rng.choice([1, 1, 1, 2, 3, None])) for k in range(200)]
    dept = [(at(rng.randint(0, 400)), rng.choice(["ä", "b", "Z", "", None]), rng.choice([1, 1, 2, None])) for _ in range(80)]
    staff, dept = staff + staff[::9], dept + dept[::9]
    rng.shuffle(staff)
    return staff, dept


def labelled(staff, dept):
    out = set()
    for time, value, _, _, key in staff:
        known = [(t, name) for t, name, k in dept if k is not None and k == key and name is not None and t <= time]
        named, name = max(known, default=(None, None))
        out.add((value, time, key, name, named))
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    return sorted((tuple(map(plain, r)) for r in out), key=repr)


def test_a_late_renaming_counts_and_old_names_leave_the_state(spark, scratch):
    """Ten renamings and an event between two of them; one renaming arrives after the event."""
    group = QueryGroup(spark, scratch)
    land = lambda data, schema, to: spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{to}")
    land([(at(45), 7, "f", "l", 1)], STAFF, "staff")
    land([(at(10 * k), f"name{k}", 1) for k in (0, 1, 2, 3, 5)], DEPT, "dept")
    read = lambda schema, name: spark.readStream.schema(schema).parquet(f"{scratch}/{name}")
    found = name_as_of(read(STAFF, "staff"), read(DEPT, "dept"), "departmentId", "value", salts=1)
    spec = group.to_table("named", found)
    group.run()
    assert spark.read.parquet(spec.path).count() == 0
    land([(at(42), "late", 1), (at(200), "name200", 1)], DEPT, "dept")
    land([(at(200), 8, "f", "l", 1)], STAFF, "staff")
    group.run()
    land([(at(300), "name300", 1)], DEPT, "dept")
    land([(at(300), 9, "f", "l", 2)], STAFF, "staff")
    group.run()
    (got,) = with_times(spark.read.parquet(spec.path), "departmentId", "value").collect()
    assert (got.value, got.name, got.named_at) == (7, "late", (BASE + dt.timedelta(seconds=42)).replace(tzinfo=None))
    state = spark.read.format("statestore").load(spec.checkpoint).where("key.key = 1").first()
    assert "name50" not in state.value.groupState.names and '"name5"' in state.value.groupState.names


def test_many_keys_share_few_states(spark, scratch):
    """A Python worker holds something for every state that it updates."""
    group = QueryGroup(spark, scratch)
    spark.createDataFrame([(at(k % 50), k, "f", "l", k) for k in range(300)], STAFF).write.parquet(f"{scratch}/staff")
    spark.createDataFrame([(at(0), f"name{k}", k) for k in range(300)], DEPT).write.parquet(f"{scratch}/dept")
    read = lambda schema, name: spark.readStream.schema(schema).parquet(f"{scratch}/{name}")
    spec = group.to_table("named", name_as_of(read(STAFF, "staff"), read(DEPT, "dept"), "departmentId", "value", groups=16))
    group.run()
    assert spark.read.format("statestore").load(spec.checkpoint).count() <= 16
    found = with_times(waiting_events(spark, spec.checkpoint), "departmentId", "value").collect()
    assert sorted((r.value, r.name) for r in found) == [(k, f"name{k}") for k in range(300)]
    for _ in range(2):  # the watermark passes the events, whose groups get no new rows
        spark.createDataFrame([(at(900), 900, "f", "l", 1)], STAFF).write.mode("append").parquet(f"{scratch}/staff")
        spark.createDataFrame([(at(900), "new", 1)], DEPT).write.mode("append").parquet(f"{scratch}/dept")
        group.run()
    found = with_times(spark.read.parquet(spec.path), "departmentId", "value").collect()
    assert sorted((r.value, r.name) for r in found) == [(k, f"name{k}") for k in range(300)]
