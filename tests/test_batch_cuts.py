"""Cutting the same ordered input into micro-batches differently never changes a result."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators.aggregates import window_counts
from rivulet.operators.joins import interval_join
from rivulet.operators.transforms import derive_departments, derive_employees, rename_drop
from rivulet.sources import Replay
from rivulet.streaming import QueryGroup, complete_outer_join, open_aggregates, run_replay
from tests.helpers import at, ticks

SPAN = 1800  # seconds of made-up ticks
TICKS = [((v * 7) % SPAN, v) for v in range(400)] + [(100, 5), (100, 5)]
DEPT = ["depTimestamp", "name", "id"]
EMP = ["empTimestamp", "value", "firstName", "lastName", "departmentId"]


def micros(seconds):
    return int((at(0) + dt.timedelta(seconds=seconds)).timestamp() * 1_000_000)


cuts = st.lists(st.integers(min_value=1, max_value=SPAN - 1), min_size=1, max_size=3, unique=True)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(cut_seconds=cuts)
def test_window_counts_do_not_depend_on_batch_cuts(spark, cut_seconds):
    import tempfile

    folder = tempfile.mkdtemp(prefix="cuts-")
    table = ticks(spark, TICKS)
    replay = Replay(spark, table, f"{folder}/landing", "timestamp", sorted(micros(c) for c in cut_seconds))
    group = QueryGroup(spark, folder)
    spec = group.to_table("w", window_counts(replay.stream()))
    run_replay(group, [replay])
    still = open_aggregates(spark, spec.checkpoint).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")
    got = sorted((r.window_start, r["count"]) for r in spark.read.parquet(spec.path).unionByName(still).collect())
    want = {}
    for s, _ in TICKS:
        key = at(s - s % 60).replace(tzinfo=None)
        want[key] = want.get(key, 0) + 1
    assert got == sorted(want.items())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(cut_seconds=cuts)
def test_full_interval_join_does_not_depend_on_batch_cuts(spark, cut_seconds):
    import tempfile

    folder = tempfile.mkdtemp(prefix="cuts-")
    table = ticks(spark, TICKS)
    replay = Replay(spark, table, f"{folder}/landing", "timestamp", sorted(micros(c) for c in cut_seconds))
    s = replay.stream()
    dept = rename_drop(derive_departments(s), {"timestamp": "depTimestamp", "departmentId": "id"})
    emp = rename_drop(derive_employees(s), {"timestamp": "empTimestamp"})
    joined = interval_join(dept, emp, "id", "departmentId", "depTimestamp", "empTimestamp",
                           "1 minute", "full_outer")
    group = QueryGroup(spark, folder)
    spec = group.to_table("j", joined.select(*DEPT, *EMP, "_copy"))
    run_replay(group, [replay])
    out = complete_outer_join(spark, spark.read.parquet(spec.path), spec.checkpoint, "full_outer",
                              DEPT, EMP, "depTimestamp", "empTimestamp", copied="right")
    got = sorted(((r.id, r.value) for r in out.collect()), key=repr)
    depts = [(s_, v // 10) for s_, v in TICKS if v % 10 == 0]
    emps = [(s_, v, v // 10) for s_, v in TICKS if v % 10 != 0]
    want = []
    matched_e = set()
    for ds, d in depts:
        hits = [(i, v) for i, (es, v, k) in enumerate(emps) if k == d and abs(es - ds) <= 60]
        want += [(d, v) for _, v in hits] or [(d, None)]
        matched_e.update(i for i, _ in hits)
    want += [(None, v) for i, (_, v, _) in enumerate(emps) if i not in matched_e]
    assert got == sorted(want, key=repr)
