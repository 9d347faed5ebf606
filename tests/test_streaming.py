"""Streaming behaviour batch by batch, on small tick tables built here."""

import json

import pytest
from pyspark.sql import functions as F

from rivulet.operators.aggregates import minute_of_hour_counts, window_counts
from rivulet.operators.joins import interval_join
from rivulet.operators.transforms import derive_departments, derive_employees, guard_rows, rename_drop
from rivulet.sources import Replay
from rivulet.streaming import (
    QueryFailed,
    QueryGroup,
    complete_outer_join,
    latest_per_key,
    open_aggregates,
    read_changelog,
    run_replay,
)
from tests.helpers import at, rows, ticks

SCHEMA = "timestamp TIMESTAMP, value BIGINT"


def land(spark, folder, pairs):
    """Append one batch of ticks to a landing folder."""
    ticks(spark, pairs).write.mode("append").parquet(folder)


def tick_stream(spark, folder):
    return spark.readStream.schema(SCHEMA).parquet(folder)


# Fixture: interval bounds. Department 1 at 100 s; employees exactly on and just outside
# the one-minute bounds; a department and an employee that match nothing.
BOUNDS = [(100, 10), (40, 11), (160, 12), (39, 13), (161, 14), (100, 20), (100, 31)]
DEPT = ["depTimestamp", "name", "id"]
EMP = ["empTimestamp", "value", "firstName", "lastName", "departmentId"]


def interval_result(spark, scratch, how, bucketed=True):
    table = ticks(spark, BOUNDS)
    replay = Replay(spark, table, f"{scratch}/landing", "timestamp", [int(at(100).timestamp() * 1e6)])
    stream = replay.stream()
    dept = rename_drop(derive_departments(stream), {"timestamp": "depTimestamp", "departmentId": "id"})
    emp = rename_drop(derive_employees(stream), {"timestamp": "empTimestamp"})
    joined = interval_join(dept, emp, "id", "departmentId", "depTimestamp", "empTimestamp",
                           "1 minute", how, "10 seconds", bucketed=bucketed)
    extra = ["_copy"] if bucketed and how == "full_outer" else []
    group = QueryGroup(spark, scratch)
    spec = group.to_table("bounds", joined.select(*DEPT, *EMP, *extra))
    assert run_replay(group, [replay]) == 2
    emitted = spark.read.parquet(spec.path)
    if how == "inner":
        return emitted
    copied = "right" if extra else None
    return complete_outer_join(spark, emitted, spec.checkpoint, how, DEPT, EMP,
                               "depTimestamp", "empTimestamp", copied=copied)


@pytest.mark.parametrize("how,expected", [
    ("inner", {(10, 11), (10, 12)}),
    ("left_outer", {(10, 11), (10, 12), (20, None)}),
    ("right_outer", {(10, 11), (10, 12), (None, 13), (None, 14), (None, 31)}),
    ("full_outer", {(10, 11), (10, 12), (20, None), (None, 13), (None, 14), (None, 31)}),
])
@pytest.mark.parametrize("bucketed", [True, False])
def test_interval_join_bounds_are_inclusive_and_unmatched_rows_flush(spark, scratch, how, expected,
                                                                     bucketed):
    out = interval_result(spark, scratch, how, bucketed)
    got = [(None if r.id is None else r.id * 10, r.value) for r in out.collect()]
    assert len(got) == len(expected)
    assert set(got) == expected


def test_late_rows_are_dropped_one_batch_after_the_watermark_moves(spark, scratch):
    landing = f"{scratch}/landing"
    batches = [[(0, 1), (30, 2)], [(200, 3)], [(210, 4)], [(5, 5), (205, 6)]]
    group = QueryGroup(spark, scratch)
    land(spark, landing, batches[0])
    spec = group.to_table("windows", window_counts(tick_stream(spark, landing)))
    group.run()
    for b in batches[1:]:
        land(spark, landing, b)
        group.run()
    emitted = spark.read.parquet(spec.path)
    open_ = open_aggregates(spark, spec.checkpoint).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")
    got = {(r.window_start.minute, r["count"]) for r in emitted.unionByName(open_).collect()}
    assert got == {(0, 2), (3, 3)}
    dropped = [p for p in group.log if p["kind"] == "progress" and '"numRowsDroppedByWatermark": 1' in p["body"]]
    assert dropped, "the late row is reported as dropped"


def test_update_mode_emits_only_changed_keys_with_running_totals(spark, scratch):
    landing = f"{scratch}/landing"
    group = QueryGroup(spark, scratch)
    land(spark, landing, [(v, v) for v in range(0, 55)])
    counts = minute_of_hour_counts(tick_stream(spark, landing))
    spec = group.to_changelog("minute_counts", counts, "update")
    group.run()
    land(spark, landing, [(v, v) for v in range(55, 100)])
    group.run()
    land(spark, landing, [(100, 100)])
    group.run()
    log = read_changelog(spark, spec.path, counts.schema)
    per_batch = sorted((r.batch, r.key, r["count"]) for r in log.collect())
    batches = sorted({b for b, _, _ in per_batch})
    assert [(k, c) for b, k, c in per_batch if b == batches[0]] == [("00", 55)]
    assert [(k, c) for b, k, c in per_batch if b == batches[1]] == [("00", 60), ("01", 40)]
    assert [(k, c) for b, k, c in per_batch if b == batches[2]] == [("01", 41)]
    assert rows(latest_per_key(log, ["key"])) == [("00", 60), ("01", 41)]


def test_restart_from_checkpoint_adds_no_duplicates(spark, scratch):
    landing = f"{scratch}/landing"
    group = QueryGroup(spark, scratch)
    land(spark, landing, [(v, v) for v in range(55)])
    spec = group.to_table("copy", tick_stream(spark, landing))
    group.run()
    assert spark.read.parquet(spec.path).count() == 55
    group.run()
    assert spark.read.parquet(spec.path).count() == 55
    land(spark, landing, [(v, v) for v in range(55, 100)])
    group.run()
    assert sorted(r.value for r in spark.read.parquet(spec.path).collect()) == list(range(100))


def test_name_and_checkpoint_clashes_are_refused_before_start(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [(1, 1)])
    group = QueryGroup(spark, scratch)
    group.to_table("q", tick_stream(spark, landing))
    with pytest.raises(ValueError):
        group.to_table("q", tick_stream(spark, landing))


def test_guard_fails_the_query_with_its_message_and_commits_nothing(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [(v, v) for v in range(40)])
    group = QueryGroup(spark, scratch)
    guarded = guard_rows(tick_stream(spark, landing), F.col("value") > 30, "counter above 30")
    spec = group.to_table("guarded", guarded)
    sibling = group.to_table("sibling", tick_stream(spark, landing))
    with pytest.raises(QueryFailed) as err:
        group.run()
    assert "counter above 30" in err.value.message
    assert not [q for q in spark.streams.active if q.name in ("guarded", "sibling")]
    failures = [e for e in group.log if e["kind"] == "terminated" and "counter above 30" in e["body"]]
    assert len(failures) == 1
    from pathlib import Path
    committed = Path(spec.path) / "_spark_metadata"
    assert not committed.exists() or not any(p.name.isdigit() for p in committed.iterdir())
    assert sibling.path is not None


def test_guard_passes_rows_when_no_row_breaks_the_rule(spark):
    df = ticks(spark, [(v, v) for v in range(31)])
    assert guard_rows(df, F.col("value") > 30, "x").count() == 31
    # The check survives when no later step reads the checked column.
    with pytest.raises(Exception):
        guard_rows(ticks(spark, [(1, 31)]), F.col("value") > 30, "x").select("timestamp").collect()


def test_state_partitions_are_fixed_at_the_first_run(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [(v, v) for v in range(10)])
    group = QueryGroup(spark, scratch, state_partitions=3)
    counts = minute_of_hour_counts(tick_stream(spark, landing))
    group.to_changelog("counts", counts, "complete")
    group.run()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    land(spark, landing, [(v, v) for v in range(10, 20)])
    group.state_partitions = 6
    group.run()
    parts = [op["numShufflePartitions"] for e in group.log if e["kind"] == "progress"
             for op in json.loads(e["body"])["stateOperators"]]
    assert parts and set(parts) == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_changelog_writes_large_partitions_in_chunks(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [(v, v) for v in range(2500)])
    group = QueryGroup(spark, scratch)
    from rivulet.streaming import ChangelogWriter

    stream = tick_stream(spark, landing).select("value")
    writer = stream.writeStream.foreach(ChangelogWriter(f"{scratch}/log", stream.schema, chunk_rows=100))
    group.to_writer("chunked", writer.outputMode("append"))
    group.run()
    got = read_changelog(spark, f"{scratch}/log", stream.schema)
    assert sorted(r.value for r in got.collect()) == list(range(2500))


def test_await_any_stops_siblings_when_one_fails(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [(v, v) for v in range(40)])
    group = QueryGroup(spark, scratch)
    group.to_table("bad_branch", guard_rows(tick_stream(spark, landing), F.col("value") > 30, "too big"))
    group.to_table("good_branch", tick_stream(spark, landing))
    queries = group.start()
    with pytest.raises(QueryFailed) as err:
        group.await_any(queries, timeout=120)
    assert "too big" in err.value.message
    assert not any(q.isActive for q in queries)


def test_time_cuts_split_by_quantile(spark):
    from rivulet.sources import time_cuts

    df = ticks(spark, [(s, s) for s in range(1000)])
    (mid,) = time_cuts([(df, "timestamp")], 2)
    assert abs(mid - micros_at(500)) <= 20 * 1_000_000
    assert len(time_cuts([(df, "timestamp")], 200)) == 199
    same = ticks(spark, [(7, v) for v in range(50)])
    assert time_cuts([(same, "timestamp")], 4) == [micros_at(7)]


def micros_at(seconds):
    return int(at(seconds).timestamp() * 1_000_000)


def test_replay_lands_every_row_once_in_time_order(spark, scratch):
    pairs = [((v * 37) % 500, v) for v in range(500)] + [(3, 3)]
    table = ticks(spark, pairs)
    cuts = [micros_at(100), micros_at(250), micros_at(400)]
    replay = Replay(spark, table, f"{scratch}/landing", "timestamp", cuts)
    group = QueryGroup(spark, scratch)
    spec = group.to_table("copy", replay.stream())
    assert run_replay(group, [replay]) == 4
    got = sorted(r.value for r in spark.read.parquet(spec.path).collect())
    assert got == sorted(v for _, v in pairs)
    lows = [p for p in group.log if p["kind"] == "progress"]
    assert len([p for p in lows if '"numInputRows": 0' not in p["body"]]) == 4


def test_rocksdb_state_gives_the_same_counts(spark, scratch):
    landing = f"{scratch}/landing"
    group = QueryGroup(spark, scratch, rocksdb=True)
    land(spark, landing, [(v, v) for v in range(0, 55)])
    counts = minute_of_hour_counts(tick_stream(spark, landing))
    spec = group.to_changelog("minute_counts", counts, "update")
    group.run()
    land(spark, landing, [(v, v) for v in range(55, 100)])
    group.run()
    metrics = [op["customMetrics"] for e in group.log if e["kind"] == "progress"
               for op in json.loads(e["body"])["stateOperators"]]
    assert any(any(k.startswith("rocksdb") for k in m) for m in metrics)
    assert rows(latest_per_key(read_changelog(spark, spec.path, counts.schema), ["key"])) == [
        ("00", 60), ("01", 40)]


@pytest.mark.parametrize("salts", [1, 3])
def test_stream_joins_find_each_pair_once_with_salted_keys(spark, scratch, salts):
    from rivulet.operators.joins import join_streams_on, join_streams_using

    pairs = [(v, v) for v in range(120)] + [(7, 7)]
    table = ticks(spark, pairs)
    replay = Replay(spark, table, f"{scratch}/landing", "timestamp", [micros_at(60)])
    s = replay.stream()
    dept = rename_drop(derive_departments(s), {"timestamp": "depTimestamp"})
    emp = rename_drop(derive_employees(s), {"timestamp": "empTimestamp"})
    using = join_streams_using(dept, emp, "departmentId", salts=salts)
    on = join_streams_on(dept.withColumnRenamed("departmentId", "id"), emp, "id", "departmentId",
                         salts=salts)
    group = QueryGroup(spark, scratch)
    a = group.to_table("using", using)
    b = group.to_table("on", on)
    run_replay(group, [replay])
    got_a = sorted((r.departmentId, r.value) for r in spark.read.parquet(a.path).collect())
    got_b = sorted((r.id, r.departmentId, r.value) for r in spark.read.parquet(b.path).collect())
    want = sorted((v // 10, v) for _, v in pairs if v % 10 != 0)
    assert got_a == want
    assert got_b == sorted((d, d, v) for d, v in want)
    assert spark.read.parquet(a.path).columns[0] == "departmentId"


def test_stream_join_keeps_lists_of_rows_in_its_state(spark, scratch):
    from rivulet.operators.joins import join_streams_using

    numbers = spark.range(2000).selectExpr("id", "if(id % 50 = 0, null, 1) AS k").coalesce(1)
    numbers.write.parquet(f"{scratch}/numbers")
    stream = spark.readStream.schema(numbers.schema).parquet(f"{scratch}/numbers")
    few = stream.where("id < 60").select("k", F.col("id").alias("a"))
    group = QueryGroup(spark, scratch)
    spec = group.to_table("pairs", join_streams_using(few, stream, "k", salts=2))
    group.run()
    assert spark.read.parquet(spec.path).distinct().count() == 58 * 1960
    assert spark.read.parquet(spec.path).count() == 58 * 1960
    state = json.loads(group.log[-2]["body"])["stateOperators"][0]
    assert 0 < state["numRowsTotal"] < 20


def test_a_changelogs_rows_are_read_where_they_lie(spark, scratch):
    log = spark.range(100).selectExpr("id", "id % 2 AS batch", "'r' AS run")
    log.write.partitionBy("batch", "run").parquet(f"{scratch}/log")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the log were large
    try:
        read = read_changelog(spark, f"{scratch}/log", log.select("id").schema)
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert read.count() == 100
    finally:
        spark.conf.set(threshold, before)
