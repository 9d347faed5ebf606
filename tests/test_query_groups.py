"""How a group of queries is watched, resumed and logged."""

import json
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators.joins import lookup_join
from rivulet.operators.transforms import guard_rows
from rivulet.sources import Replay
from rivulet.streaming import QueryFailed, QueryGroup, interval, read_changelog
from tests.helpers import ticks
from tests.test_streaming import land, tick_stream


def test_every_batch_of_a_long_run_is_recorded(spark, scratch):
    landing = f"{scratch}/landing"
    ticks(spark, [(v, v) for v in range(130)]).repartition(130, "value").write.option("maxRecordsPerFile", 1).parquet(landing)
    stream = spark.readStream.schema("timestamp TIMESTAMP, value BIGINT").option("maxFilesPerTrigger", 1).parquet(landing)
    group = QueryGroup(spark, scratch)
    group.to_table("many_batches", stream, interval(20))
    group.run()
    bodies = [json.loads(e["body"]) for e in group.log if e["kind"] == "progress"]
    batches = sorted(b["batchId"] for b in bodies if b["numInputRows"])
    assert batches == list(range(len(batches))) and len(batches) >= 130
    seen = [spark.read.parquet(group.write_log()).count() for _ in range(2)]
    assert seen == [len(group.log)] * 2


def test_a_failing_branch_stops_one_that_never_ends(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [(v, v) for v in range(40)])
    group = QueryGroup(spark, scratch)
    endless = spark.readStream.format("rate").load().writeStream.format("noop")
    group.to_writer("endless", endless, interval(600))
    group.to_table("failing", guard_rows(tick_stream(spark, landing), F.col("value") > 30, "too big"))
    queries = group.start()
    assert not group.await_any(queries[:1], timeout=1)
    began = time.monotonic()
    with pytest.raises(QueryFailed) as err:
        group.await_any(queries)
    assert err.value.name == "failing" and time.monotonic() - began < 60
    assert not any(q.isActive for q in queries)


def test_queries_start_under_their_own_trigger(spark, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    land(spark, landing, [(v, v) for v in range(10)])
    group = QueryGroup(spark, scratch)
    spec = group.to_table("timed", tick_stream(spark, landing), interval(20))
    used = []
    trigger = spec.writer.trigger
    monkeypatch.setattr(spec.writer, "trigger", lambda **t: used.append(t) or trigger(**t))
    group.run()
    assert used == [interval(20), {"availableNow": True}]
    assert spark.read.parquet(spec.path).count() == 10


def test_replaced_lookup_file_is_read_anew(spark, scratch):
    path = f"{scratch}/lookup.parquet"
    events = spark.createDataFrame([(1,)], "departmentId BIGINT")
    for name in ("old", "new"):
        pq.write_table(pa.table({"id": ["1"], "name": [name]}), path)
        assert [r.name for r in lookup_join(events, spark.read.parquet(path)).collect()] == [name]


def test_batch_written_again_with_fewer_partitions(spark, scratch):
    landing, log = f"{scratch}/landing", f"{scratch}/tables/again"
    land(spark, landing, [(v, v) for v in range(8)])
    for run, parts in enumerate((4, 2)):  # the second group has no checkpoint of the first batch
        group = QueryGroup(spark, f"{scratch}/{run}")
        group.table_path = lambda name: log
        group.to_changelog("again", tick_stream(spark, landing).repartition(parts), "update")
        group.run()
    got = read_changelog(spark, log, spark.read.parquet(landing).schema)
    assert sorted(r.value for r in got.collect()) == list(range(8))


def test_replay_pushes_its_time_filter_down(spark, scratch):
    ticks(spark, [(v, v) for v in range(10)]).write.parquet(f"{scratch}/t")
    replay = Replay(spark, spark.read.parquet(f"{scratch}/t"), f"{scratch}/landing", "timestamp", [1704067205000000])
    plan = replay.table.where(replay._slice_filter(0))._jdf.queryExecution().toString()
    assert "LessThan(timestamp" in plan
    assert replay.feed() and spark.read.parquet(f"{scratch}/landing").count() == 5
    assert replay.feed() and not replay.feed() and spark.read.parquet(f"{scratch}/landing").count() == 10
