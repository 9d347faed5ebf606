"""Jobs that go on in a later session, and groups that go on after a failure."""

import json
import time

import pytest
from pyspark.sql import functions as F

from rivulet.operators.transforms import guard_rows
from rivulet.plans import counts, ticks as tick_jobs
from rivulet.streaming import QueryGroup, interval
from tests.helpers import rows, ticks
from tests.test_streaming import land, tick_stream


def test_a_running_sibling_outlives_a_failure(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, [(v, v) for v in range(40)])
    events = []
    group = QueryGroup(spark, scratch, keep_going=True, on_events=events.extend)
    group.to_table("failing", guard_rows(tick_stream(spark, landing), F.col("value") > 30, "too big"))
    endless = spark.readStream.format("rate").load().writeStream.format("noop")
    group.to_writer("endless", endless, interval(600))
    queries = group.start()
    try:
        assert group.await_any(queries, timeout=60)
        (end,) = (json.loads(e["body"]) for e in events if e["kind"] == "terminated")
        assert end["name"] == "failing" and "too big" in end["exception"]
        assert next(q for q in queries if q.name == "endless").isActive
    finally:
        group._stop(queries)


def test_topics_tell_of_every_batch(spark, scratch):
    """Made-up ticks in many files, each a batch; the guarded query fails in one of the last."""
    table = f"{scratch}/rate_ticks.parquet"
    ticks(spark, [(v, v) for v in range(60)]).repartition(20, "value").write.parquet(table)
    failed = tick_jobs.publish_own_metrics(spark, scratch, limit=40, message="made-up limit", metrics_topic="m", error_topic="e")
    by_query = {r.query: r for r in failed.collect()}
    assert tuple(by_query["copy"])[1:] == (60, 0, None)
    assert by_query["guard"].input_rows is None and by_query["guard"].errors == 1
    assert "made-up limit" in by_query["guard"].error
    began = time.monotonic()
    fine = tick_jobs.publish_own_metrics(spark, scratch, limit=60)
    assert rows(fine) == [("copy", 60, 0, None), ("guard", 60, 0, None)]
    assert time.monotonic() - began < 60
