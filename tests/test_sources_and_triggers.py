"""Generated sources, declared triggers and the plans Spark refuses for streams."""

import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rivulet.operators.aggregates import minute_of_hour_counts
from rivulet.operators.transforms import project_as_text
from rivulet.sources import read_header_csv, read_rate
from rivulet.streaming import QueryGroup, continuous, interval
from tests.helpers import ticks


def wait_for(query, batches, seconds=60):
    deadline = time.time() + seconds
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p["numInputRows"] > 0]
        if len(done) >= batches:
            return
        time.sleep(0.2)
    raise AssertionError("query made no progress in time")


def test_rate_micro_batch_counts_from_zero_under_an_interval_trigger(spark, scratch):
    group = QueryGroup(spark, scratch)
    spec = group.to_table("rate", read_rate(spark, micro_batch_rows=25, num_partitions=2), interval(0.5))
    (query,) = group.start()
    try:
        wait_for(query, 2)
    finally:
        query.stop()
    values = sorted(r.value for r in spark.read.parquet(spec.path).collect())
    assert values[: 50] == list(range(50))


def test_continuous_trigger_copies_rate_ticks_as_text(spark, scratch):
    group = QueryGroup(spark, scratch)
    text = project_as_text(read_rate(spark, rows_per_second=50, num_partitions=1))
    group.to_memory("continuous_copy", text, "append", continuous(1))
    (query,) = group.start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("continuous_copy").count() < 20:
            time.sleep(1)
    finally:
        query.stop()
    got = spark.table("continuous_copy").select("value").distinct()
    values = sorted(int(r.value) for r in got.collect())
    assert len(values) >= 20
    assert values[:20] == list(range(20))


def test_header_csv_keeps_every_column_as_text(spark, scratch):
    path = f"{scratch}/dept.csv"
    with open(path, "w") as f:
        f.write("id,name\n007,dept7\n x ,other\n")
    df = read_header_csv(spark, path)
    assert [tuple(r) for r in df.collect()] == [("007", "dept7"), (" x ", "other")]
    assert all(t == "string" for _, t in df.dtypes)


def stream_of_ticks(spark, scratch):
    ticks(spark, [(1, 1)]).write.parquet(f"{scratch}/landing")
    return spark.readStream.schema("timestamp TIMESTAMP, value BIGINT").parquet(f"{scratch}/landing")


def test_spark_refuses_unsupported_streaming_plans(spark, scratch):
    s = stream_of_ticks(spark, scratch)
    group = QueryGroup(spark, scratch)
    # Complete mode needs an aggregate.
    with pytest.raises(AnalysisException):
        group.to_changelog("complete_no_agg", s, "complete").writer.start()
    # Append mode of an aggregate needs a watermark.
    with pytest.raises(AnalysisException):
        QueryGroup(spark, f"{scratch}/b").to_table("append_agg", minute_of_hour_counts(s)).writer.start()
    # An outer join that keeps the static side cannot be streamed.
    static = spark.createDataFrame([(1, "a")], "k BIGINT, name STRING")
    with pytest.raises(AnalysisException):
        QueryGroup(spark, f"{scratch}/c").to_table(
            "static_kept", s.join(static, s.value == static.k, "right_outer")).writer.start()
    # Chained aggregations are refused while the correctness check is on.
    chained = minute_of_hour_counts(s).groupBy().count()
    with pytest.raises(AnalysisException):
        QueryGroup(spark, f"{scratch}/d").to_changelog("chained", chained, "complete").writer.start()
    # Stream-stream joins emit only in append mode.
    other = stream_of_ticks(spark, f"{scratch}/e")
    joined = s.join(other.withColumnRenamed("timestamp", "t2").withColumnRenamed("value", "v2"),
                    F.col("value") == F.col("v2"))
    with pytest.raises(AnalysisException):
        QueryGroup(spark, f"{scratch}/f").to_changelog("join_update", joined, "update").writer.start()


def test_console_printing_beside_the_kept_rows(spark, tables_root):
    from rivulet.plans.ticks import ticks_to_console

    folder = str(tables_root / "sf0.001")
    out = ticks_to_console(spark, folder, echo=True)
    assert out.count() == spark.read.parquet(f"{folder}/rate_ticks.parquet").count()


def test_topic_store_keeps_each_producer_apart_and_reads_the_union(spark, scratch):
    from rivulet.sources import TopicStore

    store = TopicStore(folder=f"{scratch}/topics")
    recs = spark.createDataFrame([(b"k", b"v1"), (None, b"v2")], "key BINARY, value BINARY")
    store.publish(recs, "t", "a")
    store.publish(recs.select("value"), "t", "b")
    got = sorted(((r.key, r.value) for r in store.read(spark, "t").collect()), key=repr)
    assert got == sorted([(b"k", b"v1"), (None, b"v2"), (None, b"v1"), (None, b"v2")], key=repr)
    assert store.read(spark, "empty").count() == 0


def test_more_refused_plans_and_name_clashes(spark, scratch):
    s = stream_of_ticks(spark, f"{scratch}/a")
    other = stream_of_ticks(spark, f"{scratch}/b").selectExpr("timestamp AS t2", "value AS v2")
    # An outer stream-stream join needs a watermark on the side it may leave unmatched.
    outer = s.withWatermark("timestamp", "10 seconds").join(
        other, (F.col("value") == F.col("v2"))
        & (F.col("t2") >= F.col("timestamp") - F.expr("INTERVAL 1 MINUTE")), "left_outer")
    with pytest.raises(AnalysisException):
        QueryGroup(spark, f"{scratch}/c").to_table("outer_no_wm", outer).writer.start()
    # A query name already active in the session is refused before anything starts.
    first = QueryGroup(spark, f"{scratch}/d")
    first.to_table("same_name", s, interval(1))
    running = first.start()
    try:
        second = QueryGroup(spark, f"{scratch}/e")
        second.to_table("same_name", s)
        with pytest.raises(ValueError):
            second.run()
    finally:
        for q in running:
            q.stop()


def test_stream_table_reads_single_files_and_folders_in_place(spark, scratch, tables_root):
    from rivulet.sources import stream_table

    folder = str(tables_root / "sf0.001")
    expected = spark.read.parquet(f"{folder}/rate_ticks.parquet").count()
    as_file = QueryGroup(spark, f"{scratch}/a")
    spec = as_file.to_table("file_copy", stream_table(spark, folder, "rate_ticks"))
    as_file.run()
    assert spark.read.parquet(spec.path).count() == expected
    spark.read.parquet(f"{folder}/rate_ticks.parquet").repartition(3).write.parquet(
        f"{scratch}/tables/rate_ticks.parquet")
    as_folder = QueryGroup(spark, f"{scratch}/b")
    spec = as_folder.to_table(
        "folder_copy", stream_table(spark, f"{scratch}/tables", "rate_ticks", max_files_per_trigger=1))
    as_folder.run()
    assert spark.read.parquet(spec.path).count() == expected
    batches = [e for e in as_folder.log if e["kind"] == "progress" and '"numInputRows": 0' not in e["body"]]
    assert len(batches) == 3
