"""Per-key histories against brute force, including a hot key and a restart."""

import random

from pyspark.sql import functions as F

from rivulet.operators.state import history_last_n, history_last_n_stream, keyed_history, whole_history
from rivulet.streaming import QueryGroup, latest_per_key, read_changelog

COLS = ["timestamp", "value", "key", "data1", "data2", "data3"]
SCHEMA = ", ".join(f"{c} STRING" for c in COLS)


def events(n_rows=300, seed=7):
    """Made-up history events: a hot key, a null-key group, null documents and repeats."""
    rnd = random.Random(seed)
    out = []
    for i in range(n_rows):
        key = "1" if i % 3 == 0 else (None if i % 17 == 0 else str(rnd.randint(2, 6)))
        doc = None if i % 11 == 0 else f'{{"n": {i}}}'
        out.append((f"2024-01-01 00:{i // 60:02d}:{i % 60:02d}", str(i), key, doc, doc, "{}"))
    out += out[5:8]  # repeated deliveries
    rnd.shuffle(out)
    return out


def brute(rows, n=None):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    res = {}
    for k, g in groups.items():
        g = sorted(g, key=lambda r: int(r[1]))
        res[k] = (len(g), [tuple(x) for x in (g if n is None else g[-n:])])
    return res


def test_keyed_history_orders_by_number_and_keeps_repeats(spark):
    data = events()
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.key: [tuple(e) for e in r.events] for r in keyed_history(df).collect()}
    want = {k: v for k, (_, v) in brute(data).items()}
    assert got == want


def test_last_n_batch_is_exact_under_a_hot_key(spark):
    data = events()
    df = spark.createDataFrame(data, SCHEMA).repartition(5)
    got = {r.key: (r.total, [tuple(e) for e in r.events]) for r in history_last_n(df, n=7).collect()}
    assert got == brute(data, 7)


def test_streaming_histories_survive_restarts(spark, scratch):
    data = events()
    landing = f"{scratch}/landing"
    group = QueryGroup(spark, scratch)
    thirds = [data[:100], data[100:200], data[200:]]
    spark.createDataFrame(thirds[0], SCHEMA).write.parquet(landing)
    stream = spark.readStream.schema(SCHEMA).parquet(landing)
    full = group.to_changelog("full_history", keyed_history(stream), "update")
    last = group.to_table("last_n", history_last_n_stream(stream, n=7, mode="Append"))
    group.run()
    for part in thirds[1:]:
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(landing)
        group.run()
    hist = latest_per_key(read_changelog(spark, full.path, keyed_history(stream).schema), ["key"])
    got = {r.key: [tuple(e) for e in r.events] for r in hist.collect()}
    assert got == {k: v for k, (_, v) in brute(data).items()}
    emitted = spark.read.parquet(last.path).collect()
    latest = {}
    for r in emitted:
        if r.key not in latest or r.total > latest[r.key][0]:
            latest[r.key] = (r.total, [tuple(e) for e in r.events])
    assert latest == brute(data, 7)
    assert max(len(r.events) for r in emitted) <= 7


def test_newest_rows_across_many_small_arrow_batches(spark):
    from rivulet.operators.state import EVENT_FIELDS, history_last_n

    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    rows = [tuple({"value": str(v), "key": "k"}.get(f) for f in EVENT_FIELDS) for v in range(100)]
    events = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in EVENT_FIELDS)).coalesce(1)
    try:
        spark.conf.set(size, "7")
        (got,) = history_last_n(events, n=3).collect()
    finally:
        spark.conf.set(size, before)
    assert (got.total, [e.value for e in got.events]) == (100, ["97", "98", "99"])


def test_large_counters_beside_a_text_that_is_no_number(spark):
    """Made-up counters above 2^53, where neighbours are equal as floating-point numbers."""
    values = [str(2**60 + k) for k in (3, 1, 2, 0)] + ["none"]
    data = [("t", v, "k", None, None, None) for v in values]
    (got,) = history_last_n(spark.createDataFrame(data, SCHEMA).coalesce(1), n=2).collect()
    assert [e.value for e in got.events] == [str(2**60 + 2), str(2**60 + 3)]


def test_a_history_in_parts_is_emitted_whole(spark, scratch):
    """Made-up events: a key that gets one more event emits all its parts again, each a share of the rows."""
    data = events()
    landing = f"{scratch}/landing"
    spark.createDataFrame(data[:-1], SCHEMA).write.parquet(landing)
    stream = keyed_history(spark.readStream.schema(SCHEMA).parquet(landing), parts=8)
    group = QueryGroup(spark, scratch)
    spec = group.to_changelog("history", stream, "update")
    group.run()
    spark.createDataFrame(data[-1:], SCHEMA).write.mode("append").parquet(landing)
    group.run()
    log = read_changelog(spark, spec.path, stream.schema)
    first, second = (log.where(F.col("batch") == b) for b in (0, 1))
    whole = lambda part: {r.key: [tuple(e) for e in r.events] for r in whole_history(part).collect()}
    assert whole(first) == {k: v for k, (_, v) in brute(data[:-1]).items()}
    assert whole(second) == {k: v for k, (_, v) in brute(data).items() if k == data[-1][2]}
    sizes = [len(r.events) for r in first.where("key = '1'").collect()]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 3
