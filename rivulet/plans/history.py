"""Per-key history jobs over history events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.state import history_last_n_stream, keyed_history as _keyed_history, whole_history
from rivulet.plans.context import JobRun
from rivulet.streaming import latest_per_key, read_changelog

# Rows that a key's history is kept and emitted in, so that no task handles a frequent key's alone.
HISTORY_PARTS = 16
# Events in one state partition, about 100 MB if an event has 2 kB.
STATE_EVENTS = 50_000


def keyed_history(spark: SparkSession, tables: str, key: str = "key", folder: str | None = None) -> DataFrame:
    """Every event of each key, ordered by counter, emitted in update mode when the key gets
    data; the last history per key is returned."""
    run = JobRun(spark, tables, "keyed_history", folder=folder)
    run.divide_state("history_events", STATE_EVENTS)
    hist = _keyed_history(run.stream("history_events"), key=key, parts=HISTORY_PARTS)
    spec = run.group.to_changelog("keyed_history", hist, "update")
    run.group.run()
    log = read_changelog(spark, spec.path, hist.schema)
    # Only keys and batch numbers are compared and sorted; the events pass by, still in their parts.
    last = latest_per_key(log.select("key", "part", "batch", F.col("batch").alias("last")), ["key", "part"])
    last = last.toDF("of_key", "of_part", "last").hint("shuffle_hash")
    newest = F.col("key").eqNullSafe(F.col("of_key")) & (F.col("part") == F.col("of_part"))
    newest &= F.col("batch") == F.col("last")
    return whole_history(log.join(last, newest, "left_semi"))


def history_last_n(
    spark: SparkSession, tables: str, n: int = 100, key: str = "key", folder: str | None = None
) -> DataFrame:
    """Newest ``n`` events per key with the key's running total; state holds at most ``n``
    events per key and survives every restart of the replay."""
    run = JobRun(spark, tables, "history_last_n", folder=folder)
    hist = history_last_n_stream(run.stream("history_events"), n=n, key=key, mode="Append")
    spec = run.group.to_table("history_last_n", hist)
    run.group.run()
    emitted = run.read(spec.path)
    latest = emitted.groupBy("key").agg(
        F.max_by(F.struct("total", "events"), F.col("total")).alias("_last")
    )
    return latest.select("key", "_last.total", "_last.events")
