"""Running counts over streams under complete, update and append output modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.aggregates import (
    approx_distinct_groups,
    distinct_groups_sql,
    frequent_keys,
    key_sketches,
    minute_of_hour_counts,
    name_periods,
    record_key_counts as _record_key_counts,
    topic_window_counts as _topic_window_counts,
    window_counts,
)
from rivulet.operators.late import count_or_keep, minute_totals, open_minutes
from rivulet.plans.context import REPLAY_SLICES, JobRun
from rivulet.streaming import (
    latest_batch,
    latest_per_key,
    open_aggregates,
    read_changelog,
    run_replay,
)


def count_complete(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Ticks per minute-of-hour, the whole table emitted every batch; the last one returned."""
    run = JobRun(spark, tables, "count_complete", folder=folder)
    counts = minute_of_hour_counts(run.stream("rate_ticks"))
    spec = run.group.to_changelog("minute_counts_complete", counts, "complete")
    run.group.run()
    return latest_batch(read_changelog(spark, spec.path, counts.schema))


def count_update(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Ticks per minute-of-hour, emitting only changed keys; the last row per key returned."""
    run = JobRun(spark, tables, "count_update", folder=folder)
    counts = minute_of_hour_counts(run.stream("rate_ticks"))
    spec = run.group.to_changelog("minute_counts_update", counts, "update")
    run.group.run()
    return latest_per_key(read_changelog(spark, spec.path, counts.schema), ["key"])


def count_append(
    spark: SparkSession, tables: str, delay: str = "10 seconds", slices: int = REPLAY_SLICES, folder: str | None = None
) -> DataFrame:
    """Ticks per calendar minute, each window emitted once when final.

    Windows still open when the bounded input ends are final too; they are read from the
    query's state after its last batch."""
    run = JobRun(spark, tables, "count_append", folder=folder)
    replay = run.replay("rate_ticks", slices=slices)
    counts = window_counts(replay.stream(), delay=delay)
    spec = run.group.to_table("minute_windows", counts)
    run_replay(run.group, [replay])
    still_open = open_aggregates(spark, spec.checkpoint).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "count",
    )
    return run.read(spec.path).unionByName(still_open)


def count_groups(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Distinct record keys so far, asked in SQL over a named streaming view."""
    run = JobRun(spark, tables, "count_groups", folder=folder)
    groups = distinct_groups_sql(spark, run.stream("topic_records"), "key", "record_keys")
    spec = run.group.to_changelog("record_key_groups", groups, "complete")
    run.group.run()
    return latest_batch(read_changelog(spark, spec.path, groups.schema))


def count_groups_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct record keys with a fixed-size sketch."""
    run = JobRun(spark, tables, "count_groups_approx")
    return approx_distinct_groups(run.table("topic_records"))


def record_key_counts(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Running records per record key, emitted in update mode; the last row per key."""
    run = JobRun(spark, tables, "record_key_counts", folder=folder)
    counts = _record_key_counts(run.stream("topic_records"))
    spec = run.group.to_changelog("record_key_counts", counts, "update")
    run.group.run()
    return latest_per_key(read_changelog(spark, spec.path, counts.schema), ["key"])


def topic_window_counts(
    spark: SparkSession, tables: str, delay: str = "10 seconds", slices: int = REPLAY_SLICES, folder: str | None = None
) -> DataFrame:
    """Distinct records per topic and calendar minute, de-duplicated within the watermark."""
    run = JobRun(spark, tables, "topic_window_counts", folder=folder)
    replay = run.replay("topic_records", slices=slices)
    counts = _topic_window_counts(replay.stream(), delay=delay)
    spec = run.group.to_table("topic_minutes", counts)
    run_replay(run.group, [replay])
    still_open = open_aggregates(spark, spec.checkpoint).select(
        "topic", F.col("window.start").alias("window_start"), F.col("count").alias("records")
    )
    return run.read(spec.path).unionByName(still_open)


def busiest_keys(
    spark: SparkSession, tables: str, share: float = 0.01, error: float = 0.001,
    folder: str | None = None,
) -> DataFrame:
    """Record keys with at least ``share`` of a topic's daily traffic, from sketches of bounded size.

    The daily sketches stay in the run folder and can be merged into longer periods.
    """
    run = JobRun(spark, tables, "busiest_keys", folder=folder)
    sketches = key_sketches(run.stream("topic_records"), error)
    spec = run.group.to_changelog("busiest_keys", sketches, "update")
    run.group.run()
    daily = latest_per_key(read_changelog(spark, spec.path, sketches.schema), ["topic", "day"])
    return frequent_keys(daily, share, error)


def department_history(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """One row per period in which a department kept one name.

    The running query keeps each department's name at each time. A late row changes only its own time;
    the periods around it follow when the table is read.
    """
    run = JobRun(spark, tables, "department_history", folder=folder)
    named = run.stream("dept_stream").where("departmentId is not null and name is not null")
    names = named.groupBy("departmentId", "timestamp").agg(F.max("name").alias("name"))
    spec = run.group.to_changelog("department_history", names, "update")
    run.group.run()
    log = read_changelog(spark, spec.path, names.schema)
    return name_periods(latest_per_key(log, ["departmentId", "timestamp"]))


def late_rows_kept(
    spark: SparkSession, tables: str, delay: str = "10 seconds", portion: int = 1_000_000, folder: str | None = None
) -> DataFrame:
    """Records per topic partition and minute: those counted in time, and those that came too late.

    Late records go whole to the folder ``late=true`` of the job's table while the query runs, where they can
    be counted again or corrected. Each micro-batch takes at most ``portion`` offsets of a topic partition.
    """
    run = JobRun(spark, tables, "late_rows_kept", folder=folder)
    replay = run.replay_by_offset("topic_records", portion)
    found = count_or_keep(replay.stream(), delay)
    spec = run.group.to_table("late_rows_kept", found, partition_by=["late"])
    run_replay(run.group, [replay])
    return minute_totals(run.read(spec.path, found.schema), open_minutes(spark, spec.checkpoint))
