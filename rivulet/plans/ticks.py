"""Jobs over the tick stream: text copies under each output mode and trigger, guarded
streams, routing, fan-out, topics and the restart check.

These jobs keep no event-time state, so they stream the stored ticks in place (no copy) and
return what their sinks hold. The restart check replays the ticks slice by slice instead,
stopping and restarting its query between slices.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.telemetry import query_outcomes
from rivulet.operators.transforms import (
    HISTORY_EVENT,
    attach_constants,
    conform_schema,
    derive_departments,
    derive_employees,
    filter_range,
    guard_rows,
    project_as_text,
    rename_drop,
    tag_by_modulo,
)
from rivulet.plans.context import JobRun
from rivulet.plans.constants import HISTORY_DOC
from rivulet.streaming import (
    AVAILABLE_NOW,
    DEFAULT,
    event_publisher,
    interval,
    read_changelog,
    run_replay,
)


def _text_copy(
    spark: SparkSession, tables: str, job: str, trigger, name: str, folder: str | None = None
) -> DataFrame:
    run = JobRun(spark, tables, job, folder=folder)
    spec = run.group.to_table(name, project_as_text(run.stream("rate_ticks")), trigger)
    run.group.run()
    return run.read(spec.path)


def ticks_to_console(
    spark: SparkSession, tables: str, echo: bool = False, folder: str | None = None
) -> DataFrame:
    """Ticks as text under a named, checkpointed query; every printed row, all batches.

    The rows go to a table sink so that they can be kept and checked. With ``echo`` a second
    named query also prints each batch whole; the console brings every batch to the Spark
    driver, so keep it for small streams. The
    query is restarted once from its checkpoint, which prints and writes nothing again.
    """
    run = JobRun(spark, tables, "ticks_to_console", folder=folder)
    text = project_as_text(run.stream("rate_ticks"))
    spec = run.group.to_table("ticks_console", text)
    if echo:
        run.group.to_console("ticks_console_print", text)
    run.group.run()
    run.group.run()
    return run.read(spec.path)


def mode_append(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Ticks as text in the default append output mode: each row once."""
    return _text_copy(spark, tables, "mode_append", DEFAULT, "ticks_append", folder)


def trigger_default(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Ticks as text with no trigger interval: a batch as soon as the last one ends."""
    return _text_copy(spark, tables, "trigger_default", DEFAULT, "ticks_default_trigger", folder)


def trigger_interval(
    spark: SparkSession, tables: str, seconds: float = 20, folder: str | None = None
) -> DataFrame:
    """Ticks as text on a processing-time trigger (20 seconds by default)."""
    return _text_copy(spark, tables, "trigger_interval", interval(seconds), "ticks_interval", folder)


def trigger_once(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Ticks as text, each run processing what is available and stopping by itself.

    A second run on the same checkpoint finds no new data and writes nothing. Given a
    ``folder``, a later session resumes from the checkpoint there and adds new files only.
    """
    run = JobRun(spark, tables, "trigger_once", folder=folder)
    text = project_as_text(run.stream("rate_ticks"))
    spec = run.group.to_table("ticks_once", text, AVAILABLE_NOW)
    run.group.run()
    run.group.run()
    return run.read(spec.path)


def mode_update(
    spark: SparkSession, tables: str, seconds: float = 10, folder: str | None = None
) -> DataFrame:
    """Ticks as text in update output mode; without an aggregate every row comes once."""
    run = JobRun(spark, tables, "mode_update", folder=folder)
    stream = project_as_text(run.stream("rate_ticks"))
    spec = run.group.to_changelog("ticks_update", stream, "update", interval(seconds))
    run.group.run()
    return read_changelog(spark, spec.path, stream.schema).drop("batch")


def checkpoint_resume(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """A named tick query stopped after each slice and restarted from its checkpoint;
    the file sink holds every row once."""
    run = JobRun(spark, tables, "checkpoint_resume", folder=folder)
    replay = run.replay("rate_ticks")
    spec = run.group.to_table("ticks_resume", replay.stream().select("timestamp", "value"))
    run_replay(run.group, [replay])
    return run.read(spec.path)


def fan_out_mixed_triggers(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """One tick stream under default, run-once and 20-second triggers, one sink each."""
    run = JobRun(spark, tables, "fan_out_mixed_triggers", folder=folder)
    text = project_as_text(run.stream("rate_ticks"))
    specs = {
        "default": run.group.to_table("default", text, DEFAULT),
        "once": run.group.to_table("once", text, AVAILABLE_NOW),
        "interval": run.group.to_table("interval", text, interval(20)),
    }
    run.group.run()
    out = None
    for query, spec in specs.items():
        part = run.read(spec.path).select(F.lit(query).alias("query"), "timestamp", "value")
        out = part if out is None else out.unionByName(part)
    return out


def route(
    spark: SparkSession, tables: str, servers: str | None = None, folder: str | None = None
) -> DataFrame:
    """Small counters to a topic, large ones to a table; 20..30 reach neither sink."""
    run = JobRun(spark, tables, "route", servers, folder=folder)
    ticks = run.stream("rate_ticks")
    low = project_as_text(filter_range(ticks, F.col("value") < 20))
    high = project_as_text(
        filter_range(filter_range(ticks, F.col("value") > 21), F.col("value") > 30)
    )
    low_records = low.select(
        F.to_json(F.struct("timestamp", "value")).cast("binary").alias("value")
    )
    run.group.to_writer("route_low", run.topics.writer(low_records, "ticks.low", "route_low"))
    high_spec = run.group.to_table("route_high", high)
    run.group.run()
    low_back = run.topics.read(spark, "ticks.low").select(
        F.from_json(F.col("value").cast("string"), "timestamp STRING, value STRING").alias("r")
    ).select(F.lit("low").alias("branch"), "r.timestamp", "r.value")
    high_back = run.read(high_spec.path).select(F.lit("high").alias("branch"), "timestamp", "value")
    return low_back.unionByName(high_back)


def guard_rows_job(
    spark: SparkSession, tables: str, limit: int = 30,
    message: str = "tick counter above the allowed limit",
    folder: str | None = None,
) -> DataFrame:
    """Ticks passed through unchanged; the query fails on the first counter above ``limit``.

    The failure is recorded with its error text in the run's listener log and raised as
    ``QueryFailed``; the failing batch commits no output.
    """
    run = JobRun(spark, tables, "guard_rows", folder=folder)
    guarded = guard_rows(
        run.stream("rate_ticks").select("timestamp", "value"), F.col("value") > F.lit(limit),
        f"{message} ({limit})",
    )
    spec = run.group.to_table("guarded_ticks", guarded)
    try:
        run.group.run()
    finally:
        run.group.write_log()
    return run.read(spec.path)


def publish_own_metrics(
    spark: SparkSession, tables: str, limit: int = 30,
    message: str = "tick counter above the allowed limit", metrics_topic: str = "ticks.metrics",
    error_topic: str = "ticks.errors", servers: str | None = None, folder: str | None = None,
) -> DataFrame:
    """Two tick queries whose own progress and errors go to topics while they run.

    ``copy`` passes every tick on. ``guard`` does too, but fails with ``message`` on a counter above ``limit``;
    ``copy`` and the publishing go on. Returned is what the topics say of this run: rows read or error
    text of each query.
    """
    run = JobRun(spark, tables, "publish_own_metrics", servers, folder=folder)
    group = run.group
    group.keep_going = True
    group.on_events = event_publisher(spark, run.topics, metrics_topic, error_topic)
    ticks = run.stream("rate_ticks").select("timestamp", "value")
    group.to_table("copy", ticks, interval(10))
    group.to_table("guard", guard_rows(ticks, F.col("value") > F.lit(limit), message), interval(10))
    group.run()
    ended = [json.loads(e["body"]) for e in group.log if e["kind"] == "terminated"]
    runs = spark.createDataFrame([(e["name"], e["runId"]) for e in ended], "query STRING, runId STRING")
    topics = (run.topics.read(spark, t) for t in (metrics_topic, error_topic))
    return query_outcomes(*topics, runs)


def ticks_to_topic(
    spark: SparkSession, tables: str, topic: str = "ticks", servers: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Each tick counter as UTF-8 decimal text to a topic, with no key."""
    run = JobRun(spark, tables, "ticks_to_topic", servers, folder=folder)
    values = run.stream("rate_ticks").select(
        F.col("value").cast("string").cast("binary").alias("value")
    )
    writer = run.topics.writer(values, topic, "ticks_to_topic")
    run.group.to_writer("ticks_to_topic", writer, interval(10))
    run.group.run()
    return run.topics.read(spark, topic)


def ticks_fan_out_to_topic(
    spark: SparkSession, tables: str, topic: str = "ticks", servers: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Two independently named queries publish the same ticks to one topic."""
    run = JobRun(spark, tables, "ticks_fan_out_to_topic", servers, folder=folder)
    values = run.stream("rate_ticks").select(
        F.col("value").cast("string").cast("binary").alias("value")
    )
    for name in ("ticks_publisher_a", "ticks_publisher_b"):
        run.group.to_writer(name, run.topics.writer(values, topic, name), interval(10))
    run.group.run()
    return run.topics.read(spark, topic)


def split_by_modulo(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Every tick tagged 'department' (counter divisible by ``n``) or 'employee'."""
    ticks = JobRun(spark, tables, "split_by_modulo").table("rate_ticks")
    return tag_by_modulo(ticks.select("timestamp", "value"), "value", n)


def derive_employees_job(spark: SparkSession, tables: str) -> DataFrame:
    """The employee stream derived from ticks not divisible by ten."""
    return derive_employees(JobRun(spark, tables, "derive_employees").table("rate_ticks"))


def derive_departments_job(spark: SparkSession, tables: str) -> DataFrame:
    """The department stream derived from ticks divisible by ten."""
    return derive_departments(JobRun(spark, tables, "derive_departments").table("rate_ticks"))


def rename_drop_job(spark: SparkSession, tables: str) -> DataFrame:
    """Department events with join-ready names: depTimestamp and id."""
    dept = JobRun(spark, tables, "rename_drop").table("dept_stream")
    return rename_drop(dept, {"timestamp": "depTimestamp", "departmentId": "id"}).select(
        "depTimestamp", "name", "id"
    )


def attach_constants_job(
    spark: SparkSession, tables: str, key: int = 1, doc: str = HISTORY_DOC
) -> DataFrame:
    """Ticks shaped into history events: text time and counter, a constant key and three
    copies of one JSON document, bound to the record by name."""
    ticks = JobRun(spark, tables, "attach_constants").table("rate_ticks")
    shaped = attach_constants(ticks, {"key": key, "data1": doc, "data2": doc, "data3": doc})
    return conform_schema(shaped, HISTORY_EVENT)


# DuckDB statement of attach_constants over the stored ticks, with the default document.
ATTACH_CONSTANTS_SQL = (
    "SELECT CAST(timezone('UTC', \"timestamp\") AS VARCHAR) AS \"timestamp\", "
    "CAST(\"value\" AS VARCHAR) AS \"value\", '1' AS \"key\", "
    f"'{HISTORY_DOC}' AS data1, '{HISTORY_DOC}' AS data2, '{HISTORY_DOC}' AS data3 "
    "FROM rate_ticks"
)
