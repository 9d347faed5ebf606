"""Query telemetry as a table.

Progress and termination events of a query group are appended to a table with the same
layout as a streaming-listener log (``seq, logged_at, kind, body``), so the telemetry
operators read what this library records and what a deployed listener writes alike.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from rivulet.sources.topics import TopicStore


def write_events(spark: SparkSession, events: list[dict], path: str, first: int = 0) -> None:
    """Append ``events``, numbered from ``first``."""
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(i, now, e["kind"], e["body"]) for i, e in enumerate(events, first)]
    df = spark.createDataFrame(rows, "seq BIGINT, logged_at TIMESTAMP, kind STRING, body STRING")
    df.write.mode("append").parquet(path)


def event_publisher(
    spark: SparkSession, topics: TopicStore, metrics: str, errors: str
) -> Callable[[list[dict]], None]:
    """A group's ``on_events`` that publishes its events to topics while it runs.

    Progress goes to ``metrics`` as Spark's own JSON. For each failed query, ``errors`` gets a JSON record
    with its ``name``, ``runId`` and error text. The key of each record is the query's name.
    """

    def publish(events: list[dict]) -> None:
        bodies = {kind: [e["body"] for e in events if e["kind"] == kind] for kind in ("progress", "terminated")}
        failures = [b for b in bodies["terminated"] if json.loads(b)["exception"] is not None]
        for topic, values in ((metrics, bodies["progress"]), (errors, failures)):
            if values:
                rows = [(json.loads(v)["name"], v) for v in values]
                topics.publish(spark.createDataFrame(rows, "key STRING, value STRING").coalesce(1), topic, "metrics")

    return publish
