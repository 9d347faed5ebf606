"""Counts per topic partition and minute that lose no record.

Within a topic partition, records arrive in the order of their offsets. A minute is closed once a record has
arrived whose time is at least the delay after the minute's end. Its count is then emitted and leaves the
state; records that come for it later are kept whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.operators.joins import interval_micros

MINUTE = 60_000_000
COUNTED = ["topic", "partition", "minute", "counted"]
RECORD = ["key", "value", "offset", "time", "timestampType"]
OUTPUT = (
    "topic STRING, partition INT, minute BIGINT, counted BIGINT, "
    "key BINARY, value BINARY, offset BIGINT, time BIGINT, timestampType INT"
)


def _in_order(delay: int):
    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, newest, stored = state.get if state.exists else (-1, -(2**63), "{}")
        # Offsets only grow, so one that isn't above the last one seen is a repeated delivery.
        rows = pd.concat([b[b["offset"] > last] for b in batches])
        rows = rows.drop_duplicates("offset").sort_values("offset")
        if rows.empty:
            return
        times = rows["time"].to_numpy()
        before = np.maximum.accumulate(np.concatenate([[newest], times]))
        minutes = times // MINUTE
        late = before[:-1] >= (minutes + 1) * MINUTE + delay
        counts = {int(m): n for m, n in json.loads(stored).items()}
        for minute, n in zip(*np.unique(minutes[~late], return_counts=True)):
            counts[int(minute)] = counts.get(int(minute), 0) + int(n)
        newest = int(before[-1])
        closed = {m: n for m, n in counts.items() if (m + 1) * MINUTE + delay <= newest}
        still_open = {m: n for m, n in counts.items() if m not in closed}
        state.update((int(rows["offset"].iloc[-1]), newest, json.dumps(still_open)))
        topic, partition = key
        if late.any():
            kept = rows[late].assign(topic=topic, partition=partition, minute=minutes[late], counted=None)
            yield kept[COUNTED + RECORD]
        if closed:
            done = pd.DataFrame({"minute": list(closed), "counted": list(closed.values())})
            done = done.assign(topic=topic, partition=partition, **dict.fromkeys(RECORD))
            yield done[COUNTED + RECORD]

    return count


def count_or_keep(records: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Closed minutes with their count, and late records whole; ``late`` tells them apart.

    ``records`` is a stream that delivers each topic partition in offset order, repeated deliveries aside.
    One task orders what a micro-batch brings of a topic partition, so bound that (for Kafka with
    ``maxOffsetsPerTrigger``). Run it in append mode.
    """
    rows = records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("time"), "key", "value", "timestampType")
    found = rows.groupBy("topic", "partition").applyInPandasWithState(
        _in_order(interval_micros(delay)), OUTPUT, "last BIGINT, newest BIGINT, minutes STRING", "Append",
        GroupStateTimeout.NoTimeout,
    )
    return found.withColumn("late", F.col("offset").isNotNull())


def late_records_kept(found: DataFrame) -> DataFrame:
    """The late records of :func:`count_or_keep` as they were received."""
    return found.where("late").select(
        "key", "value", "topic", "partition", "offset", F.timestamp_micros("time").alias("timestamp"), "timestampType"
    )


def open_minutes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Minutes that the query's state still counts."""
    state = spark.read.format("statestore").load(checkpoint)
    minutes = F.explode(F.from_json("value.groupState.minutes", "map<string, bigint>")).alias("minute", "counted")
    return state.select("key.topic", "key.partition", minutes).withColumn("minute", F.col("minute").cast("bigint"))


def minute_totals(found: DataFrame, still_open: DataFrame) -> DataFrame:
    """Records ``counted`` and ``late`` for each topic partition and minute that has any."""
    each = found.select(*COUNTED, F.col("late").cast("bigint").alias("late"))
    rows = each.unionByName(still_open, allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    start = F.timestamp_micros(F.col("minute") * MINUTE).alias("window_start")
    return rows.groupBy("topic", "partition", start).agg(total("counted"), total("late"))
