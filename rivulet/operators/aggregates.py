"""Keyed counts over streams and tables.

Every aggregate here is a Spark hash aggregate with a partial (map-side) step before the
shuffle, so a hot key costs one partial buffer per task, not one task with all its rows.
In a streaming query the running totals live in Spark's state store.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import minute_of_hour


def minute_of_hour_counts(ticks: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Running count per minute-of-hour key ``'00'``..``'59'`` (at most 60 groups).

    Run it in ``complete`` mode to emit the whole table each batch, or ``update`` mode to
    emit only the keys whose running total changed.
    """
    return ticks.groupBy(minute_of_hour(time_col).alias("key")).count()


def window_counts(
    ticks: DataFrame,
    time_col: str = "timestamp",
    size: str = "1 minute",
    delay: str = "10 seconds",
) -> DataFrame:
    """Count per calendar window of ``size``; with a watermark of ``delay`` each window is
    emitted once, in ``append`` mode, when it is final."""
    return (
        ticks.withWatermark(time_col, delay)
        .groupBy(F.window(time_col, size).alias("window"))
        .count()
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "count",
        )
    )


def _distinct_in_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop repeats within each Arrow batch, so that a hot key costs one row a batch."""
    for pdf in batches:
        yield pdf.drop_duplicates()


def distinct_groups_sql(
    spark: SparkSession, records: DataFrame, key: str = "key", view: str = "record_keys"
) -> DataFrame:
    """Number of distinct non-null keys so far, asked in SQL over a named streaming view.

    The view holds the stream's keys after de-duplication (a stateful de-duplication, which
    Spark allows below an aggregation), and SQL counts its rows. Run it in ``complete`` mode.
    Spark's streaming de-duplication has no map-side step, so each partition first drops
    its own repeated keys: a key carried by a third of all rows reaches the shuffle once per
    partition, not once per row.
    """
    keys = records.where(F.col(key).isNotNull()).select(F.col(key).alias("k"))
    keys = keys.mapInPandas(_distinct_in_batch, keys.schema).dropDuplicates()
    keys.createOrReplaceTempView(view)
    return spark.sql(f"SELECT count(*) AS groups FROM {view}")


def approx_distinct_groups(records: DataFrame, key: str = "key", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null keys.

    The sketch is a fixed array of registers merged by maximum, so the estimate does not
    depend on row order or on how the input is split, and memory does not grow with the
    key space. ``rsd=0.01`` keeps the typical error near 1%.
    """
    return records.agg(F.approx_count_distinct(F.col(key), rsd).alias("groups"))


def record_key_counts(records: DataFrame) -> DataFrame:
    """Running number of records per record key (as UTF-8 text; null keys form one group)."""
    return records.groupBy(F.col("key").cast("string").alias("key")).count()


def topic_window_counts(
    records: DataFrame, size: str = "1 minute", delay: str = "10 seconds"
) -> DataFrame:
    """Distinct records per topic and calendar window of the record time.

    Repeated deliveries of one (topic, partition, offset) are removed within the watermark
    before counting, so the de-duplication state is evicted as event time passes.
    """
    return (
        records.withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
        .groupBy("topic", F.window("timestamp", size).alias("window"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("topic", F.col("window.start").alias("window_start"), "records")
    )


def newest_contacts(contacts: DataFrame) -> DataFrame:
    """One row per ``mail`` with the fields of its newest record (batch or streaming).

    The newest has the largest timestamp, then partition, then offset. The running state is
    one record per mail, and repeated deliveries change nothing.
    """
    order = ["timestamp", "partition", "offset", "name", "department"]
    newest = contacts.groupBy("mail").agg(F.max(F.struct(*order)).alias("newest"))
    return newest.select(
        "mail", "newest.name", "newest.department", F.col("newest.timestamp").alias("updated_at")
    )


def key_sketches(records: DataFrame, error: float = 0.001) -> DataFrame:
    """Per topic and day (UTC), a sketch of its frequent keys and its number of keyed records.

    The sketch tracks a bounded number of keys, however many there are, and overestimates none by more
    than ``error`` times the total. Sketches of several days can be merged with ``approx_top_k_combine``.
    """
    tracked = math.ceil(3.5 / error)  # the sketch's error is 3.5 divided by its size
    day = F.to_date("timestamp").alias("day")
    return records.where(F.col("key").isNotNull()).groupBy("topic", day).agg(
        F.expr(f"approx_top_k_accumulate(hex(key), {tracked})").alias("sketch"), F.count("*").alias("total")
    )


def frequent_keys(sketches: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys with at least ``share`` of their topic's records on a day, and about how many these are.

    None of them has less than ``share - error``.
    """
    most = math.ceil(1 / (share - error))
    found = sketches.select("topic", "day", "total", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
    return found.where(F.col("count") >= share * F.col("total")).select(
        "topic", "day", F.unhex("item").alias("key"), F.col("count").alias("records"), "total"
    )


def name_periods(names: DataFrame, key: str = "departmentId", time_col: str = "timestamp") -> DataFrame:
    """Periods in which a key kept one ``name``, from rows with one name for each key and time."""
    order = Window.partitionBy(key).orderBy(time_col)
    starts = names.withColumn("before", F.lag("name").over(order)).where("before is null or name != before")
    return starts.select(
        key, "name", F.col(time_col).alias("valid_from"), F.lead(time_col).over(order).alias("valid_to")
    )
