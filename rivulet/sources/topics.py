"""Message topics.

With bootstrap servers, topics are Kafka topics read and written through Spark's own ``kafka``
format. Without them, a ``TopicStore`` keeps each topic as a folder of Parquet files in the
record layout (``key BINARY, value BINARY``), one sub-folder per producing query so that two
queries can publish to one topic without sharing a sink log. Reading a topic back unions the
committed output of its producers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def read_topic_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Subscribe to one Kafka topic; a new query starts at ``starting_offsets``."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


class TopicStore:
    """Publishes streams to topics and reads topics back."""

    def __init__(self, servers: str | None = None, folder: str | None = None) -> None:
        if servers is None and folder is None:
            raise ValueError("a TopicStore needs Kafka servers or a folder")
        self.servers = servers
        self.folder = folder.rstrip("/") if folder else None
        self._producers: dict[str, list[str]] = {}

    def producer_path(self, topic: str, producer: str) -> str:
        return f"{self.folder}/{topic}/{producer}"

    def writer(self, records: DataFrame, topic: str, producer: str) -> DataStreamWriter:
        """A stream writer that publishes ``key`` (if present) and ``value`` to ``topic``.

        Only key and value are sent: a ``topic`` or ``partition`` column of the input does not
        route records, the topic is the caller's.
        """
        cols = [c for c in ("key", "value") if c in records.columns]
        out = records.select(*cols)
        if "key" not in cols:
            out = out.select(F.lit(None).cast("binary").alias("key"), "value")
        if self.servers is not None:
            return (
                out.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", topic)
            )
        path = self.producer_path(topic, producer)
        self._producers.setdefault(topic, [])
        if path not in self._producers[topic]:
            self._producers[topic].append(path)
        out = out.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        return out.writeStream.format("parquet").option("path", path)

    def publish(self, records: DataFrame, topic: str, producer: str) -> None:
        """Batch-publish ``key``/``value`` records (a table, not a stream) to ``topic``."""
        key = F.col("key") if "key" in records.columns else F.lit(None)
        out = records.select(key.cast("binary").alias("key"), F.col("value").cast("binary"))
        if self.servers is not None:
            (out.write.format("kafka").option("kafka.bootstrap.servers", self.servers)
             .option("topic", topic).save())
            return
        path = self.producer_path(topic, producer)
        self._producers.setdefault(topic, [])
        if path not in self._producers[topic]:
            self._producers[topic].append(path)
        out.write.mode("append").parquet(path)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """What ``topic`` holds now, as ``key BINARY, value BINARY`` records."""
        if self.servers is not None:
            return (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
                .load()
                .select("key", "value")
            )
        paths = self._producers.get(topic, [])
        if not paths:
            return spark.createDataFrame([], "key BINARY, value BINARY")
        frames = [spark.read.parquet(p).select("key", "value") for p in paths]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
