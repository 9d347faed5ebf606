"""Sinks that Spark's file sink cannot cover.

Spark's Parquet file sink is exactly-once but append-only. Aggregates in update or complete
output mode go to a *changelog*: each micro-batch's rows are written as
``<path>/batch=<id>/run=<query run>/part-<partition>.parquet`` by a ``foreach`` writer on the
executors. A retried task rewrites its file, and a file appears only after it is complete
(written aside, then renamed). A batch that a restarted query runs again may be cut into other
partitions, so of each batch only the latest run's files are read. Reading the changelog back gives either the latest row per key (update mode) or
the latest batch (complete mode), always with the batch id available for deduplication.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


class ChangelogWriter:
    """``foreach`` writer: streams one partition of one batch into one Parquet file.

    Rows are written in row groups of ``chunk_rows``, so a task holds at most one chunk in
    memory however many rows its partition emits.
    """

    def __init__(self, path: str, schema: StructType, chunk_rows: int = 8192) -> None:
        self.path = path.rstrip("/")
        self.schema_json = schema.json()
        self.chunk_rows = chunk_rows

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.partition_id = partition_id
        self.epoch_id = epoch_id
        context = TaskContext.get()
        self.run = (context and context.getLocalProperty("spark.jobGroup.id")) or "0"
        self.rows: list[dict] = []
        self.writer = None
        return True

    def process(self, row) -> None:
        values = row.asDict(recursive=True)
        for k, v in values.items():
            if isinstance(v, _dt.datetime) and v.tzinfo is None:
                values[k] = v.astimezone(_dt.timezone.utc)
        self.rows.append(values)
        if len(self.rows) >= self.chunk_rows:
            self._flush()

    def _flush(self) -> None:
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema

        if self.writer is None:
            self.arrow_schema = to_arrow_schema(StructType.fromJson(json.loads(self.schema_json)))
            self.fs, base = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.path))
            folder = f"{base}/batch={self.epoch_id}/run={self.run}"
            self.fs.create_dir(folder, recursive=True)
            self.final = f"{folder}/part-{self.partition_id:05d}.parquet"
            self.aside = f"{folder}/.part-{self.partition_id:05d}-{uuid.uuid4().hex}.tmp"
            self.writer = pq.ParquetWriter(self.aside, self.arrow_schema, filesystem=self.fs)
        self.writer.write_table(pa.Table.from_pylist(self.rows, schema=self.arrow_schema))
        self.rows = []

    def close(self, error) -> None:
        if error is not None:
            if self.writer is not None:
                self.writer.close()
                self.fs.delete_file(self.aside)
            return
        if self.rows:
            self._flush()
        if self.writer is not None:
            self.writer.close()
            self.fs.move(self.aside, self.final)


def changelog_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch", LongType(), False)])


def _last_runs(log: DataFrame) -> DataFrame:
    """Of each batch, the rows of the query run that wrote it last.

    There is one row per batch to compare with, so it goes to the log's rows, not they to it: a large batch
    would otherwise meet in one task.
    """
    runs = log.groupBy("batch", "run").agg(F.max("_metadata.file_modification_time").alias("at"))
    last = runs.groupBy("batch").agg(F.max(F.struct("at", "run"))["run"].alias("run"))
    return log.join(F.broadcast(last), ["batch", "run"], "left_semi").drop("run")


def read_changelog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a changelog with their ``batch`` id; empty if nothing was written."""
    try:
        full = StructType([*changelog_schema(schema).fields, StructField("run", StringType())])
        return _last_runs(spark.read.schema(full).parquet(path))
    except Exception as exc:  # a changelog with no batch yet has no folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], changelog_schema(schema))
        raise


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Update-mode result: each key's row from the last batch that emitted it.

    One row per key per batch, so ``max_by`` over the batch id is exact; it aggregates
    partially before the shuffle, so a hot key costs one small buffer per task.
    """
    values = [c for c in log.columns if c not in keys and c != "batch"]
    packed = F.struct(*[F.col(c) for c in values])
    out = log.groupBy(*keys).agg(F.max_by(packed, F.col("batch")).alias("_last"))
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def latest_batch(log: DataFrame) -> DataFrame:
    """Complete-mode result: the whole table as emitted by the last batch.

    The last batch number comes from the partition column alone (no data columns are
    read); filtering on it as a literal lets Spark prune every older batch's folder.
    """
    last = log.agg(F.max("batch").alias("batch")).first()["batch"]
    if last is None:
        return log.drop("batch")
    return log.where(F.col("batch") == F.lit(last)).drop("batch")


def publish_to_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Append rows to a database table with Spark's JDBC writer.

    Connection settings and credentials come from the caller. Rows are inserted in
    batches of ``batch_size`` from at most ``num_partitions`` parallel connections. Delivery
    is at least once: keep the ``batch`` column of a changelog to drop repeats downstream.
    """
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    if num_partitions is not None:
        props.setdefault("numPartitions", str(num_partitions))
    rows.write.jdbc(url, table, mode="append", properties=props)
