"""Batch readers for stored tables and static lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table ``<folder>/<name>.parquet``.

    Nothing is selected here: callers project and filter, and Catalyst pushes both into the
    Parquet scan (``ReadSchema`` / ``PushedFilters``).
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """A stored Parquet table read in place as a stream, ``max_files_per_trigger`` files per
    micro-batch.

    A table stored as a folder of files is streamed as that folder; a table stored as one
    file is streamed from its parent folder with a file-name filter (the file stream source
    reads folders). Nothing is copied, so stateless jobs scale with the table's own files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = table.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def read_header_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A static lookup file with a header line.

    Without ``schema`` every column is read as text and no type is inferred, so a value such as
    ``007`` or ``n/a`` reaches the caller exactly as stored.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_rate(
    spark: SparkSession,
    rows_per_second: int = 1,
    num_partitions: int | None = None,
    ramp_up_seconds: int | None = None,
    micro_batch_rows: int | None = None,
) -> DataFrame:
    """Spark's generated tick stream: ``timestamp TIMESTAMP, value BIGINT`` counting from 0.

    With ``micro_batch_rows`` the ``rate-micro-batch`` source is used, which emits a fixed
    number of rows per batch and so gives repeatable batches.
    """
    if micro_batch_rows is not None:
        reader = spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", micro_batch_rows
        )
    else:
        reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
        if ramp_up_seconds is not None:
            reader = reader.option("rampUpTime", f"{ramp_up_seconds}s")
    if num_partitions is not None:
        reader = reader.option("numPartitions", num_partitions)
    return reader.load()
