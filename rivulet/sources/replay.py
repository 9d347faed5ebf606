"""Bounded replay of a stored table as a stream.

A stored dump (a table of past events) is replayed into a landing folder slice by slice, in
event-time order, and read back with Spark's file stream source. Each slice lands before the
next query run starts, so every slice becomes its own micro-batch and every run after the
first resumes from the query's checkpoint. Because slices follow event time, rows that were
*delivered* late in the dump are not late for the replay, and a watermark never drops them.

The cut points come from one approximate-percentile aggregate over the time column, so only
``slices - 1`` numbers reach the driver whatever the table size. Each slice is written by
a normal distributed Spark write with the slice filter pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

PROGRESS = "cuts ARRAY<BIGINT>, fed INT"


def _micros(col: Column) -> Column:
    return F.unix_micros(col.cast("timestamp"))


def time_cuts(frames: Sequence[tuple[DataFrame, str]], slices: int) -> list[int]:
    """Common cut points (epoch microseconds) for several tables replayed together.

    Streams that are joined on time must be cut at the same instants, otherwise one side
    runs ahead of the other and its watermark evicts state the other side still needs.
    One aggregate of approximate percentiles is the only pass over the data.
    """
    if slices < 2:
        return []
    union = None
    for df, time_col in frames:
        part = df.select(_micros(F.col(time_col)).alias("t"))
        union = part if union is None else union.unionAll(part)
    fractions = [i / slices for i in range(1, slices)]
    cuts = union.agg(F.percentile_approx("t", fractions, 10000)).first()[0]
    return sorted({int(x) for x in cuts or [] if x is not None})


def landed_slices(spark: SparkSession, folder: str) -> tuple[list[int], int] | None:
    """Cut points and number of landed slices that an earlier session left in ``folder``."""
    try:
        row = spark.read.schema(PROGRESS).parquet(f"{folder}-slices").agg(
            F.max("fed").alias("fed"), F.any_value("cuts").alias("cuts")
        ).first()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return None if row["fed"] is None else (list(row["cuts"]), row["fed"])


class Replay:
    """Replays ``table`` into ``folder`` in event-time slices and exposes it as a stream.

    Each slice is filtered from the table by its plain time column, which Spark pushes down to
    the scan. A slice counts as landed once ``<folder>-slices`` names it; one that was cut off
    before is written anew. With ``fed`` and ``cuts`` from :func:`landed_slices` a replay goes on
    where an earlier session stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: DataFrame,
        folder: str,
        time_col: str,
        cuts: Sequence[int],
        fed: int = 0,
    ) -> None:
        self.spark = spark
        self.table = table
        self.folder = folder
        self.time_col = time_col
        self.cuts = list(cuts)
        self.fed = fed

    @property
    def slices(self) -> int:
        return len(self.cuts) + 1

    def _slice_filter(self, i: int) -> Column:
        t, kind = F.col(self.time_col), self.table.schema[self.time_col].dataType
        # A whole number, such as a record's offset, is compared with the cuts as it is.
        at = F.lit if isinstance(kind, IntegralType) else lambda cut: F.timestamp_micros(F.lit(cut))
        if not isinstance(kind, (IntegralType, TimestampType)):
            t = t.cast("timestamp")
        lower = None if i == 0 else t >= at(self.cuts[i - 1])
        upper = None if i == len(self.cuts) else t < at(self.cuts[i])
        if lower is None and upper is None:
            return F.lit(True)
        if lower is None:
            return upper
        cond = lower if upper is None else (lower & upper)
        if i == len(self.cuts):
            # Rows without a time cannot be ordered; they land with the last slice.
            cond = cond | t.isNull()
        return cond

    def feed(self) -> bool:
        """Land the next slice; False when the table is exhausted."""
        if self.fed >= self.slices:
            return False
        part = self.table.where(self._slice_filter(self.fed))
        part.write.mode("overwrite").parquet(f"{self.folder}/slice={self.fed}")
        self.fed += 1
        progress = self.spark.createDataFrame([(self.cuts, self.fed)], PROGRESS)
        progress.write.mode("append").parquet(f"{self.folder}-slices")
        return True

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The landing folder as a streaming DataFrame with the table's schema.

        The first slice lands here if none has, so the folder exists when the stream is
        defined."""
        if self.fed == 0:
            self.feed()
        reader = self.spark.readStream.schema(self.table.schema).option("recursiveFileLookup", True)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder)
