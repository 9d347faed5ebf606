"""What every job needs: the session in UTC, a fresh run folder, its tables and replays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.session import cluster_cores, ensure_utc, run_folder
from rivulet.sources import Replay, TopicStore, landed_slices, read_table, stream_table, time_cuts
from rivulet.streaming import QueryGroup

# Time column each stored stream is replayed by; history times are stored as text.
TIME_COLUMNS = {
    "rate_ticks": "timestamp",
    "staff_stream": "timestamp",
    "dept_stream": "timestamp",
    "topic_records": "timestamp",
    "history_events": "timestamp",
}

# Micro-batches a bounded replay is cut into. State lives in RocksDB, so its size is not bound
# by the executors' memory.
REPLAY_SLICES = 2


class JobRun:
    """One run of a job over the tables in ``tables``."""

    def __init__(
        self, spark: SparkSession, tables: str, job: str, servers: str | None = None,
        folder: str | None = None,
    ) -> None:
        ensure_utc(spark)
        self.spark = spark
        self.tables = tables
        self.job = job
        # A fresh folder, or one given to resume from the checkpoints of an earlier session.
        self.folder = folder.rstrip("/") if folder else run_folder(spark, job)
        self._resumed = folder is not None
        # Stateful operators get one state partition per core of the cluster.
        self.group = QueryGroup(spark, self.folder, cluster_cores(spark), rocksdb=True)
        self._topics: TopicStore | None = None
        self._servers = servers

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name)

    def stream(self, name: str) -> DataFrame:
        """A stored table read in place as a stream (for jobs that keep no event-time
        state, where neither the order nor the cut of batches can change the result)."""
        return stream_table(self.spark, self.tables, name)

    def divide_state(self, name: str, rows: int) -> None:
        """Give stateful operators that keep every row of a stored table one state partition for so
        many ``rows``, but no fewer than before; call it before the queries first run."""
        least = self.group.state_partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.group.state_partitions = max(least, -(-self.table(name).count() // rows))

    def replays(
        self, names: Sequence[str], frames: Sequence[DataFrame] | None = None,
        slices: int = REPLAY_SLICES,
    ) -> list[Replay]:
        """Replays of several stored streams, cut at common event-time instants.

        In a folder that an earlier session used, they keep its cuts and go on after it.
        """
        frames = list(frames) if frames is not None else [self.table(n) for n in names]
        folders = [f"{self.folder}/landing/{n}" for n in names]
        landed = [landed_slices(self.spark, f) if self._resumed else None for f in folders]
        cuts = next((was[0] for was in landed if was), None)
        if cuts is None:
            cuts = time_cuts([(f, TIME_COLUMNS[n]) for f, n in zip(frames, names)], slices)
        return [
            Replay(self.spark, frame, folder, TIME_COLUMNS[n], cuts, was[1] if was else 0)
            for frame, n, folder, was in zip(frames, names, folders, landed)
        ]

    def replay(self, name: str, frame: DataFrame | None = None, slices: int = REPLAY_SLICES) -> Replay:
        return self.replays([name], None if frame is None else [frame], slices)[0]

    @property
    def topics(self) -> TopicStore:
        """Kafka topics when the job was given servers, else topic folders of this run."""
        if self._topics is None:
            self._topics = TopicStore(servers=self._servers, folder=f"{self.folder}/topics")
        return self._topics

    def replay_by_offset(self, name: str, portion: int) -> Replay:
        """A replay of topic records in offset order, at most ``portion`` offsets of each topic
        partition at a time, as a topic itself would deliver them."""
        frame, folder = self.table(name), f"{self.folder}/landing/{name}"
        landed = landed_slices(self.spark, folder) if self._resumed else None
        if landed is None:
            last = frame.agg(F.max("offset").alias("last")).first()["last"] or 0
            landed = list(range(portion, last + 1, portion)), 0
        return Replay(self.spark, frame, folder, "offset", *landed)

    def read(self, path: str, schema: StructType | None = None) -> DataFrame:
        """A table of this run; give the ``schema`` if it may have no rows and so no files."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def store(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a table of this run folder."""
        rows.write.mode("append").parquet(self.group.table_path(name))

    def stored(self, name: str, schema: str) -> DataFrame:
        """A table of this run folder; empty if no session has written it yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.group.table_path(name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise
