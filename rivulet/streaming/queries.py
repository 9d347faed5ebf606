"""Named, checkpointed streaming queries started and stopped as a group.

Every query gets the checkpoint ``<run folder>/checkpoints/<query name>``; names and
checkpoint paths are checked for clashes (within the group and against queries already
active in the session) before any query starts, so one bad query can never take another's
checkpoint. A group runs either until stopped (``start``, each query under its own
trigger: default, processing-time interval, available-now or continuous), or bounded: the
call of ``run`` lets every query work under its own trigger until no data is left. A query on
an interval does so for its first micro-batch; what is left is drained with Spark's
available-now trigger from the same checkpoint, without waiting for further intervals. Later
calls resume from the committed offsets and state.

One loop watches a group's own queries. It records every progress event while they run and hands
new events to ``on_events``, if given. As soon as one query fails, its error text is recorded, the
siblings are stopped cleanly and the error is raised. With ``keep_going`` the siblings run on
instead, and nothing is raised.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.streaming.sinks import ChangelogWriter

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT = None
AVAILABLE_NOW = {"availableNow": True}
ONCE = {"once": True}
POLL_SECONDS = 0.05
# Progress events that Spark keeps for a query between two looks of the watching loop.
KEPT_EVENTS = 10_000


def interval(seconds: float) -> dict:
    """Processing-time trigger: a micro-batch every ``seconds``."""
    return {"processingTime": f"{seconds} seconds"}


def continuous(checkpoint_seconds: float = 1) -> dict:
    """Continuous processing with a checkpoint every ``checkpoint_seconds``."""
    return {"continuous": f"{checkpoint_seconds} seconds"}


class QueryFailed(RuntimeError):
    """A query of a group ended with an exception; the text is Spark's error."""

    def __init__(self, name: str, message: str) -> None:
        super().__init__(f"query {name!r} failed: {message}")
        self.name = name
        self.message = message


@dataclass
class QuerySpec:
    name: str
    writer: DataStreamWriter
    checkpoint: str
    path: str | None
    trigger: dict | None


@dataclass
class QueryGroup:
    """A set of streaming queries sharing one run folder."""

    spark: SparkSession
    folder: str
    state_partitions: int | None = None
    rocksdb: bool = False
    keep_going: bool = False
    on_events: Callable[[list[dict]], None] | None = None
    specs: list[QuerySpec] = field(default_factory=list)
    log: list[dict] = field(default_factory=list)
    runs: int = 0
    _stored: dict[str, int] = field(default_factory=dict)
    _seen: dict[str, tuple] = field(default_factory=dict)
    _failed: set[str] = field(default_factory=set)
    _handed: int = 0

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def table_path(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    # -- declaring queries ---------------------------------------------------------------
    def _add(
        self, name: str, writer: DataStreamWriter, path: str | None, trigger: dict | None
    ) -> QuerySpec:
        if any(s.name == name for s in self.specs):
            raise ValueError(f"query name {name!r} is used twice")
        ckpt = self.checkpoint(name)
        if any(s.checkpoint == ckpt for s in self.specs):
            raise ValueError(f"checkpoint {ckpt!r} is used twice")
        writer = writer.queryName(name).option("checkpointLocation", ckpt)
        spec = QuerySpec(name, writer, ckpt, path, trigger)
        self.specs.append(spec)
        return spec

    def to_table(
        self, name: str, frame: DataFrame, trigger: dict | None = DEFAULT, partition_by: Sequence[str] = ()
    ) -> QuerySpec:
        """Append-mode query into an exactly-once Parquet table (Spark's file sink), with one
        folder for each value of the ``partition_by`` columns."""
        path = self.table_path(name)
        writer = frame.writeStream.format("parquet").option("path", path).outputMode("append")
        writer = writer.partitionBy(*partition_by) if partition_by else writer
        return self._add(name, writer, path, trigger)

    def to_changelog(
        self, name: str, frame: DataFrame, mode: str, trigger: dict | None = DEFAULT
    ) -> QuerySpec:
        """Update- or complete-mode query into a batch-versioned changelog."""
        path = self.table_path(name)
        writer = frame.writeStream.foreach(ChangelogWriter(path, frame.schema)).outputMode(mode)
        return self._add(name, writer, path, trigger)

    def to_console(
        self,
        name: str,
        frame: DataFrame,
        mode: str = "append",
        trigger: dict | None = DEFAULT,
    ) -> QuerySpec:
        """Print every row of each micro-batch with values untruncated.

        The console sink brings each batch to the Spark driver: for small streams only.
        """
        writer = (
            frame.writeStream.format("console")
            .option("truncate", False)
            .option("numRows", 2**31 - 1)
            .outputMode(mode)
        )
        return self._add(name, writer, None, trigger)

    def to_memory(
        self, name: str, frame: DataFrame, mode: str = "append", trigger: dict | None = DEFAULT
    ) -> QuerySpec:
        """Query into an in-memory table named ``name`` on the Spark driver.

        For previews and checks of small streams only: every row is kept on the driver. It is
        one of the sinks continuous processing accepts (with Kafka and the console).
        """
        writer = frame.writeStream.format("memory").outputMode(mode)
        return self._add(name, writer, None, trigger)

    def to_writer(
        self, name: str, writer: DataStreamWriter, trigger: dict | None = DEFAULT
    ) -> QuerySpec:
        """Any prepared writer, e.g. a topic writer from ``TopicStore.writer``."""
        return self._add(name, writer, None, trigger)

    # -- running ------------------------------------------------------------------------
    def _check_active(self) -> None:
        active = {q.name for q in self.spark.streams.active if q.name}
        clash = active.intersection(s.name for s in self.specs)
        if clash:
            raise ValueError(f"queries already active with these names: {sorted(clash)}")

    def _start_with(self, overrides: dict[str, str], start) -> list:
        """Start queries with session settings that each query captures when it starts.

        ``state_partitions`` becomes the shuffle partition count of a query's stateful
        operators on its first run; later runs take it from the checkpoint. ``rocksdb``
        keeps state in RocksDB (native memory and local disk, with changelog
        checkpointing) instead of the executors' JVM heap, for state larger than the heap.
        """
        conf = self.spark.conf
        overrides = {**overrides, "spark.sql.streaming.numRecentProgressUpdates": str(KEPT_EVENTS)}
        if self.state_partitions is not None:
            overrides = {**overrides, "spark.sql.shuffle.partitions": str(self.state_partitions)}
        if self.rocksdb:
            overrides = {
                **overrides,
                "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            }
        before = {k: conf.get(k, None) for k in overrides}
        try:
            for k, v in overrides.items():
                conf.set(k, v)
            return start()
        finally:
            for k, v in before.items():
                if v is None:
                    conf.unset(k)
                else:
                    conf.set(k, v)

    def start(self) -> list[StreamingQuery]:
        """Start every query under its own trigger and leave it running."""
        self._check_active()

        def go():
            out = []
            for s in self.specs:
                writer = s.writer if s.trigger is None else s.writer.trigger(**s.trigger)
                out.append(writer.start())
            return out

        return self._start_with({}, go)

    def await_any(self, queries: list[StreamingQuery], timeout: float | None = None) -> bool:
        """Wait until any of the started ``queries`` ends (or ``timeout`` seconds pass).

        Only these queries are watched, so others that ended earlier in the session do not
        matter. Returns whether a query ended; a failure is raised as ``QueryFailed`` unless the
        group keeps going.
        """
        return self._watch(queries, lambda: any(not q.isActive for q in queries), timeout)

    def run(self) -> None:
        """Process what is available and stop; resumable from the checkpoints.

        Bounded runs skip Spark's no-data micro-batches, which exist only to evict state as
        the watermark moves while no data arrives: the next run's data batch evicts the
        same state, and whatever is left at the end is read by the flush. This halves the
        batches of a bounded replay without changing any result.
        """
        self._check_active()
        self.runs += 1
        own = {s.name: s.trigger for s in self.specs}
        timed = {n for n, t in own.items() if t and t.keys() & {"processingTime", "continuous"}}
        # Continuous processing has no micro-batch to wait for; it starts in ``start`` only.
        first = {n: t for n, t in own.items() if n not in timed or self.runs == 1 and "continuous" not in t}
        self._bounded(first)
        self._bounded(dict.fromkeys(timed - self._failed, AVAILABLE_NOW))

    def _bounded(self, triggers: dict[str, dict | None]) -> None:
        """Run the named queries until no data is left, on an interval for one micro-batch."""
        started: list[StreamingQuery] = []

        def go():
            for spec in self.specs:
                if spec.name in triggers:
                    trigger = triggers[spec.name]
                    started.append((spec.writer.trigger(**trigger) if trigger else spec.writer).start())

        def done(query: StreamingQuery) -> bool:
            trigger = triggers[query.name]
            if not query.isActive or trigger in (AVAILABLE_NOW, ONCE):
                return not query.isActive
            waits = query.status["message"].startswith("Waiting for")
            return waits or trigger is not DEFAULT and query.lastProgress is not None

        try:
            self._start_with({"spark.sql.streaming.noDataMicroBatches.enabled": "false"}, go)
            self._watch(started, lambda: all(map(done, started)))
        finally:
            self._stop(started)

    def _watch(
        self, queries: list[StreamingQuery], done: Callable[[], bool], timeout: float | None = None
    ) -> bool:
        """Record the queries' progress until ``done``; False if ``timeout`` seconds pass first."""
        end = None if timeout is None else time.monotonic() + timeout
        while True:
            finished = done()
            for query in queries:
                self._record_progress(query)
            failed = [q for q in queries if not q.isActive and q.exception() is not None]
            self._failed.update(q.name for q in failed)
            if failed and not self.keep_going:
                self._stop(queries)
                raise QueryFailed(failed[0].name, str(failed[0].exception())) from failed[0].exception()
            self._stop(failed)
            if finished:
                return True
            if end is not None and time.monotonic() >= end:
                return False
            time.sleep(POLL_SECONDS)

    def _stop(self, queries: list[StreamingQuery]) -> None:
        """Stop what still runs and record how each query ended, once."""
        for query in queries:
            if query.isActive:
                query.stop()
            self._record_progress(query)
            run = str(query.runId)
            if self._seen.get(run) != ():
                self._seen[run] = ()
                error = query.exception()
                body = {"id": str(query.id), "runId": run, "name": query.name,
                        "exception": None if error is None else str(error)}
                self.log.append({"kind": "terminated", "body": json.dumps(body)})
        self._hand_over()

    def _hand_over(self) -> None:
        """Give ``on_events`` what was recorded since the last call."""
        new = self.log[self._handed :]
        if new and self.on_events is not None:
            self.on_events(new)
        self._handed += len(new)

    def _record_progress(self, query: StreamingQuery) -> None:
        """Record the progress events since the last look."""
        run, last = str(query.runId), query.lastProgress
        at = lambda p: (p["timestamp"], p["batchId"])
        if last is None or self._seen.get(run) in ((), at(last)):
            return
        for progress in query.recentProgress:
            if run not in self._seen or at(progress) > self._seen[run]:
                self._seen[run] = at(progress)
                self.log.append({"kind": "progress", "body": json.dumps(progress, default=str)})

    def write_log(self, path: str | None = None) -> str:
        """Append the events recorded since the last call to a listener-log table."""
        from rivulet.streaming.telemetry_log import write_events

        path = path or f"{self.folder}/listener_log"
        first = self._stored.get(path, 0)
        write_events(self.spark, self.log[first:], path, first)
        self._stored[path] = len(self.log)
        return path
