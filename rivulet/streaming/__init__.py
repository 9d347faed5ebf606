"""Running streaming queries: groups of named, checkpointed queries, sinks, triggers and flush."""

from concurrent.futures import ThreadPoolExecutor

from rivulet.streaming.queries import (
    AVAILABLE_NOW,
    DEFAULT,
    ONCE,
    QueryFailed,
    QueryGroup,
    continuous,
    interval,
)
from rivulet.streaming.sinks import ChangelogWriter, latest_batch, latest_per_key, read_changelog
from rivulet.streaming.telemetry_log import event_publisher
from rivulet.streaming.flush import complete_outer_join, open_aggregates, open_sessions, waiting_join_rows


def _feed_all(replays) -> list[bool]:
    """Land the next slice of every replay; several replays land as concurrent Spark jobs."""
    if len(replays) == 1:
        return [replays[0].feed()]
    with ThreadPoolExecutor(max_workers=len(replays)) as pool:
        return list(pool.map(lambda r: r.feed(), replays))


def run_replay(group: QueryGroup, replays) -> int:
    """Run the group once per replay slice, landing the next slice before each run.

    The first slice lands when a replay's stream is defined. Returns the number of runs.
    Every run after the first restarts the queries from their checkpoints, as a deployed
    query does after a stop.
    """
    first = [r for r in replays if r.fed == 0]
    if first:
        _feed_all(first)
    group.run()
    runs = 1
    while True:
        fed = _feed_all(list(replays))
        if not any(fed):
            return runs
        group.run()
        runs += 1


__all__ = [
    "AVAILABLE_NOW",
    "DEFAULT",
    "ONCE",
    "QueryFailed",
    "QueryGroup",
    "continuous",
    "interval",
    "event_publisher",
    "ChangelogWriter",
    "latest_batch",
    "latest_per_key",
    "read_changelog",
    "complete_outer_join",
    "open_aggregates",
    "open_sessions",
    "waiting_join_rows",
    "run_replay",
]
