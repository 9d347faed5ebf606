"""Readers: stored tables, bounded replays of tables as streams, message topics and CSV lookups."""

from rivulet.sources.tables import read_header_csv, read_rate, read_table, stream_table
from rivulet.sources.replay import Replay, landed_slices, time_cuts
from rivulet.sources.topics import TopicStore, read_topic_stream

__all__ = [
    "read_table",
    "stream_table",
    "read_header_csv",
    "read_rate",
    "Replay",
    "landed_slices",
    "time_cuts",
    "TopicStore",
    "read_topic_stream",
]
