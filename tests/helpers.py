"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """A UTC time ``seconds`` after 2024-01-01 00:00:00."""
    return BASE + dt.timedelta(seconds=seconds)


def ticks(spark, pairs):
    """A tick table from ``(seconds, value)`` pairs."""
    return spark.createDataFrame([(at(s), v) for s, v in pairs], "timestamp TIMESTAMP, value BIGINT")


def rows(df, *cols):
    """Sorted plain tuples of a DataFrame's rows (optionally only ``cols``)."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)
