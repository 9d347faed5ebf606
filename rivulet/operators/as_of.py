"""Names as they were at an event's time, from a stream of renamings.

A name holds from its renaming to the next one of the same key. Both inputs are streams, and a renaming
may arrive after an event that it concerns: events wait until the watermark has passed their time,
when no such renaming can come any more, and are emitted once. Superseded names leave the state as
soon as no waiting or future event can need them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

SALT = "_salt"
#: Stands for a missing key or name between the steps, where nulls would turn counters into floats.
NONE = -(2**63)
LABELLED = "id BIGINT, time BIGINT, key BIGINT, name STRING, named BIGINT"
#: Rows of a group: events have no name, renamings no id; ``owner`` is their key.
ROWS = {"id": "int64", "time": "int64", "owner": "int64", "name": "object"}


def _labelled(events: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
    """Each event with the newest name of its key not after it; ``names`` are in order of time."""
    places = names[["time", "owner"]].assign(place=np.arange(len(names)))
    found = pd.merge_asof(events[["id", "time", "owner"]].sort_values("time"), places, on="time", by="owner")
    place = found.pop("place").fillna(-1).astype("int64")
    # One row more, which place -1 means, for events without a name.
    found["name"] = np.append(names["name"].to_numpy(object), "")[place]
    found["named"] = np.append(names["time"].to_numpy("int64"), NONE)[place]
    return found.rename(columns={"owner": "key"})


def _parted(parts: list[pd.DataFrame]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Events, each once, and the names of each key and time, of several at one time the greatest."""
    # A group that timed out comes with no rows, and those without types.
    rows = pd.concat([p[list(ROWS)] for p in parts], ignore_index=True).astype(ROWS)
    named = rows["name"].notna()
    events = rows[~named].drop_duplicates(["owner", "id"], keep="last")
    names = rows[named].sort_values(["time", "owner", "name"]).drop_duplicates(["time", "owner"], keep="last")
    return events, names


def _text(rows: pd.DataFrame) -> str:
    return json.dumps({c: rows[c].tolist() for c in ROWS})


def _stored(text: str) -> pd.DataFrame:
    return pd.DataFrame(json.loads(text)).astype(ROWS)


def _name_events(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    events, names = _parted([*(map(_stored, state.get) if state.exists else []), *batches])
    # Spark drops later rows that are not after the watermark, so events up to it are final.
    passed = state.getCurrentWatermarkMs() * 1000
    final = events["time"] <= passed
    if final.any():
        yield _labelled(events[final], names)
    waiting, past = events[~final], names["time"] <= passed
    names = pd.concat([names[past].drop_duplicates("owner", keep="last"), names[~past]])
    if names.empty and waiting.empty:
        if state.exists:
            state.remove()
        return
    state.update((_text(names), _text(waiting)))
    if len(waiting):
        state.setTimeoutTimestamp(int(max(waiting["time"].min(), passed)) // 1000 + 1)


def name_as_of(
    events: DataFrame,
    renamings: DataFrame,
    key: str,
    id_col: str,
    time_col: str = "timestamp",
    name_col: str = "name",
    delay: str = "10 seconds",
    salts: int = 8,
    groups: int = 256,
) -> DataFrame:
    """Every event (one row for each ``id_col``) with the name that its ``key`` had at its time.

    The name is that of the newest renaming not after the event; of several at one time, the
    greatest in code point order. Renamings without a key or a name are left out; events without a
    key, or before any renaming, get none. Rows without a time and events without an id are left out.
    Run it in append mode, and read the result through :func:`with_times`.

    A key's events are spread over ``salts`` tasks, each with a copy of the key's few names, so that a
    key with a large share of the events doesn't fall to one task. State is kept for ``groups`` of many
    keys: a Python worker holds something for every group of its task, so there must not be one for each key.
    """
    at = F.col(time_col).alias("at")
    known = events.withWatermark(time_col, delay).where(F.col(id_col).isNotNull()).select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(NONE)).alias("key"),
        F.pmod(F.xxhash64(id_col), F.lit(salts)).cast("int").alias(SALT),
        at,
        F.col(id_col).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("name"),
    )
    named = renamings.withWatermark(time_col, delay).where(F.col(key).isNotNull() & F.col(name_col).isNotNull())
    named = named.select(
        F.col(key).cast("bigint").alias("key"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias(SALT),
        at,
        F.lit(NONE).alias("id"),
        F.col(name_col).alias("name"),
    )
    rows = known.union(named).where("at is not null").withColumn("time", F.unix_micros("at"))
    folded = F.col("key").bitwiseXOR(F.shiftrightunsigned("key", 8)).bitwiseXOR(F.shiftrightunsigned("key", 16))
    group = F.pmod(F.pmod(folded, F.lit(groups)) + F.col(SALT) * (groups // salts), F.lit(groups))
    rows = rows.select(group.alias("key"), "at", "id", "time", F.col("key").alias("owner"), "name")
    return rows.groupBy("key").applyInPandasWithState(
        _name_events, LABELLED, "names STRING, waiting STRING", "Append", GroupStateTimeout.EventTimeTimeout
    )


def waiting_events(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The events that still wait in the query's state, labelled as at the end of all input."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for states in batches:
            for texts in states.itertuples(index=False):
                yield _labelled(*_parted(list(map(_stored, texts))))

    state = spark.read.format("statestore").load(checkpoint)
    return state.select("value.groupState.names", "value.groupState.waiting").mapInPandas(label, LABELLED)


def with_times(labelled: DataFrame, key: str, id_col: str, time_col: str = "timestamp", name_col: str = "name") -> DataFrame:
    """Labelled events under their own column names, with ``named_at``, the time of the renaming."""
    return labelled.select(
        F.col("id").alias(id_col),
        F.timestamp_micros("time").alias(time_col),
        F.nullif("key", F.lit(NONE)).alias(key),
        F.when(F.col("named") != NONE, F.col("name")).alias(name_col),
        F.timestamp_micros(F.nullif("named", F.lit(NONE))).alias("named_at"),
    )
