"""Per-key history of events.

``keyed_history`` keeps every event of a key and emits the key's whole history, ordered by
its counter read as a whole number, whenever the key gets data. It is a streaming
aggregation (``collect_list`` with partial aggregation), so it needs no Python on the
executors; its state grows with the input, by design. A frequent key's history can be kept in
parts, so that only ``whole_history``, which puts them together, holds it in one task.

``history_last_n`` keeps only the newest ``n`` events per key, so state stays bounded even
under a hot key. On a stream it is an ``applyInPandasWithState`` fold whose state is at most
``n`` events and a total; on a table it is an exact two-level top-n. Both first keep each
key's newest ``n`` rows inside every input partition (a map-side combine with
``mapInPandas``), so a hot key reaches the shuffle as at most ``n`` rows per partition and no
single task sorts its full row set.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rivulet.functions import whole_number
from rivulet.operators.transforms import HISTORY_EVENT

EVENT_FIELDS = [f.name for f in HISTORY_EVENT.fields]
_ORDER = "_order"


def keyed_history(
    events: DataFrame, key: str = "key", order: str = "value", fields: Sequence[str] = EVENT_FIELDS,
    parts: int = 1,
) -> DataFrame:
    """One row per key: all its events as structs, ascending by ``order`` as a number.

    Rows with a null key form one group. Identical rows sort next to each other.

    With more than one of ``parts``, a history is dealt evenly over so many rows, told apart by a
    column ``part``, each ordered in itself; ``whole_history`` puts them together. Parts without an
    event are left out. A key that gets data emits all its parts, as it would its one row.
    """
    packed = F.struct(whole_number(order).alias(_ORDER), *[F.col(c) for c in fields])
    rows, by = events.select(F.col(key).alias("key"), packed.alias("e")), ["key"]
    if parts > 1:
        # Each event goes to one part; a null, which no list takes up, goes to every other.
        dealt = rows.withColumn("own", F.floor(F.rand(0) * parts).cast("int"))
        every = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        rows = every.select("key", "part", F.when(F.col("part") == F.col("own"), F.col("e")).alias("e"))
        by = ["key", "part"]
    hist = rows.groupBy(*by).agg(F.sort_array(F.collect_list("e")).alias("h"))
    hist = hist.where(F.size("h") > 0) if parts > 1 else hist
    return hist.select(*by, _strip("h", fields).alias("events"))


def whole_history(
    histories: DataFrame, order: str = "value", fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """One row per key from the parts of its history, in the order of ``keyed_history``."""
    joined = histories.groupBy("key").agg(F.flatten(F.collect_list("events")).alias("h"))
    ordered = F.sort_array(
        F.transform("h", lambda e: F.struct(whole_number(e[order]).alias(_ORDER), *[e[c].alias(c) for c in fields]))
    )
    return joined.select("key", _strip(ordered, fields).alias("events"))


def _strip(history: Column | str, fields: Sequence[str]) -> Column:
    """The events of an ordered list without their order number."""
    return F.transform(history, lambda e: F.struct(*[e[c].alias(c) for c in fields]))


def last_n_schema(fields: Sequence[str] = EVENT_FIELDS) -> StructType:
    event = StructType([StructField(c, StringType()) for c in fields])
    return StructType(
        [
            StructField("key", StringType()),
            StructField("total", LongType()),
            StructField("events", ArrayType(event)),
        ]
    )


def _sort_key(value) -> tuple:
    try:
        return (0, int(str(value).strip()))
    except (TypeError, ValueError):
        return (-1, 0)


def _places(values: pd.Series) -> list[int]:
    """Each counter's place among all, as whole numbers of any size; texts that are none come first."""
    keys = [_sort_key(v) for v in values]
    place = {key: k for k, key in enumerate(sorted(set(keys)))}
    return [place[key] for key in keys]


def _fold_last_n(n: int, fields: Sequence[str]):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        if state.exists:
            total, kept_json = state.get
            kept = json.loads(kept_json)
        else:
            total, kept = 0, []
        for pdf in batches:
            total += int(pdf["_rows"].sum())
            rows = pdf[list(fields)].astype(object).where(pdf[list(fields)].notna(), None)
            kept.extend(rows.to_dict("records"))
            kept.sort(key=lambda r: (_sort_key(r["value"]), json.dumps(r, sort_keys=True)))
            kept = kept[-n:]
        state.update((int(total), json.dumps(kept)))
        yield pd.DataFrame({"key": [key[0]], "total": [int(total)], "events": [kept]})

    return fold


def _precombine(n: int, key: str, fields: Sequence[str]):
    """Per Arrow batch: each key's newest ``n`` rows, the first of them carrying the key's row
    count in ``_rows`` (the others 0)."""

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            counts = pdf.groupby(key, dropna=False, sort=False)[key].transform("size")
            pdf = pdf.assign(_o=_places(pdf["value"]), _c=counts)
            pdf = pdf.sort_values(["_o"] + list(fields), na_position="first", kind="stable")
            top = pdf.groupby(key, dropna=False, sort=False).tail(n)
            first = ~top.duplicated(subset=[key], keep="first")
            top = top.assign(_rows=top["_c"].where(first, 0).astype("int64"))
            yield top[list(fields) + ["_rows"]]

    return combine


def history_last_n_stream(
    events: DataFrame,
    n: int = 100,
    key: str = "key",
    fields: Sequence[str] = EVENT_FIELDS,
    mode: str = "Update",
) -> DataFrame:
    """Streaming newest-``n`` history per key; state holds at most ``n`` events per key.

    Each batch emits every key that got data with its running total and its newest ``n``
    events ascending by counter. Before the shuffle, every Arrow batch keeps only its newest
    ``n`` rows per key and their count (a map-side combine), so a hot key sends at most ``n``
    rows per batch to its one stateful task. In ``Append`` mode the emitted rows go to
    any append sink; a key's latest row is the one with the largest ``total``.
    """
    rows = events.select(*fields)
    out_schema = StructType(rows.schema.fields + [StructField("_rows", LongType())])
    combined = rows.mapInPandas(_precombine(n, key, fields), out_schema)
    state_schema = "total BIGINT, events STRING"
    return combined.groupBy(F.col(key)).applyInPandasWithState(
        _fold_last_n(n, fields),
        last_n_schema(fields),
        state_schema,
        mode,
        GroupStateTimeout.NoTimeout,
    )


def _local_top_n(n: int, key: str, fields: Sequence[str]):
    """Per Arrow batch, keep each key's newest ``n`` rows (a map-side combine)."""

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.assign(_o=_places(pdf["value"]))
            pdf = pdf.sort_values(["_o"] + list(fields), na_position="first", kind="stable")
            yield pdf.groupby(key, dropna=False, sort=False).tail(n).drop(columns=["_o"])

    return top


def history_last_n(
    events: DataFrame,
    n: int = 100,
    key: str = "key",
    order: str = "value",
    fields: Sequence[str] = EVENT_FIELDS,
) -> DataFrame:
    """Newest-``n`` history per key of a table, exact.

    Each Arrow batch first keeps its own newest ``n`` rows per key (``mapInPandas``), so a
    hot key reaches the shuffle as at most ``n`` rows per batch; the final top-n
    per key runs over those candidates only.
    """
    rows = events.select(*fields)
    candidates = rows.mapInPandas(_local_top_n(n, key, fields), rows.schema)
    num = whole_number(order)
    tie = [F.col(c).desc_nulls_last() for c in fields]
    w = Window.partitionBy(key).orderBy(num.desc_nulls_last(), *tie)
    top = candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    packed = F.struct(num.alias(_ORDER), *[F.col(c) for c in fields])
    hist = top.groupBy(key).agg(F.sort_array(F.collect_list(packed)).alias("h"))
    strip = F.transform("h", lambda e: F.struct(*[e[c].alias(c) for c in fields]))
    totals = events.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return totals.join(hist, totals[key].eqNullSafe(hist[key]), "left").select(
        totals[key].alias("key"), "total", strip.alias("events")
    )
