"""Purchases that the same account had refunded, found in order of event time.

An account's records wait until the watermark has passed them, so that arrival order doesn't matter.
Then they are looked at in order; only the last one stays in the state, and only while a refund could
still follow it in time. Accounts are dealt into groups that are looked at together, since most have few
records.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.operators.joins import interval_micros

CHAINS = (
    "account STRING, purchased_at BIGINT, refunded_at BIGINT, purchased DOUBLE, refunded DOUBLE,"
    " partition INT, offset BIGINT"
)
#: Fields of a record in the state; the first four give its order.
RECORD = ["account", "time", "partition", "offset", "refund", "amount"]


def _in_order(batches: list[pd.DataFrame]) -> pd.DataFrame:
    """All records by account and time, each once."""
    rows = pd.concat(batches).drop_duplicates(["partition", "offset"], keep="last")
    return rows.sort_values(RECORD[:4], ignore_index=True)


def _stored(text: str) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(RECORD, json.loads(text)))).astype({"refund": bool, "amount": float})


def _chains(records: pd.DataFrame, limit: int) -> pd.DataFrame:
    """Purchases and the refunds right after them, from records in order."""
    one, two = records[:-1].reset_index(drop=True), records[1:].reset_index(drop=True)
    found = (one["account"] == two["account"]) & ~one["refund"] & two["refund"] & (two["time"] - one["time"] <= limit)
    one, two = one[found].reset_index(drop=True), two[found].reset_index(drop=True)
    return pd.DataFrame({
        "account": two["account"], "purchased_at": one["time"], "refunded_at": two["time"],
        "purchased": one["amount"], "refunded": two["amount"], "partition": two["partition"], "offset": two["offset"],
    })


def _find(limit: int):
    def find(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = [_stored(state.get[0])] if state.exists else []
        records = _in_order(before + [rows[RECORD].astype({"amount": float}) for rows in batches if len(rows)])
        passed = state.getCurrentWatermarkMs() * 1000
        waiting, done = records[records["time"] > passed], records[records["time"] <= passed]
        chains = _chains(done, limit)
        if len(chains):
            yield chains
        # A refund can still make a chain with an account's last record, if that is a recent purchase.
        last = done.drop_duplicates("account", keep="last")
        last = last[~last["refund"] & (last["time"] + limit >= passed)]
        if len(last) or len(waiting):
            state.update((json.dumps([[*last[c].tolist(), *waiting[c].tolist()] for c in RECORD]),))
            next_time = waiting["time"].min() if len(waiting) else last["time"].min() + limit
            state.setTimeoutTimestamp(int(max(next_time, passed)) // 1000 + 1)
        elif state.exists:
            state.remove()

    return find


def refund_chains(
    rows: DataFrame, limit: str = "24 hours", delay: str = "10 seconds", groups: int = 512
) -> DataFrame:
    """Accepted activities to chains: a purchase whose account's next purchase or refund is a refund.

    The refund comes at most ``limit`` later. Records are ordered by time, partition and offset, and
    repeated deliveries count once. Run it in append mode; times are microseconds. One task looks at all
    accounts of one of the ``groups`` together.
    """
    asked = rows.withWatermark("timestamp", delay).where(F.col("action").isin("purchase", "refund")).select(
        "account", "timestamp", F.unix_micros("timestamp").alias("time"), "partition", "offset",
        (F.col("action") == "refund").alias("refund"), "amount",
        F.pmod(F.xxhash64("account"), F.lit(groups)).alias("group"),
    )
    return asked.groupBy("group").applyInPandasWithState(
        _find(interval_micros(limit)), CHAINS, "records STRING", "Append", GroupStateTimeout.EventTimeTimeout
    )


def waiting_chains(spark: SparkSession, checkpoint: str, limit: str) -> DataFrame:
    """Chains among the records that still wait in the query's state, at the end of all input."""
    micros = interval_micros(limit)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for text in rows["records"]:
                yield _chains(_in_order([_stored(text)]), micros)

    state = spark.read.format("statestore").load(checkpoint)
    return state.select("value.groupState.records").mapInPandas(find, CHAINS)
