"""End-of-input flush for bounded replays.

A watermarked window or outer join emits a result only once the watermark passes it, and a
bounded input never carries a row late enough to pass the last window. Instead of adding
artificial rows to the input, the flush reads what the query still holds in its state store
after its last committed batch (Spark's ``statestore`` data source) and completes the result
"as of all data read": windows still open are final once the input has ended, and join rows
still waiting for a partner are unmatched unless they already matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def state_operators(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stateful operators of a query: ``operatorId, operatorName, stateStoreName, ...``."""
    return spark.read.format("state-metadata").load(checkpoint)


def operator_id(spark: SparkSession, checkpoint: str, name_prefix: str) -> int:
    """Id of the first stateful operator whose name starts with ``name_prefix``."""
    ops = state_operators(spark, checkpoint).where(F.col("operatorName").startswith(name_prefix))
    row = ops.agg(F.min("operatorId").alias("id")).first()
    if row is None or row["id"] is None:
        raise ValueError(f"no stateful operator named {name_prefix}* in {checkpoint}")
    return int(row["id"])


def open_aggregates(spark: SparkSession, checkpoint: str, op_id: int | None = None) -> DataFrame:
    """Groups still held by a streaming aggregation: key fields then aggregate fields."""
    if op_id is None:
        op_id = operator_id(spark, checkpoint, "stateStoreSave")
    state = spark.read.format("statestore").option("operatorId", op_id).load(checkpoint)
    return state.select("key.*", "value.*")


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Session windows still held by a streaming aggregation: keys, window, aggregate fields."""
    op_id = operator_id(spark, checkpoint, "sessionWindowStateStoreSave")
    state = spark.read.format("statestore").option("operatorId", op_id).load(checkpoint)
    return state.select("value.*")


def waiting_join_rows(spark: SparkSession, checkpoint: str, side: str) -> DataFrame:
    """Rows of one side (``left`` or ``right``) still buffered by a stream-stream join."""
    state = spark.read.format("statestore").option("joinSide", side).load(checkpoint)
    return state.select("value.*")


def _null_safe_anti(rows: DataFrame, seen: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = rows[c].eqNullSafe(seen[c])
        cond = term if cond is None else (cond & term)
    return rows.join(seen, cond, "left_anti")


def complete_outer_join(
    spark: SparkSession,
    emitted: DataFrame,
    checkpoint: str,
    how: str,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    left_marker: str,
    right_marker: str,
    copied: str | None = None,
    copy_col: str = "_copy",
) -> DataFrame:
    """Final result of a stream-stream outer join over a bounded input.

    ``emitted`` is what the query wrote: matched pairs and rows already evicted unmatched.
    A buffered row is unmatched exactly when no pair in ``emitted`` carries an identical
    row of its side (identical rows have identical partners). Only pairs as recent as the oldest
    buffered row can, so earlier ones are left out of the comparison. ``left_marker`` and
    ``right_marker`` are columns that are never null when their side is present (the event
    times the watermarks are defined on).

    ``copied`` names a side whose rows entered the join once per time bucket (see
    ``interval_join``); its unmatched rows count only when the row is in no pair, and only
    its first copy (``copy_col`` = 0) is kept. An evicted first copy had no partner itself, so it is
    compared with the pairs of further copies only. ``emitted`` must then carry ``copy_col``.
    """
    result = list(left_cols) + list(right_cols)
    pairs = emitted.where(F.col(left_marker).isNotNull() & F.col(right_marker).isNotNull())
    out = pairs.select(*result)
    if how == "inner":
        return out
    sides = []
    if how in ("left_outer", "full_outer"):
        sides.append(("left", left_cols, right_cols, left_marker, right_marker))
    if how in ("right_outer", "full_outer"):
        sides.append(("right", right_cols, left_cols, right_marker, left_marker))
    for side, cols, other, marker, other_marker in sides:
        evicted = emitted.where(F.col(other_marker).isNull())
        state = waiting_join_rows(spark, checkpoint, side)
        oldest = state.agg(F.min(F.unix_micros(marker))).first()[0]
        met = F.lit(False) if oldest is None else F.col(marker) >= F.timestamp_micros(F.lit(oldest))
        if side == copied:
            met = met | (F.col(copy_col) > 0)
        matched = pairs.where(met).select(*cols).distinct()
        if side == copied:
            keep = list(cols) + [copy_col]
            rows = evicted.select(*keep).unionByName(state.select(*keep))
            rows = _null_safe_anti(rows.where(F.col(copy_col) == 0).select(*cols), matched, cols)
        else:
            waiting = _null_safe_anti(state.select(*cols), matched, cols)
            rows = evicted.select(*cols).unionByName(waiting)
        for c in other:
            rows = rows.withColumn(c, F.lit(None).cast(emitted.schema[c].dataType))
        out = out.unionByName(rows.select(*result))
    return out
