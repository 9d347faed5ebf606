"""Joins of event streams with static lookups and with each other.

Stream-static joins ("lookups") match a stream key against a text id of a static table.
The table is broadcast only after its size is measured and found under a bound; otherwise
Spark plans a shuffle join. Spark's streaming engine cannot emit the static rows that no
stream row matched (an endless stream could still match them), so those outer forms are
answered "as of the data committed so far": the supported join is streamed into a table,
and the unmatched static rows are added from one consistent read of that table.

Stream-stream joins need an equality key. Without a time bound their state grows with the
input; with watermarks on both sides and a time-interval condition, Spark evicts state as
event time passes and emits unmatched rows of outer joins once they can no longer match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rivulet.functions import parse_int_id, within_interval

LOOKUP_KEY = "_lookup_key"
SALT = "_salt"
KEY, ROWS = "_key", "_rows"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALTS = 16


def measured_bytes(table: DataFrame) -> int:
    """Approximate in-memory size of a bounded table: text bytes plus 8 per other value
    plus a per-row overhead. One small aggregate over the table."""
    parts = [F.lit(32)]
    for f in table.schema.fields:
        if isinstance(f.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    size = parts[0]
    for p in parts[1:]:
        size = size + p
    row = table.agg(F.sum(size.cast("long")).alias("bytes")).first()
    return int(row["bytes"] or 0)


def broadcast_if_small(table: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast for ``table`` only when its measured size is at most ``max_bytes``."""
    return F.broadcast(table) if measured_bytes(table) <= max_bytes else table


def _salted(stream: DataFrame, keyed: DataFrame, salts: int) -> tuple[DataFrame, DataFrame]:
    """Spread each key over ``salts`` partitions: stream rows get a salt from a hash of the
    row (stable when a task is retried), lookup rows are copied once per salt."""
    row_hash = F.xxhash64(*[F.col(c) for c in stream.columns])
    s = stream.withColumn(SALT, F.pmod(row_hash, F.lit(salts)))
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")
    k = keyed.withColumn(SALT, F.explode(every_salt))
    return s, k


def keyed_lookup(table: DataFrame, id_col: str = "id") -> DataFrame:
    """The lookup with its text id parsed to a number (null when unusable)."""
    return table.withColumn(LOOKUP_KEY, parse_int_id(id_col))


def lookup_join(
    stream: DataFrame,
    table: DataFrame,
    stream_key: str = "departmentId",
    table_id: str = "id",
    how: str = "inner",
    table_first: bool = False,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join a stream (or batch) to a static lookup on ``stream_key = int(trim(table_id))``.

    ``how`` keeps the stream side: ``inner`` or ``left`` when the stream is written first,
    ``inner`` or ``right`` when ``table_first``. Null stream keys and unusable ids match
    nothing. Stream columns come first unless ``table_first``; the table's columns are
    returned exactly as stored.

    A lookup measured under ``max_broadcast_bytes`` is broadcast, so the stream is never
    shuffled; it is read anew for each micro-batch, so a replaced file takes effect. A larger one is joined by shuffle with salted keys: a department holding
    a large share of the events is spread over ``salts`` tasks instead of one.
    """
    keyed = keyed_lookup(table, table_id)
    if measured_bytes(keyed) <= max_broadcast_bytes:
        keyed = F.broadcast(keyed)
        cond = stream[stream_key] == keyed[LOOKUP_KEY]
    else:
        stream, keyed = _salted(stream, keyed, salts)
        cond = (stream[stream_key] == keyed[LOOKUP_KEY]) & (stream[SALT] == keyed[SALT])
    stream_cols = [c for c in stream.columns if c != SALT]
    if table_first:
        joined = keyed.join(stream, cond, how)
        cols = [keyed[c] for c in table.columns] + [stream[c] for c in stream_cols]
    else:
        joined = stream.join(keyed, cond, how)
        cols = [stream[c] for c in stream_cols] + [keyed[c] for c in table.columns]
    return joined.select(*cols)


def unmatched_lookup_rows(
    joined: DataFrame,
    table: DataFrame,
    stream_key: str = "departmentId",
    table_id: str = "id",
    table_marker: str = "id",
) -> DataFrame:
    """Static rows that no stream row in ``joined`` matched, with the table's columns.

    ``joined`` must be one read of the streamed join's table, so that matched keys and the
    pairs come from the same commit. ``table_marker`` is a table column that is non-null in
    every matched pair (the id itself). Rows whose id is unusable never match and are kept.
    """
    matched = (
        joined.where(F.col(table_marker).isNotNull())
        .select(F.col(stream_key).alias(LOOKUP_KEY))
        .distinct()
    )
    keyed = keyed_lookup(table, table_id)
    return keyed.join(matched, LOOKUP_KEY, "left_anti").select(*table.columns)


def with_unmatched_lookup_rows(
    joined: DataFrame,
    table: DataFrame,
    stream_key: str = "departmentId",
    table_id: str = "id",
) -> DataFrame:
    """``joined`` plus the static rows nothing matched, stream columns null."""
    extra = unmatched_lookup_rows(joined, table, stream_key, table_id)
    return joined.unionByName(extra, allowMissingColumns=True).select(*joined.columns)


def _packed(stream: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``(key, rows)``: the ``columns`` of one key's rows in one Arrow batch, as a list.

    Rows without a key match nothing and are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch[key]))
            ends = pc.run_end_encode(batch[key]).run_ends.to_numpy()
            starts = np.concatenate([[0], ends]).astype(np.int32)
            rows = pa.ListArray.from_arrays(starts, batch.select(columns).to_struct_array())
            yield pa.RecordBatch.from_arrays([batch[key].take(starts[:-1]), rows], [KEY, ROWS])

    row = StructType([stream.schema[c] for c in columns])
    schema = StructType([StructField(KEY, stream.schema[key].dataType), StructField(ROWS, ArrayType(row))])
    return stream.where(F.col(key).isNotNull()).mapInArrow(pack, schema)


def _matched_lists(small: DataFrame, large: DataFrame, salts: int) -> DataFrame:
    """Every two lists of rows with equal keys from two packed streams, as ``_left`` and ``_right``.

    Lists of rows are joined instead of single rows, so one look into the state serves many pairs. The
    small stream is copied once per salt and each list of the large one has one salt. The matched lists
    are dealt anew over all tasks, so that opening a key with most of the pairs is no single task's work.
    """
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    small = small.select(KEY, F.col(ROWS).alias("_left"), F.explode(every_salt).alias(SALT))
    one_salt = F.pmod(F.xxhash64(ROWS), F.lit(salts)).cast("int")
    large = large.select(KEY, F.col(ROWS).alias("_right"), one_salt.alias(SALT))
    return small.join(large, [KEY, SALT], "inner").select("_left", "_right").repartition("_left", "_right")


def open_pairs(lists: DataFrame) -> DataFrame:
    """One row for each pair of rows from two matched lists, the left row's columns first."""
    columns = lists.schema["_right"].dataType.elementType.names
    return lists.select("_left", F.inline("_right")).select(F.inline("_left"), *columns)


def join_streams_using(
    left: DataFrame, right: DataFrame, key: str, salts: int = 1, as_lists: bool = False
) -> DataFrame:
    """Inner join of two streams on a shared key column, which appears once.

    With ``salts`` above 1 the left stream (the smaller one) is copied ``salts`` times and
    the right stream's rows are spread over the copies: a key carrying a large share of the
    right stream is then buffered by ``salts`` tasks instead of one, for
    ``salts`` times the left stream's state.

    With ``as_lists`` the result holds lists of matching rows, which ``open_pairs`` turns into pairs. A
    table of such lists grows with the rows of a key, not with its pairs of rows.
    """
    first = [key, *(c for c in left.columns if c != key)]
    others = [c for c in right.columns if c != key]
    lists = _matched_lists(_packed(left, key, first), _packed(right, key, others), salts)
    return lists if as_lists else open_pairs(lists)


def join_streams_on(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, salts: int = 1
) -> DataFrame:
    """Inner join of two streams on ``left_key = right_key``; both key columns are kept.

    ``salts`` spreads a hot key as in ``join_streams_using``.
    """
    small, large = _packed(left, left_key, left.columns), _packed(right, right_key, right.columns)
    return open_pairs(_matched_lists(small, large, salts))


LEFT_BUCKET = "_left_bucket"
RIGHT_BUCKET = "_right_bucket"
COPY = "_copy"

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_micros(bound: str) -> int:
    """``'<number> <unit>'`` (second, minute, hour or day; plural allowed) in microseconds."""
    number, unit = bound.split()
    return int(float(number) * _UNIT_SECONDS[unit.lower().rstrip("s")] * 1_000_000)


def _own_bucket(df: DataFrame, time_col: str, width: int, out: str) -> DataFrame:
    return df.withColumn(out, F.floor(F.unix_micros(F.col(time_col)) / F.lit(width)))


def _spread_buckets(df: DataFrame, time_col: str, bound: int, width: int, out: str) -> DataFrame:
    """Each row once per time bucket its partners can fall in (one or two, with ``_copy``
    0 and 1): partners lie within ``bound`` and buckets are at least ``2 * bound`` wide, so
    only rows near a bucket edge are copied."""
    t = F.unix_micros(F.col(time_col))
    lo = F.floor((t - F.lit(bound)) / F.lit(width))
    hi = F.floor((t + F.lit(bound)) / F.lit(width))
    return df.select("*", F.posexplode(F.array_distinct(F.array(lo, hi))).alias(COPY, out))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    bound: str = "1 minute",
    how: str = "inner",
    delay: str | None = "10 seconds",
    bucketed: bool = True,
    bucket_bounds: int = 4,
) -> DataFrame:
    """Rows with equal keys whose times lie within ``bound`` of each other, ends included.

    With ``delay`` both inputs get a watermark, which bounds the join state and lets outer
    joins emit their unmatched rows. Pass ``delay=None`` when the inputs already carry
    watermarks.

    ``bucketed`` adds a time bucket (``bucket_bounds * bound`` wide, at least two bounds)
    to the equality key. Spark's
    streaming join finds partners by scanning every buffered row of the same key, so a
    department with a large share of the events would be scanned in full for each new
    event, on one task; with the bucket a lookup touches only rows within reach, and one
    department's events spread over many partitions. One side's rows are copied into the
    (at most two) buckets their partners can fall in, so every pair is found exactly once.
    The side kept whole by an outer join is never the copied one: a right join copies the
    left side, every other join copies the right side. In a full join the right side's
    copies that found no partner in their bucket are emitted too; ``complete_outer_join``
    with ``copied="right"`` keeps only the unmatched rows that are truly unmatched.
    """
    if delay is not None:
        left = left.withWatermark(left_time, delay)
        right = right.withWatermark(right_time, delay)
    if bucketed:
        b = interval_micros(bound)
        width = max(2, bucket_bounds) * b
        if how == "right_outer":
            left = _spread_buckets(left, left_time, b, width, LEFT_BUCKET)
            right = _own_bucket(right, right_time, width, RIGHT_BUCKET)
        else:
            left = _own_bucket(left, left_time, width, LEFT_BUCKET)
            right = _spread_buckets(right, right_time, b, width, RIGHT_BUCKET)
    # Null keys never match. Spark's streaming join looks partners up by key, so two null
    # keys would find each other in state; the explicit checks reject such pairs, which
    # then count as unmatched on both preserved sides.
    cond = (
        (left[left_key] == right[right_key])
        & left[left_key].isNotNull()
        & right[right_key].isNotNull()
        & within_interval(right[right_time], left[left_time], bound)
    )
    if bucketed:
        cond = cond & (left[LEFT_BUCKET] == right[RIGHT_BUCKET])
    return left.join(right, cond, how)
