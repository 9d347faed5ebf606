"""Data-quality checks and clean-up over stored tables.

All of these are batch jobs over the whole table. They validate lookups, quarantine rows
that cannot be used, remove repeated deliveries and check record positions, each with
Spark joins and aggregates that partially aggregate before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import contact_fields, is_malformed_contact, parse_int_id
from rivulet.operators.joins import broadcast_if_small


def known_ids(table: DataFrame, id_col: str = "id", out: str = "departmentId") -> DataFrame:
    """Distinct usable numeric ids of a text-keyed lookup (each id once)."""
    return (
        table.select(parse_int_id(id_col).alias(out)).where(F.col(out).isNotNull()).distinct()
    )


def lookup_conflicts(table: DataFrame, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """Lookup ids that are unusable, or shared by two or more rows.

    All rows whose id does not parse form one ``unusable_id`` group; rows sharing a number
    form a ``repeated_id`` group when there are at least two. ``names`` counts distinct
    non-null names, compared exactly.
    """
    groups = table.groupBy(parse_int_id(id_col).alias("number")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(name_col)).alias("names")
    )
    issue = F.when(F.col("number").isNull(), F.lit("unusable_id")).otherwise(F.lit("repeated_id"))
    return groups.where(F.col("number").isNull() | (F.col("rows") >= 2)).select(
        "number", issue.alias("issue"), "rows", "names"
    )


def orphaned_rows(
    stream: DataFrame, table: DataFrame, key: str = "departmentId", id_col: str = "id"
) -> DataFrame:
    """Rows whose key is null or matches no usable id of the lookup, with a ``reason``."""
    ids = known_ids(table, id_col, key).select(F.col(key).alias("_known"))
    orphans = stream.join(broadcast_if_small(ids), stream[key] == F.col("_known"), "left_anti")
    reason = F.when(F.col(key).isNull(), "null_department").otherwise("unknown_department")
    return orphans.withColumn("reason", reason)


def headcount(
    stream: DataFrame,
    table: DataFrame,
    key: str = "departmentId",
    member: str = "value",
    id_col: str = "id",
) -> DataFrame:
    """Distinct members per key that exists in the lookup.

    The lookup is reduced to distinct ids first, so a repeated id multiplies nothing. The
    distinct count is planned as two aggregations (key+member, then key), both partial
    before their shuffles, so a hot key does not land in one task with all its rows.
    """
    ids = broadcast_if_small(known_ids(table, id_col, key))
    known = stream.where(F.col(key).isNotNull()).join(ids, key, "left_semi")
    return known.groupBy(key).agg(F.count_distinct(member).alias("employees"))


def dedupe_records(records: DataFrame, identity=("topic", "partition", "offset")) -> DataFrame:
    """One row per record identity; repeated deliveries are exact copies, any may stay."""
    return records.dropDuplicates(list(identity))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, deliveries and missing offsets."""
    agg = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("records"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.withColumn(
        "missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    )


def delivery_differences(
    sent: DataFrame, records: DataFrame, counter: str = "value", payload: str = "value"
) -> DataFrame:
    """Counters that arrived in a topic more or less often than they were sent.

    ``sent`` has one row per sending, null counters left out; ``records`` are a topic's records
    and count once per (partition, offset). A payload is a counter if it is a 64-bit integer
    written the plain way; all others share one ``unreadable`` row. Both sides are added up in
    one aggregation, so a counter sent very often is combined before the shuffle.
    """
    text = F.col(payload).cast("string")
    number = text.try_cast("bigint")
    arrived = dedupe_records(records, ("partition", "offset")).select(
        F.when(number.cast("string") == text, number).alias("counter"),
        F.lit(0).alias("sent"), F.lit(1).alias("arrived"),
    )
    out = sent.where(F.col(counter).isNotNull()).select(
        F.col(counter).alias("counter"), F.lit(1).alias("sent"), F.lit(0).alias("arrived")
    )
    totals = out.unionByName(arrived).groupBy("counter").agg(
        F.sum("sent").alias("sent"), F.sum("arrived").alias("arrived")
    )
    issue = F.when(F.col("counter").isNull(), "unreadable").when(
        F.col("arrived") < F.col("sent"), "missing"
    ).otherwise("surplus")
    return totals.where("sent != arrived").withColumn("issue", issue)


def late_records(
    records: DataFrame, delay_seconds: int = 10, chunk: int = 65536
) -> DataFrame:
    """Records that a watermark of ``delay_seconds`` would treat as late, by arrival order.

    Within a (topic, partition), arrival order is offset order. A record is late when its
    time is more than the delay before the largest time of any record with a smaller
    offset. The running maximum is computed without putting a whole partition in one task:
    offsets are cut into chunks of ``chunk``; the maximum of each earlier chunk is carried in
    by a small prefix scan over per-chunk maxima, and each chunk finishes its own running
    maximum in its own task.
    """
    recs = dedupe_records(records).select(
        "topic", "partition", "offset", "timestamp",
        F.floor(F.col("offset") / F.lit(chunk)).alias("_chunk"),
    )
    per_chunk = recs.groupBy("topic", "partition", "_chunk").agg(F.max("timestamp").alias("_m"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_chunk.select(
        "topic", "partition", "_chunk", F.max("_m").over(earlier).alias("_carry")
    )
    inside = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    run = recs.withColumn("_inside", F.max("timestamp").over(inside))
    joined = run.join(carried, ["topic", "partition", "_chunk"], "left")
    prior = F.greatest(F.col("_inside"), F.col("_carry"))
    lag = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    return (
        joined.withColumn("lag_us", lag)
        .where(F.col("lag_us") > F.lit(delay_seconds * 1_000_000))
        .select("topic", "partition", "offset", "timestamp", "lag_us")
    )


def parse_contacts(records: DataFrame) -> DataFrame:
    """Contact lines split into name, department and mail, malformed lines left out."""
    line = F.col("value").cast("string")
    return records.where(~is_malformed_contact(line)).select(
        "partition", "offset", *contact_fields(line)
    )


def contact_rejects(records: DataFrame) -> DataFrame:
    """Contact lines that cannot be split into three fields, with their source position."""
    line = F.col("value").cast("string")
    return records.where(is_malformed_contact(line)).select(
        "partition", "offset", line.alias("raw_value")
    )
