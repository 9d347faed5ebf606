"""Jobs over message-topic records: decoding, contact lines, de-duplication, position
checks, late-record detection and relaying one topic to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import contact_fields, is_malformed_contact
from rivulet.operators.aggregates import newest_contacts
from rivulet.operators.quality import (
    contact_rejects,
    dedupe_records,
    delivery_differences,
    late_records,
    offset_ranges,
    parse_contacts,
)
from rivulet.operators.transforms import decode_records as _decode
from rivulet.plans.context import JobRun
from rivulet.streaming import latest_per_key, read_changelog
from rivulet.streaming.sinks import publish_to_jdbc

CONTACTS_TOPIC = "hr.contacts"
TICKS_TOPIC = "rate.ticks"


def _contacts(run: JobRun) -> DataFrame:
    return run.table("topic_records").where(F.col("topic") == CONTACTS_TOPIC)


def decode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with key and value as text and its five metadata columns."""
    return _decode(JobRun(spark, tables, "decode_records").table("topic_records"))


def parse_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Contact lines split into name, department and mail, with their source position."""
    return parse_contacts(_contacts(JobRun(spark, tables, "parse_delimited")))


def contacts_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Contact lines that cannot be split into three fields, as received."""
    return contact_rejects(_contacts(JobRun(spark, tables, "contacts_rejects")))


def contacts_to_jdbc(
    spark: SparkSession,
    tables: str,
    url: str | None = None,
    table: str = "CONTACTS",
    properties: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream contact lines into a database table of NAME, DEPARTMENT, MAIL.

    The streaming query writes accepted rows, with their batch id, to an exactly-once
    outbox and malformed lines to a rejects table; a malformed line never stops the
    query. When ``url`` is given the outbox is appended to the database table with Spark's
    JDBC writer. Returns the rows the table receives.
    """
    run = JobRun(spark, tables, "contacts_to_jdbc", folder=folder)
    lines = run.stream("topic_records").where(F.col("topic") == CONTACTS_TOPIC)
    line = F.col("value").cast("string")
    name, dept, mail = contact_fields(line)
    accepted = lines.where(~is_malformed_contact(line)).select(
        name.alias("NAME"), dept.alias("DEPARTMENT"), mail.alias("MAIL")
    )
    rejected = lines.where(is_malformed_contact(line)).select(
        "topic", "partition", "offset", line.alias("raw_value")
    )
    outbox = run.group.to_changelog("contacts_outbox", accepted, "append")
    run.group.to_table("contacts_rejects", rejected)
    run.group.run()
    rows = read_changelog(spark, outbox.path, accepted.schema)
    if url is not None:
        publish_to_jdbc(rows.drop("batch"), url, table, properties or {})
    return rows.drop("batch")


def contact_directory(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Current contacts: one row per mail address, from its newest valid line.

    A checkpointed query updates the directory with every batch. Lines with fewer than three
    fields or no ``@`` in the mail go to a rejects table beside it.
    """
    run = JobRun(spark, tables, "contact_directory", folder=folder)
    line = F.col("value").cast("string")
    name, department, mail = (F.trim(c) for c in contact_fields(line))
    lines = run.stream("topic_records").where(F.col("topic") == CONTACTS_TOPIC).select(
        "timestamp", "partition", "offset", line.alias("raw_value"),
        name.alias("name"), department.alias("department"), mail.alias("mail"),
    )
    valid = F.coalesce(F.contains("mail", F.lit("@")), F.lit(False))
    directory = newest_contacts(lines.where(valid))
    spec = run.group.to_changelog("contact_directory", directory, "update")
    run.group.to_table(
        "contact_directory_rejects", lines.where(~valid).select("partition", "offset", "raw_value")
    )
    run.group.run()
    return latest_per_key(read_changelog(spark, spec.path, directory.schema), ["mail"])


def topic_delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Tick counters that never reached their topic, or arrived more often than they were sent."""
    run = JobRun(spark, tables, "topic_delivery_audit")
    records = run.table("topic_records").where(F.col("topic") == TICKS_TOPIC)
    return delivery_differences(run.table("rate_ticks"), records)


def topic_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return dedupe_records(JobRun(spark, tables, "topic_dedup").table("topic_records"))


def topic_offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: offsets read, distinct records, deliveries and gaps."""
    return offset_ranges(
        JobRun(spark, tables, "topic_offset_ranges").table("topic_records").select(
            "topic", "partition", "offset"
        )
    )


def watermark_late_data(spark: SparkSession, tables: str, delay_seconds: int = 10) -> DataFrame:
    """Records a watermark of ``delay_seconds`` would drop, by arrival order per partition.

    The late records are written to a side table under the run folder and read back, so
    they are kept rather than silently lost."""
    run = JobRun(spark, tables, "watermark_late_data")
    late = late_records(run.table("topic_records"), delay_seconds)
    path = f"{run.folder}/tables/late_records"
    late.write.parquet(path)
    return run.read(path)


def topic_relay(
    spark: SparkSession, tables: str, source_topic: str = "app.activity",
    target_topic: str = "activity.relay", servers: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Copy every record of one topic to another, key and value byte for byte."""
    run = JobRun(spark, tables, "topic_relay", servers, folder=folder)
    records = run.stream("topic_records").where(F.col("topic") == source_topic)
    relay = run.topics.writer(records.select("key", "value"), target_topic, "topic_relay")
    run.group.to_writer("topic_relay", relay)
    run.group.run()
    return run.topics.read(spark, target_topic)
