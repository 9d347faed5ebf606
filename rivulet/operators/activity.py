"""Account activity: visits, daily totals, silences and refunds, from a topic's records.

Each operator takes a stream (or table) of accepted activities as :func:`activities` gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.activity import json_number, json_text, json_time, payload_problem
from rivulet.operators.joins import interval_micros


def activities(records: DataFrame) -> DataFrame:
    """Records with ``account``, ``action`` in lower case and ``amount``; null where unusable.

    The record itself stays, so that rejected ones can be kept whole.
    """
    payload = F.col("value").cast("string")
    return records.select(
        "*",
        json_text(payload, "account").alias("account"),
        F.lower(json_text(payload, "action")).alias("action"),
        json_number(payload, "amount").alias("amount"),
    )


def accepted(rows: DataFrame) -> DataFrame:
    """Activities with an account and an action."""
    return rows.where("account is not null and action is not null")


def rejected(rows: DataFrame) -> DataFrame:
    """The records without a usable payload, as received."""
    return rows.where("account is null or action is null").drop("account", "action", "amount")


def checked(records: DataFrame) -> DataFrame:
    """Records with the ``problem`` of their payload, or null, and the ``day`` (UTC) of their time."""
    return records.select("*", payload_problem(F.col("value")).alias("problem"), F.to_date("timestamp").alias("day"))


def typed(rows: DataFrame) -> DataFrame:
    """The usable ones of :func:`checked` records with their members as columns, each record once.

    Copies may come at any time, so a stream's state holds every record's position.
    """
    payload = F.col("value").cast("string")
    return rows.where("problem is null").dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "timestamp",
        json_text(payload, "account").alias("account"),
        json_text(payload, "action").alias("action"),
        json_number(payload, "amount").alias("amount"),
        json_time(payload, "at").alias("at"),
        "day",
    )


def unusable(rows: DataFrame) -> DataFrame:
    """The other ones of :func:`checked` records, as received and with their problem, each once."""
    return rows.where("problem is not null").dropDuplicates(["partition", "offset"]).drop("day")


def sessions(
    rows: DataFrame, gap: str = "30 minutes", delay: str = "10 seconds", closed: bool = False
) -> DataFrame:
    """Visits of each account: records less than ``gap`` (if ``closed``: at most) after the one before.

    Repeated deliveries count once. Each visit is emitted once, when the watermark has passed its last
    record by the gap; run it in append mode. Spark's session windows take in a record at their very
    end, so open gaps are a microsecond shorter.
    """
    length = interval_micros(gap) - (not closed)
    window = F.session_window("timestamp", f"{length} microseconds")
    once = rows.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["partition", "offset"])
    found = accepted(once).groupBy("account", window.alias("visit")).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("records"),
        F.sum((F.col("action") == "purchase").cast("long")).alias("purchases"),
    )
    return found.select("account", "session_start", "session_end", "records", "purchases")


def daily_spend(rows: DataFrame) -> DataFrame:
    """Running totals per account and day (UTC): records, amounts purchased and amounts refunded.

    Repeated deliveries count once, however late they come, so the state holds every record's position.
    There is no watermark: late records count too. Run it in update mode.
    """
    spent = lambda action: F.coalesce(F.sum(F.when(F.col("action") == action, F.col("amount"))), F.lit(0.0))
    once = accepted(rows).select(
        "partition", "offset", "account", F.to_date("timestamp").alias("day"), "action", "amount"
    ).dropDuplicates(["partition", "offset"])
    return once.groupBy("account", "day").agg(
        F.count("*").alias("records"),
        spent("purchase").alias("purchased"),
        spent("refund").alias("refunded"),
    )


def silences(visits: DataFrame, until: DataFrame, limit: str) -> DataFrame:
    """When each account fell silent for more than ``limit``, and when it came back, if it did.

    ``visits`` are closed sessions with the limit as their gap, open ones included; ``until`` has one
    row with the time ``until`` which the input reaches.
    """
    order = Window.partitionBy("account").orderBy("session_start")
    ends = visits.select(
        "account", F.col("session_end").alias("quiet_since"), F.lead("session_start").over(order).alias("resumed_at")
    )
    passed = F.unix_micros("until") - F.unix_micros("quiet_since") > interval_micros(limit)
    found = ends.join(F.broadcast(until), F.col("resumed_at").isNotNull() | passed)
    return found.select("account", "quiet_since", "resumed_at")


def returning_accounts(days: DataFrame) -> DataFrame:
    """Accounts by their first active ``day`` and the number of days until a later one.

    ``days`` has one row for each ``account`` and active ``day``.
    """
    first = days.groupBy("account").agg(F.min("day").alias("first_day"))
    after = F.date_diff("day", "first_day").alias("days_after")
    return days.join(first, "account").groupBy("first_day", after).agg(F.count("*").alias("accounts"))
