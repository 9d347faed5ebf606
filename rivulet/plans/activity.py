"""Jobs over the account activity topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.activity import (
    accepted,
    activities,
    checked,
    daily_spend,
    rejected,
    returning_accounts,
    sessions,
    silences,
    typed,
    unusable,
)
from rivulet.operators.refunds import refund_chains as find_refunds, waiting_chains
from rivulet.plans.context import REPLAY_SLICES, JobRun
from rivulet.streaming import latest_per_key, open_sessions, read_changelog, run_replay

ACTIVITY_TOPIC = "app.activity"


def _activity(records: DataFrame) -> DataFrame:
    return records.where(F.col("topic") == ACTIVITY_TOPIC)


def _visits(run: JobRun, gap: str, slices: int, closed: bool) -> DataFrame:
    """All visits in the run's records, open ones included; rejected records go to a table beside them."""
    replay = run.replay("topic_records", _activity(run.table("topic_records")), slices)
    rows = activities(replay.stream())
    visits = sessions(rows, gap, closed=closed)
    spec = run.group.to_table(run.job, visits)
    run.group.to_table(f"{run.job}_rejects", rejected(rows))
    run_replay(run.group, [replay])
    still_open = open_sessions(run.spark, spec.checkpoint).drop("session_window").toDF(*visits.columns)
    return run.read(spec.path).unionByName(still_open)


def account_sessions(
    spark: SparkSession, tables: str, gap: str = "30 minutes", slices: int = REPLAY_SLICES,
    folder: str | None = None,
) -> DataFrame:
    """Each account's visits, separated by ``gap`` without a record, and the purchases in each.

    Records without a usable payload go to a rejects table beside the visits. Visits that are still
    open when the input ends are final too.
    """
    return _visits(JobRun(spark, tables, "account_sessions", folder=folder), gap, slices, closed=False)


def silent_accounts(
    spark: SparkSession, tables: str, limit: str = "2 days", slices: int = REPLAY_SLICES,
    folder: str | None = None,
) -> DataFrame:
    """Every silence of an account for more than ``limit``, and when the account came back.

    The running query emits an account's visit, the alert, as soon as the watermark passes its last record
    by the limit; it doesn't wait for the account's next one.
    """
    run = JobRun(spark, tables, "silent_accounts", folder=folder)
    until = _activity(run.table("topic_records")).agg(F.max("timestamp").alias("until"))
    return silences(_visits(run, limit, slices, closed=True), until, limit)


def _spend_session(run: JobRun, records: DataFrame) -> DataFrame:
    rows = activities(_activity(records))
    totals = daily_spend(rows)
    spec = run.group.to_changelog("daily_account_spend", totals, "update")
    run.group.to_table("daily_account_spend_rejects", rejected(rows))
    run.group.run()
    return latest_per_key(read_changelog(run.spark, spec.path, totals.schema), ["account", "day"])


def daily_account_spend(
    spark: SparkSession, tables: str, folder: str | None = None, portions: int = REPLAY_SLICES
) -> DataFrame:
    """Daily totals of each account, brought up to date with the records that have arrived.

    Run it again on the same ``folder`` and it reads only new files, adds them to the totals there and
    leaves all other rows alone. Records without a usable payload go to a rejects table beside them.
    Without a folder, the stored records arrive in ``portions``, each taken by a session of its own that
    knows nothing but the run folder.
    """
    job = "daily_account_spend"
    if folder is not None:
        run = JobRun(spark, tables, job, folder=folder)
        return _spend_session(run, run.stream("topic_records"))
    first = JobRun(spark, tables, job)
    arrivals = first.replay("topic_records", _activity(first.table("topic_records")), portions)
    totals = _spend_session(JobRun(spark, tables, job, folder=first.folder), arrivals.stream())
    while arrivals.feed():
        totals = _spend_session(JobRun(spark, tables, job, folder=first.folder), arrivals.stream())
    return totals


def account_retention(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How many accounts come back: by first active day and days until a later active day.

    The active days are kept by the query behind :func:`daily_account_spend`, so a late record that moves an
    account's first day corrects the counts.
    """
    return returning_accounts(daily_account_spend(spark, tables, folder).select("account", "day"))


def refund_chains(
    spark: SparkSession, tables: str, limit: str = "24 hours", slices: int = REPLAY_SLICES,
    folder: str | None = None,
) -> DataFrame:
    """Purchases that the same account had refunded within ``limit``, with both times and amounts.

    Records without a usable payload go to a rejects table beside the chains.
    """
    run = JobRun(spark, tables, "refund_chains", folder=folder)
    replay = run.replay("topic_records", _activity(run.table("topic_records")), slices)
    rows = activities(replay.stream())
    spec = run.group.to_table("refund_chains", find_refunds(accepted(rows), limit))
    run.group.to_table("refund_chains_rejects", rejected(rows))
    run_replay(run.group, [replay])
    found = run.read(spec.path).unionByName(waiting_chains(spark, spec.checkpoint, limit))
    times = {c: F.timestamp_micros(c) for c in ("purchased_at", "refunded_at")}
    return found.withColumns(times | {c: F.nanvl(c, F.lit(None)) for c in ("purchased", "refunded")})


def activity_table(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The activity topic as a typed table stored by day, with every unusable record and its reason.

    Unusable records are stored apart as received, so that they can be sent again once their producer is
    mended; here they follow the typed rows with their payload in ``raw``. Run it again on the same
    ``folder`` and it adds only records that are new.
    """
    run = JobRun(spark, tables, "activity_table", folder=folder)
    rows = checked(_activity(run.stream("topic_records")))
    good, bad = typed(rows), unusable(rows)
    table = run.group.to_table("activity_table", good, partition_by=["day"])
    rejects = run.group.to_table("activity_table_rejects", bad)
    run.group.run()
    usable = run.read(table.path, good.schema).drop("day")
    rest = run.read(rejects.path, bad.schema).select("partition", "offset", "timestamp", "problem", F.col("value").alias("raw"))
    both = usable.unionByName(rest, allowMissingColumns=True)
    return both.select("partition", "offset", "timestamp", "account", "action", "amount", "at", "problem", "raw")
