"""Employee events against the static department file.

The staff events are streamed in place and joined to the static file (all columns text)
on ``departmentId = int(trim(id))``. The outer forms Spark cannot stream (those that keep
static rows no event matched) stream the supported join into a table, then add the
unmatched static rows from one read of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.joins import lookup_join, with_unmatched_lookup_rows
from rivulet.operators.quality import headcount, lookup_conflicts, orphaned_rows
from rivulet.plans.context import JobRun

STAFF = ["timestamp", "value", "firstName", "lastName", "departmentId"]


def _streamed_lookup(spark, tables, job, how, table_first, folder) -> tuple[JobRun, DataFrame, DataFrame]:
    run = JobRun(spark, tables, job, folder=folder)
    table = run.table("dept_table").select("id", "name")
    joined = lookup_join(run.stream("staff_stream").select(*STAFF), table, how=how,
                         table_first=table_first)
    spec = run.group.to_table(job, joined)
    run.group.run()
    return run, run.read(spec.path), table


def join_stream_static_inner(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Employee events with their department rows; matched pairs only."""
    return _streamed_lookup(spark, tables, "join_stream_static_inner", "inner", False, folder)[1]


def join_stream_static_left(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every employee event, with department rows where one matches, else null id and name."""
    return _streamed_lookup(spark, tables, "join_stream_static_left", "left", False, folder)[1]


def join_stream_static_right(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Matched pairs plus static departments no event matched, as of all data read."""
    _, joined, table = _streamed_lookup(spark, tables, "join_stream_static_right", "inner", False, folder)
    return with_unmatched_lookup_rows(joined, table)


def join_stream_static_full(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every employee event with its matches, plus static departments no event matched."""
    _, joined, table = _streamed_lookup(spark, tables, "join_stream_static_full", "left", False, folder)
    return with_unmatched_lookup_rows(joined, table)


def join_static_stream_inner(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The inner lookup with the department columns first."""
    return _streamed_lookup(spark, tables, "join_static_stream_inner", "inner", True, folder)[1]


def join_static_stream_right(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every employee event with its departments, department columns first."""
    return _streamed_lookup(spark, tables, "join_static_stream_right", "right", True, folder)[1]


def join_static_stream_left(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """All static departments with their events, unmatched ones with null event columns."""
    _, joined, table = _streamed_lookup(spark, tables, "join_static_stream_left", "inner", True, folder)
    return with_unmatched_lookup_rows(joined, table)


def join_static_stream_full(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Pairs and unmatched rows of both sides, department columns first."""
    _, joined, table = _streamed_lookup(spark, tables, "join_static_stream_full", "right", True, folder)
    return with_unmatched_lookup_rows(joined, table)


def department_headcount(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct employees per department that exists in the static file."""
    run = JobRun(spark, tables, "department_headcount")
    return headcount(run.table("staff_stream"), run.table("dept_table"))


def employees_without_department(spark: SparkSession, tables: str) -> DataFrame:
    """Employee events with a missing or unknown department, and why."""
    run = JobRun(spark, tables, "employees_without_department")
    return orphaned_rows(run.table("staff_stream").select(*STAFF), run.table("dept_table"))


def dept_table_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Static department ids that are unusable or name more than one row."""
    return lookup_conflicts(JobRun(spark, tables, "dept_table_conflicts").table("dept_table"))
