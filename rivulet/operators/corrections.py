"""Events delivered with the current name of their key, and corrected when that name changes.

A correction is a newer version of an event's row. Only the events of renamed keys get one; the newest
version of every row is the delivered table. No event is kept in a query's state: corrections are made from
the rows delivered before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import parse_int_id
from rivulet.operators.joins import broadcast_if_small, lookup_join


def newest_names(renamings: DataFrame, key: str, time_col: str = "timestamp", name_col: str = "name") -> DataFrame:
    """Each key's name by its newest renaming; of several at one time, the greatest in code point order.

    Renamings without a key or a name count for nothing. On a stream, run it in update mode.
    """
    usable = renamings.where(F.col(key).isNotNull() & F.col(name_col).isNotNull())
    newest = F.max(F.struct(F.col(time_col), F.col(name_col).alias("name")))["name"]
    return usable.groupBy(F.col(key).cast("bigint").alias("id")).agg(newest.alias("name"))


def listed_names(table: DataFrame, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """One name for each usable id of a lookup whose ids are text: the greatest in code point order."""
    usable = table.select(parse_int_id(id_col).alias("id"), F.col(name_col).alias("name")).dropna()
    return usable.groupBy("id").agg(F.max("name").alias("name"))


def name_changes(names: DataFrame, delivered: DataFrame) -> DataFrame:
    """The ``names`` that differ from those ``delivered`` so far, or are new."""
    before = delivered.select("id", F.col("name").alias("before"))
    return names.join(before, "id", "left").where(~F.col("name").eqNullSafe(F.col("before"))).select("id", "name")


def labelled(events: DataFrame, names: DataFrame, key: str, version: int) -> DataFrame:
    """Events (a stream or a table) with the name of their ``key``, null if it has none."""
    table = names.select(F.col("id").cast("string").alias("id"), "name")
    return lookup_join(events, table, key, how="left").drop("id").withColumn("version", F.lit(version).cast("bigint"))


def corrected(delivered: DataFrame, changes: DataFrame, key: str, version: int) -> DataFrame:
    """New versions of the ``delivered`` events whose key has another name now."""
    new = broadcast_if_small(changes.select(F.col("id").alias(key), F.col("name").alias("now")))
    rows = delivered.join(new, key)
    return rows.withColumns({"name": F.col("now"), "version": F.lit(version).cast("bigint")}).select(*delivered.columns)


def newest_versions(versions: DataFrame, id_col: str) -> DataFrame:
    """The delivered table: the newest version of each event's row."""
    rest = [c for c in versions.columns if c not in (id_col, "version")]
    newest = versions.groupBy(id_col).agg(F.max_by(F.struct(*rest), "version").alias("row"))
    return newest.select(id_col, *[F.col("row")[c].alias(c) for c in rest])
