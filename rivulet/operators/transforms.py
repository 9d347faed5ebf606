"""Row-wise transforms: projections, filters, derived streams, renames and guards.

Each function maps a DataFrame to a DataFrame and works the same on batch and streaming
input. None shuffles; all are plain projections and filters that Catalyst fuses into one
whole-stage-codegen stage and, on Parquet input, pushes into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rivulet.functions import as_text, floor_div, label

# The per-key history event record: every field is text.
HISTORY_EVENT = StructType(
    [StructField(c, StringType()) for c in ("timestamp", "value", "key", "data1", "data2", "data3")]
)


def project_as_text(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Cast the chosen columns (all by default) to text, keeping their names."""
    names = list(cols) if cols is not None else df.columns
    return df.select(*[as_text(c).alias(c) for c in names])


def filter_range(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows satisfying ``predicate``; chained calls are merged into one filter by Catalyst."""
    return df.where(predicate)


def split_by_modulo(df: DataFrame, col: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Complementary parts: rows with ``col % n == 0`` and the rest."""
    zero = F.col(col) % F.lit(n) == 0
    return df.where(zero), df.where(~zero)


def tag_by_modulo(
    df: DataFrame, col: str, n: int, zero: str = "department", other: str = "employee",
    out: str = "side",
) -> DataFrame:
    """Both parts of ``split_by_modulo`` in one pass, each row tagged with its part."""
    return df.withColumn(out, F.when(F.col(col) % F.lit(n) == 0, zero).otherwise(other))


def decode_records(records: DataFrame, metadata: bool = True) -> DataFrame:
    """Topic records with key and value as UTF-8 text, and the five metadata columns."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if metadata:
        cols += [F.col(c) for c in ("topic", "partition", "offset", "timestamp", "timestampType")]
    return records.select(*cols)


def derive_employees(ticks: DataFrame, width: int = 10) -> DataFrame:
    """Employees from ticks whose counter is not a multiple of ``width``:
    ``firstName<v>``, ``lastName<v>`` and department ``floor(v / width)``."""
    return ticks.where(F.col("value") % F.lit(width) != 0).select(
        "timestamp",
        "value",
        label("firstName", "value").alias("firstName"),
        label("lastName", "value").alias("lastName"),
        floor_div("value", width).alias("departmentId"),
    )


def derive_departments(ticks: DataFrame, width: int = 10) -> DataFrame:
    """Departments from ticks whose counter is a multiple of ``width``: id ``v / width`` and
    name ``name<id>``; the counter itself is dropped."""
    dep = floor_div("value", width)
    return ticks.where(F.col("value") % F.lit(width) == 0).select(
        "timestamp", label("name", dep).alias("name"), dep.alias("departmentId")
    )


def rename_drop(
    df: DataFrame, renames: Mapping[str, str], drops: Iterable[str] = ()
) -> DataFrame:
    """Rename columns and drop others, in one projection."""
    return df.withColumnsRenamed(dict(renames)).drop(*drops)


def attach_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add literal columns (a constant key, fixed documents, ...)."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name to a record type, casting each to the field's type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def guard_rows(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Pass rows through, but fail the job with ``message`` on the first row where ``bad``.

    The check is a filter, not a projection, so column pruning cannot remove it even when
    no later step reads the checked columns.
    """
    return df.where(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))
