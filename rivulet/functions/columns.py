"""Scalar column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer after surrounding spaces are removed: optional sign, then digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def as_text(col: Column | str) -> Column:
    """Text form of a value. Times render as ``yyyy-MM-dd HH:mm:ss`` in the session time zone,
    followed by ``.`` and the fraction only when it is not zero, without trailing zeros;
    integers render in plain decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def label(prefix: str, col: Column | str) -> Column:
    """A fixed prefix followed by a value in plain decimal, e.g. ``firstName17``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), c.cast("string"))


def floor_div(col: Column | str, width: int) -> Column:
    """``col`` divided by ``width`` and rounded down, exact for every 64-bit value.

    ``floor(col / width)`` goes through a double and loses precision above 2**53; dividing
    as a 20-digit decimal keeps every digit."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c.cast("decimal(20,0)") / F.lit(width)).cast("long")


def minute_of_hour(ts: Column | str) -> Column:
    """Two-digit minute of a time, ``'00'``..``'59'`` (10:07 and 11:07 share ``'07'``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "mm")


def within_interval(t: Column | str, center: Column | str, bound: str) -> Column:
    """``t`` lies in ``[center - bound, center + bound]``, both ends included."""
    tc = F.col(t) if isinstance(t, str) else t
    cc = F.col(center) if isinstance(center, str) else center
    b = F.expr(f"INTERVAL {bound}")
    return (tc >= cc - b) & (tc <= cc + b)


def parse_int_id(col: Column | str) -> Column:
    """A text id as a number: surrounding spaces removed, then a base-10 integer, else null.

    ``'007'`` gives 7 and ``' 17 '`` gives 17; empty, null, ``'x'``, ``'n/a'``, ``'D-3'`` or
    out-of-range text give null and never fail the job."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("long"))


def whole_number(col: Column | str) -> Column:
    """Decimal text read as a whole number for numeric ordering ('9' before '10')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("decimal(38,0)")
