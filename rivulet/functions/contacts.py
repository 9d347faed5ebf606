"""Splitting contact lines ``name,department,mail`` as the database writer reads them.

The first three comma-separated fields are taken after every trailing comma is removed.
Quotes have no meaning, spaces are kept and extra fields are ignored. A null line, or one
with fewer than three fields after the trailing commas are removed, is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTACT_FIELDS = ("name", "department", "mail")


def contact_parts(line: Column) -> Column:
    """The comma fields of ``line`` after all trailing commas are removed."""
    stripped = F.regexp_replace(line, r",+\z", "")
    return F.split(stripped, ",", -1)


def is_malformed_contact(line: Column) -> Column:
    return line.isNull() | (F.size(contact_parts(line)) < 3)


def contact_fields(line: Column) -> list[Column]:
    """``name, department, mail`` columns; null for malformed lines."""
    parts = contact_parts(line)
    ok = ~is_malformed_contact(line)
    return [F.when(ok, F.get(parts, i)).alias(n) for i, n in enumerate(CONTACT_FIELDS)]
