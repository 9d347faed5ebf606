"""Column expressions. All are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python on the executors."""

from rivulet.functions.columns import (
    as_text,
    floor_div,
    label,
    minute_of_hour,
    parse_int_id,
    within_interval,
    whole_number,
)
from rivulet.functions.contacts import CONTACT_FIELDS, contact_fields, is_malformed_contact

__all__ = [
    "as_text",
    "floor_div",
    "label",
    "minute_of_hour",
    "parse_int_id",
    "within_interval",
    "whole_number",
    "CONTACT_FIELDS",
    "contact_fields",
    "is_malformed_contact",
]
