"""Reading activity payloads: JSON objects ``{"account", "action", "amount", ...}``.

A payload is accepted if it is UTF-8 text of one whole JSON object whose ``account`` and ``action`` are
texts. Null, cut off or otherwise unusable payloads are rejected; nothing fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


TIME_TEXT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def json_object(payload: Column) -> Column:
    """The one JSON object that a text consists of; null for anything else.

    Spark's parser stops after the first value. Read as an array's only element, a text with
    anything after its object doesn't pass.
    """
    whole = F.is_valid_utf8(payload) & payload.rlike(r"\}\s*\z")
    parsed = F.when(whole, F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))))
    first, second = (F.try_variant_get(parsed, f"$[{k}]", "variant") for k in (0, 1))
    return F.when(F.schema_of_variant(first).startswith("OBJECT") & second.isNull(), first)


def _member(payload: Column, name: str) -> Column:
    return F.try_variant_get(json_object(payload), f"$.{name}", "variant")


def json_text(payload: Column, name: str) -> Column:
    """A member that is a JSON text; null for other types and unusable payloads."""
    member = _member(payload, name)
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def json_number(payload: Column, name: str) -> Column:
    """A member that is a JSON number, as a double; null for other types and unusable payloads."""
    return F.to_json(_member(payload, name)).try_cast("double")


def json_time(payload: Column, name: str) -> Column:
    """A member written as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, as a time; null if it isn't one."""
    text = json_text(payload, name)
    return F.when(text.rlike(TIME_TEXT), text.try_cast("timestamp"))


def payload_problem(value: Column) -> Column:
    """Why a record's payload can't be used, or null: the first reason that applies."""
    text = value.cast("string")
    missing = json_text(text, "account").isNull() | json_text(text, "action").isNull()
    return (
        F.when(value.isNull(), "no_value")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(json_object(text).isNull(), "not_json_object")
        .when(missing, "missing_field")
    )
