"""Chat turns with tool calls as linked, ordered and checked canonical JSON.

An assistant turn may carry ``tool_calls``, a JSON array of ``{"id", "name", "arguments"}``; a
``tool`` turn answers one of them by ``tool_call_id``. Calls are joined to their results by
identifier. An argument ``"$<id>"`` stands for the result of another call of the conversation, so
calls are ordered topologically. Arguments are checked against the tools' schemas.

Everything here is DataFrame and SQL functions. A conversation is never gathered: each turn and
call is a row with its place, so a conversation of any length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import written

CALLS = "array<struct<id: string, name: string, arguments: string>>"
#: Argument types of a schema, and how Spark names the JSON values that satisfy them.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}


def problems(name: Column, arguments: Column, schemas: dict[str, dict[str, str]]) -> Column:
    """What is wrong with a call's arguments, as an array of words; empty if nothing is.

    ``schemas``: for each tool, its arguments' types (of ``TYPES``); one that ends in ``?`` may be
    missing. A reference to another call satisfies any type.
    """
    value = F.try_parse_json(arguments)
    kinds = F.schema_of_variant(value)
    out = F.array(F.lit("unknown tool"))
    for tool, fields in schemas.items():
        found = []
        for field, kind in fields.items():
            at = F.try_variant_get(value, f"$.{field}", "variant")
            is_reference = F.coalesce(F.try_variant_get(value, f"$.{field}", "string").startswith("$"), F.lit(False))
            fits = F.schema_of_variant(at).rlike(f"^({TYPES[kind.rstrip('?')]})$") | is_reference
            missing = None if kind.endswith("?") else F.lit(f"missing {field}")
            found.append(F.when(at.isNull(), missing).when(~fits, F.lit(f"wrong type {field}")))
        names = F.map_keys(F.from_json(arguments, "map<string,string>"))
        extra = F.transform(F.array_except(names, F.array(*map(F.lit, fields))), lambda x: F.concat(F.lit("unexpected "), x))
        own = F.concat(F.array_compact(F.array(*found)), F.coalesce(extra, F.array()))
        out = F.when(name == tool, own).otherwise(out)
    return F.when(value.isNull() | ~kinds.startswith("OBJECT"), F.array(F.lit("not an object"))).otherwise(out)


def call_order(calls: DataFrame) -> DataFrame:
    """``(conv, id, step)``: 0 for calls that use no other call's result, else one more than the
    latest call they use. Calls in a circle, or after one, have no step.

    Each round settles the calls whose references are all settled; it ends when none is added.
    """
    uses = calls.select("conv", "id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"')))).alias("uses"))
    ids = calls.select("conv", F.col("id").alias("uses")).distinct()
    uses = written(uses.join(ids, ["conv", "uses"]).distinct(), "references")
    free = calls.select("conv", "id").distinct().join(uses, ["conv", "id"], "left_anti")
    done = written(free.withColumn("step", F.lit(0)), "steps")
    while True:
        known = done.select("conv", F.col("id").alias("uses"), "step")
        waiting = uses.join(done, ["conv", "id"], "left_anti").join(known, ["conv", "uses"], "left")
        ready = waiting.groupBy("conv", "id").agg(F.count("*").alias("n"), F.count("step").alias("known"), (F.max("step") + 1).alias("step"))
        new = written(ready.where("n = known").select("conv", "id", "step"), "steps")
        if new.isEmpty():
            return done
        done = done.union(new)


def link_tool_calls(turns: DataFrame, schemas: dict[str, dict[str, str]]) -> DataFrame:
    """``(conv_id, turn, place, kind, call_id, step, problems, json)``: a row for each message and call.

    ``turns`` has conv_id, turn, role, text, tool_calls and tool_call_id; other columns are not
    read. Sort by turn, step and place for a conversation's canonical order. ``json`` has its keys
    in alphabetical order and no spaces; a call's JSON holds its result, null if none came. Of
    several results for a call the first turn's counts; results without a call come as messages of
    kind ``orphan``. Of calls that repeat an id in a conversation, each gets the result. Turns
    whose tool_calls are null or no JSON array have no calls.
    """
    rows = turns.select(F.col("conv_id").alias("conv"), "turn", "role", "text", "tool_calls", "tool_call_id")
    calls = rows.select("conv", "turn", F.posexplode(F.from_json("tool_calls", CALLS)).alias("place", "c"))
    calls = calls.select("conv", "turn", "place", "c.*").where("id is not null")
    results = rows.where("role = 'tool' and tool_call_id is not null")
    first = results.groupBy("conv", F.col("tool_call_id").alias("id")).agg(F.min(F.struct("turn", "text")).alias("r"))
    linked = calls.join(first, ["conv", "id"], "left").join(call_order(calls), ["conv", "id"], "left")
    value = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct(F.col("arguments").alias("unreadable"))))
    call = F.struct(value.alias("arguments"), F.col("id"), F.col("name"), F.col("r.text").alias("result"))
    as_calls = linked.select(
        F.col("conv").alias("conv_id"), "turn", (F.col("place") + 1).alias("place"), F.lit("call").alias("kind"),
        F.col("id").alias("call_id"), "step", problems(F.col("name"), F.col("arguments"), schemas).alias("problems"),
        F.to_json(call, {"ignoreNullFields": "false"}).alias("json"),
    )
    known = calls.select("conv", F.col("id").alias("tool_call_id")).distinct().withColumn("linked", F.lit(True))
    said = rows.join(known, ["conv", "tool_call_id"], "left").where("role is null or role != 'tool' or linked is null")
    message = F.struct(F.col("text").alias("content"), F.col("role"))
    as_messages = said.select(
        F.col("conv").alias("conv_id"), "turn", F.lit(0).alias("place"),
        F.when(F.col("role") == "tool", "orphan").otherwise("message").alias("kind"), F.col("tool_call_id").alias("call_id"),
        F.lit(0).alias("step"), F.array().cast("array<string>").alias("problems"),
        F.to_json(message, {"ignoreNullFields": "false"}).alias("json"),
    )
    return as_messages.union(as_calls)
