"""Tool calls of chats, linked to their results and written as canonical JSON.

A call and its result carry the same identifier within a conversation and are
joined by it. A call may use results of others, naming them in its arguments as
"$call:ID"; calls are put in topological order, each one step after the last
call that it needs. Arguments are checked against the tool's JSON schema. Each
call becomes one line of JSON with sorted keys and no white space, so equal calls
are equal as text.

Rows are keyed by conversation and identifier throughout, so a conversation of any
length spreads over all tasks. Where an identifier repeats within a conversation, its
first call belongs to its first result, the second to the second and so on (``nth``,
in the order of turns), and "$call:ID" names its first call. Calls and results
without a conversation are linked among themselves.

Odd cases have a status instead of being lost: ``no_result``, ``no_call`` (a result
alone), ``unknown_tool``, ``bad_arguments`` (not a JSON object, or against the schema),
and ``not_ordered`` (the call needs one that does not exist, itself, or a circle of
calls; its step is NULL). Rows without an identifier can't be linked: each stays a
row of its own, without ``nth``. Empty tables give an empty result.
"""

from __future__ import annotations

import json
import math
import re
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.tables import staged

KEY = ["chat", "call_id", "nth"]
TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
    "integer": int, "number": (int, float),
}


#: What a schema may say about a value, apart from its type, and what doesn't restrict it.
RULES = set(
    """type enum const required properties additionalProperties items minItems maxItems
    minLength maxLength pattern minimum maximum exclusiveMinimum exclusiveMaximum""".split()
)
REMARKS = set("title description default examples $schema $id $comment deprecated".split())


def check_schema(schema: dict) -> None:
    """ValueError if the schema has rules that ``fits`` doesn't know, so that none is passed over."""
    unknown = schema.keys() - RULES - REMARKS
    if unknown:
        raise ValueError(f"schema rules not supported: {', '.join(sorted(unknown))}")
    for inner in [*schema.get("properties", {}).values(), schema.get("items"), schema.get("additionalProperties")]:
        if isinstance(inner, dict):
            check_schema(inner)


def has_type(value: Any, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, TYPES[kind])


def fits(value: Any, schema: dict) -> bool:
    """Whether a JSON value keeps to a schema made of RULES."""
    kinds = schema.get("type", [])
    if kinds and not any(has_type(value, kind) for kind in ([kinds] if isinstance(kinds, str) else kinds)):
        return False
    written = canonical(value)  # tells true from 1
    if written not in map(canonical, schema.get("enum", [value])) or written != canonical(schema.get("const", value)):
        return False
    if isinstance(value, dict):
        known, extra = schema.get("properties", {}), schema.get("additionalProperties", True)
        return all(name in value for name in schema.get("required", ())) and all(
            fits(inner, known[name]) if name in known else fits(inner, extra) if isinstance(extra, dict) else extra
            for name, inner in value.items()
        )
    if isinstance(value, list):
        return schema.get("minItems", 0) <= len(value) <= schema.get("maxItems", len(value)) and all(
            fits(item, schema.get("items", {})) for item in value
        )
    if isinstance(value, str):
        return schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)) and bool(
            re.search(schema.get("pattern", ""), value)
        )
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return (
            schema.get("minimum", value) <= value <= schema.get("maximum", value)
            and schema.get("exclusiveMinimum", -math.inf) < value < schema.get("exclusiveMaximum", math.inf)
        )
    return True


def read_arguments(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=lambda name: float("x"))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def canonical(value: Any) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _written(schemas: dict[str, dict]) -> Column:
    @F.pandas_udf("fault string, line string")
    def written(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for call_id, name, text, result, step in rows.itertuples(index=False):
            arguments = read_arguments(text)
            fault = "unknown_tool" if name not in schemas else None if arguments is not None and fits(arguments, schemas[name]) else "bad_arguments"
            step = None if pd.isna(step) else int(step)
            line = {"arguments": text if arguments is None else arguments, "id": call_id, "name": name, "result": result, "step": step}
            out.append((fault, canonical(line)))
        return pd.DataFrame(out, columns=["fault", "line"])

    return written(F.struct("call_id", "name", "arguments", "result", "step"))


def call_steps(calls: DataFrame) -> DataFrame:
    """The step of each call (chat, call_id, nth, arguments) that can be ordered.

    A call that needs one other is some steps after it, and so are calls in a chain. Chains
    are shortened first, which halves them each time, until each call in one knows how
    many steps it is after the chain's start. The rounds that follow only go from one
    call with several needs to the next.
    """
    names = F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(r'"\$call:([^"]+)"'), 1))
    calls = staged(calls.select(*KEY, names.alias("needs")), "call_needs")
    first = lambda rows, column: F.struct(rows["chat"], column.alias("call_id"), F.lit(1).alias("nth"))
    own = F.struct(*KEY)
    starts = calls.filter(F.size("needs") != 1).select(own.alias("start"))

    # One row for each call in a chain: the call that it is ``behind`` by ``steps``.
    chained = calls.filter(F.size("needs") == 1)
    chained = staged(chained.select(own.alias("call"), first(chained, F.col("needs")[0]).alias("behind"), F.lit(1).cast("long").alias("steps")), "call_chains")
    longest, reach = chained.count(), 1
    while reach <= longest:
        ahead = chained.select(F.col("call").alias("behind"), F.col("behind").alias("next"), F.col("steps").alias("more"))
        further = chained.join(ahead, "behind", "left")
        if further.filter("next is not null").isEmpty():
            break
        chained = staged(
            further.select("call", F.coalesce("next", "behind").alias("behind"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "call_chains"
        )
        reach *= 2
    chained = staged(chained.join(starts.withColumnRenamed("start", "behind"), "behind", "left_semi"), "call_chains")  # without circles

    branched = calls.filter(F.size("needs") > 1).select("chat", own.alias("call"), F.size("needs").alias("n"), F.explode("needs").alias("need"))
    branched = branched.select("call", "n", first(branched, F.col("need")).alias("need"))
    after = chained.select(F.col("call").alias("need"), F.col("behind").alias("start"), "steps")
    branched = branched.join(after, "need", "left")
    branched = staged(branched.select("call", "n", F.coalesce("start", "need").alias("start"), F.coalesce("steps", F.lit(0)).alias("steps")), "call_branches")

    done = latest = staged(calls.filter(F.size("needs") == 0).select(own.alias("start"), F.lit(0).cast("long").alias("step")), "call_steps")
    met = branched.limit(0).select("call", "n", F.lit(0).cast("long").alias("met"), F.lit(0).cast("long").alias("step"))
    while not latest.isEmpty():
        hit = branched.join(latest, "start").select("call", "n", F.lit(1).cast("long").alias("met"), (F.col("step") + F.col("steps") + 1).alias("step"))
        met = met.union(hit).groupBy("call", "n").agg(F.sum("met").alias("met"), F.max("step").alias("step"))
        met = staged(met, "calls_met")
        latest = met.filter("met = n").select(F.col("call").alias("start"), "step")
        done, met = done.union(latest), met.filter("met < n")
    in_chains = chained.join(done, chained["behind"] == done["start"]).select("call", (F.col("step") + F.col("steps")).alias("step"))
    return done.union(in_chains).select("start.*", F.col("step").cast("int").alias("step"))


def numbered(rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with their number among those of the same conversation and identifier."""
    order = Window.partitionBy("chat", "call_id").orderBy(F.col("turn").asc_nulls_last(), *names)
    chat = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    return rows.filter("call_id is not null").select(chat.alias("chat"), "conv_id", "call_id", "turn", *names).withColumn("nth", F.row_number().over(order))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call with its result, and for each result alone: step, status and line of JSON.

    calls: conv_id, turn, call_id, name, arguments (JSON). results: conv_id, turn,
    call_id, content. schemas: the JSON schema of each tool's arguments.
    """
    for schema in schemas.values():
        check_schema(schema)
    called = staged(numbered(calls, ["name", "arguments"]), "tool_calls")
    answered = numbered(results, ["content"]).withColumnsRenamed({"conv_id": "result_conv", "turn": "result_turn", "content": "result"})
    linked = (
        called.withColumn("called", F.lit(True))
        .join(answered.withColumn("answered", F.lit(True)), KEY, "full")
        .join(call_steps(called), KEY, "left")
        .withColumn("conv_id", F.coalesce("conv_id", "result_conv"))
    )
    alone = calls.filter("call_id is null").select("conv_id", "call_id", "turn", "name", "arguments", F.lit(True).alias("called"))
    alone = alone.unionByName(
        results.filter("call_id is null").select("conv_id", "call_id", F.col("turn").alias("result_turn"), F.col("content").alias("result"), F.lit(True).alias("answered")),
        allowMissingColumns=True,
    )
    rows = linked.unionByName(alone, allowMissingColumns=True).withColumn("written", _written(schemas))
    status = (
        F.when(F.col("called").isNull(), "no_call")
        .when(F.col("written.fault").isNotNull(), F.col("written.fault"))
        .when(F.col("step").isNull() & F.col("call_id").isNotNull(), "not_ordered")
        .when(F.col("answered").isNull(), "no_result")
        .otherwise("linked")
    )
    return rows.select("conv_id", "call_id", "nth", "turn", "result_turn", "step", status.alias("status"), F.col("written.line").alias("line"))
