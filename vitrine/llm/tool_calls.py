"""Tool calls of chats, linked to their results and written as canonical JSON.

Assistant messages hold calls as JSON, ``{"tool_calls": [{"id": ..., "name": ...,
"arguments": {...}, "after": ...}]}``, where ``after`` may name an earlier call whose
result this one builds on.  Messages of role ``tool`` hold results, ``{"tool_call_id":
..., "content": ...}``.  Calls and results are joined by conversation and identifier, so
neither a long conversation nor a lost result stands in the way of the others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import isfinite
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize

_CALLS = "tool_calls array<struct<id:string,name:string,arguments:string,after:string>>"
_RESULT = "tool_call_id string, content string"
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
          "integer": int, "number": (int, float)}


def canonical_json(value: Any) -> str:
    """JSON with sorted keys, no spaces, and whole numbers without a fraction; halves of surrogate pairs become U+FFFD."""
    return _valid(json.dumps(_whole(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _valid(text: str) -> str:
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _whole(value: Any) -> Any:
    if isinstance(value, dict):
        return {k: _whole(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_whole(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() and abs(value) < 2 ** 53 else value


def violations(value: Any, schema: dict, path: str = "$") -> list[str]:
    """Where a value breaks a JSON schema.

    Knows type (one or several), enum, minimum, maximum, properties, required, additionalProperties (true or
    false) and items.
    """
    wanted = schema.get("type") or []
    wanted = [wanted] if isinstance(wanted, str) else wanted
    if wanted and not any(_is_a(value, name) for name in wanted):
        return [f"{path}: not of type {' or '.join(wanted)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{path}: not an allowed value")
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{path}: out of range")
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        found += [f"{path}.{key}: missing" for key in schema.get("required", []) if key not in value]
        for key in sorted(value):
            if key in properties:
                found += violations(value[key], properties[key], f"{path}.{key}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{key}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [fault for k, item in enumerate(value) for fault in violations(item, schema["items"], f"{path}[{k}]")]
    return found


def _is_a(value: Any, name: str) -> bool:
    if isinstance(value, bool):
        return name == "boolean"
    if name == "integer" and isinstance(value, float):
        return value.is_integer()  # 5.0 is a whole number
    return isinstance(value, _TYPES.get(name, object))


def _number(text: str) -> float | str:
    return float(text) if isfinite(float(text)) else text


def _read(text: str | None) -> Any:
    """A JSON value; text that isn't JSON stands for itself, and so does a number too large for a double."""
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=str, parse_float=_number)
    except (ValueError, RecursionError):
        return text


def _checked(call_id: str, name: str, arguments: str | None, content: str | None, schema: dict | None) -> tuple[list[str], str]:
    """What is wrong with a call's arguments, and its record; values nested too deeply to be walked through stand as text."""
    def parts(value: Any, result: Any) -> tuple[list[str], str]:
        errors = ["unknown tool"] if schema is None else [_valid(e) for e in violations(value, schema)]
        return errors, canonical_json({"arguments": value, "id": call_id, "name": name, "result": result})

    try:
        return parts(_read(arguments), _read(content))
    except RecursionError:
        return parts(arguments, content)


def calls_in(messages: DataFrame) -> DataFrame:
    """One row for each call identifier of a conversation: its first call, and how often it occurs."""
    place = F.posexplode(F.from_json("text", _CALLS)["tool_calls"])
    calls = (messages.filter("role = 'assistant'").select("conv_id", "turn", place).select("conv_id", "turn", "pos", "col.*")
             .filter("id is not null"))
    first = F.min(F.struct("turn", "pos", "name", "arguments", "after"))
    return calls.groupBy("conv_id", "id").agg(first.alias("call"), F.count("*").alias("times")).select(
        "conv_id", "id", "call.*", "times")


def results_in(messages: DataFrame) -> DataFrame:
    """One row for each identifier that a conversation has results for: the first result."""
    results = messages.filter("role = 'tool'").select("conv_id", "turn", F.from_json("text", _RESULT).alias("r"))
    first = F.min(F.struct(F.col("turn").alias("result_turn"), F.col("r.content").alias("content")))
    return (results.filter("r.tool_call_id is not null").groupBy("conv_id", F.col("r.tool_call_id").alias("id"))
            .agg(first.alias("result")).select("conv_id", "id", "result.*"))


def add_steps(calls: DataFrame) -> DataFrame:
    """Add ``step``: 0 for calls that build on no other, else one more than the call they build on.

    Each round doubles how far back every call has looked, so chains of n calls take log(n)
    rounds.  Calls that build on themselves in a circle have a NULL step.
    """
    known = calls.select("conv_id", F.col("id").alias("after"), F.lit(True).alias("known"))
    links = materialize(calls.join(known, ["conv_id", "after"], "left").select(
        "conv_id", "id", F.when(F.col("known"), F.col("after")).alias("back"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("step")), "call-links")
    left, before = links.filter("back is not null").count(), None
    while left and left != before:
        further = links.select("conv_id", F.col("id").alias("back"), F.col("back").alias("further"), F.col("step").alias("more"))
        links = materialize(links.join(further, ["conv_id", "back"], "left").select(
            "conv_id", "id", F.col("further").alias("back"),
            (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "call-links")
        left, before = links.filter("back is not null").count(), left
    return calls.join(links.select("conv_id", "id", F.when(F.col("back").isNull(), F.col("step")).alias("step")), ["conv_id", "id"])


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link the calls of conversations to their results, in an order that respects what builds on what.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``schemas`` has a JSON schema for
    the arguments of each tool.  Returns one row for each call identifier of a conversation:
    ``conv_id``, ``call_id``, ``step``, ``turn``, ``place`` (within the turn), ``status``, ``times``,
    ``errors`` (of the arguments) and ``record`` (canonical JSON of arguments, id, name and result).
    Sorted by ``step``, ``turn`` and ``place``, no call of a conversation comes before one it builds on.

    ``status`` is ``answered``, ``unanswered`` or, for a result without a call, ``stray``.  Of repeated
    identifiers the first call and the first result count, and ``times`` tells how many calls
    there were.  Calls without an identifier can't be linked and are left out, as are messages
    with a NULL conversation.  Messages that aren't tool traffic, NULL texts and other columns
    are ignored.  A tool without a schema is an error of the call.
    """
    messages = messages.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    calls = add_steps(materialize(calls_in(messages), "calls"))
    both = calls.join(results_in(messages).hint("shuffle_hash"), ["conv_id", "id"], "full_outer")

    @F.pandas_udf("struct<errors:array<string>,record:string>")
    def check(rows: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            out = [_checked(*row, schemas.get(row[1])) for row in zip(*batch, strict=True)]
            yield pd.DataFrame(out, columns=["errors", "record"])

    status = F.when(F.col("times").isNull(), "stray").when(F.col("result_turn").isNull(), "unanswered").otherwise("answered")
    return both.withColumn("checked", check("id", "name", "arguments", "content")).select(
        "conv_id", F.col("id").alias("call_id"), "step", F.coalesce("turn", "result_turn").alias("turn"),
        F.coalesce("pos", F.lit(0)).alias("place"), status.alias("status"), F.coalesce("times", F.lit(0)).alias("times"),
        F.when(status == "stray", F.array().cast("array<string>")).otherwise(F.col("checked.errors")).alias("errors"), "checked.record")
