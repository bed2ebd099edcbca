"""Link tool calls in conversations to their results and write them as canonical JSON.

Calls and results are hash-joined by conversation and identifier. A call may name an
earlier one that it builds on; calls are ordered so that each follows what it
builds on. Arguments are checked against the tool's schema.
"""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.staging import staged

TYPES: dict[str, type | tuple[type, ...]] = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None),
}


def faults(value: Any, schema: dict, at: str = "arguments") -> list[str]:
    """What a JSON value breaks of a schema (type, enum, required, properties, additionalProperties, items)."""
    kind = schema.get("type")
    if kind in TYPES and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at} is no {kind}"]
    out = [f"{at} is not allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k} is missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            out += [f"{at}.{k} is unknown" for k in sorted(value.keys() - known.keys())]
        for k in sorted(value.keys() & known.keys()):
            out += faults(value[k], known[k], f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        out += [x for i, v in enumerate(value) for x in faults(v, schema["items"], f"{at}[{i}]")]
    return out


def canonical(value: Any) -> str:
    """JSON with sorted keys and no spaces; raises ValueError for numbers that JSON lacks."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parsed(text: str | None, schema: dict | None) -> tuple[Any, list[str]]:
    """The arguments in ``text`` and their faults; what has no canonical JSON stays text."""
    try:
        value = json.loads(text) if text else {}
        canonical(value).encode()  # fails for half of a surrogate pair
        return value, ["unknown tool"] if schema is None else faults(value, schema)
    except UnicodeEncodeError:
        return text, ["arguments hold half a character"]
    except ValueError:
        return text, ["arguments are no JSON"]
    except RecursionError:
        return text, ["arguments nest too deeply"]


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, with its result, place in the order, and faults.

    ``calls``: (conv_id, turn, call_id, name, arguments as JSON, after: the call_id it builds on or
    null). ``results``: (conv_id, turn, call_id, content). ``schemas``: tool name -> JSON schema.
    Other columns are ignored.

    Returns conv_id, turn, call_id, ``level`` (calls that must come first; ordering a
    conversation by level and turn puts every call after what it builds on), ``json`` (canonical:
    arguments, id, name, result) and ``faults``, null where there are none. Of repeated
    identifiers in one conversation the earliest call and the earliest result count; later calls
    have no result and a fault. A call without a result has a null result. A null identifier links
    to nothing. Calls that build on each other in a circle have a null level.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "after")
    key = F.when(F.col("call_id").isNotNull(), F.xxhash64("conv_id", "call_id"))
    calls = calls.withColumn("key", key).withColumn("parent", F.when(F.col("after").isNotNull(), F.xxhash64("conv_id", "after")))
    first = calls.where("key is not null").groupBy("key").agg(F.min("turn").alias("first"), F.min("parent").alias("parent"))
    answers = results.where("call_id is not null").groupBy(F.xxhash64("conv_id", "call_id").alias("key")).agg(
        F.min(F.struct("turn", "content")).alias("answer")).select("key", F.col("answer.content").alias("content"))

    # Pointer doubling: every pass jumps twice as far towards the first call of a chain. Only calls with
    # somewhere to jump are joined: most have none, and would meet in one task.
    known = first.select(F.col("key").alias("parent"))
    child = first.where("parent is not null").join(known, "parent").select("key", F.col("parent").alias("jump"), F.lit(1).cast("long").alias("level"))
    chain = staged(first.select("key").join(child, "key", "left").select(
        "key", "jump", F.coalesce("level", F.lit(0)).alias("level")), "calls")
    for _ in range(chain.count().bit_length() + 1):
        going = chain.where("jump is not null")
        if going.isEmpty():
            break
        far = chain.select(F.col("key").alias("jump"), F.col("jump").alias("next"), F.col("level").alias("more"))
        chain = staged(going.join(far, "jump").select("key", F.col("next").alias("jump"), (F.col("level") + F.col("more")).alias("level")).unionByName(
            chain.where("jump is null")), "calls")
    levels = chain.select("key", F.when(F.col("jump").isNull(), F.col("level")).alias("level"))

    @F.pandas_udf("json string, faults string")
    def written(ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = []
        for call, name, text, content in zip(ids, names, arguments, contents):
            value, wrong = parsed(text, schemas.get(name))
            rows.append((canonical({"arguments": value, "id": call, "name": name, "result": content}), "; ".join(wrong) or None))
        return pd.DataFrame(rows, columns=["json", "faults"])

    calls = calls.drop("parent")
    linked = calls.where("key is not null").join(first.drop("parent"), "key").join(answers, "key", "left").join(levels, "key")
    linked = linked.unionByName(calls.where("key is null"), allowMissingColumns=True)
    again = F.coalesce(F.col("turn") != F.col("first"), F.lit(False))
    linked = linked.withColumn("out", written("call_id", "name", "arguments", F.when(~again, F.col("content"))))
    notes = F.concat_ws("; ", F.when(again, F.lit("repeated identifier")), F.when(
        F.col("key").isNull(), F.lit("no identifier")), F.when(
        F.col("key").isNotNull() & F.col("level").isNull(), F.lit("circular")), "out.faults")
    return linked.select(
        "conv_id", "turn", "call_id", F.when(F.col("key").isNull(), F.lit(0)).otherwise(F.col("level")).alias("level"),
        "out.json", F.when(notes != "", notes).alias("faults"))
