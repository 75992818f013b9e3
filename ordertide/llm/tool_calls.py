"""Linking of tool calls to their results in chat messages.

Calls and results are hash-joined by conversation and call identifier. An argument may stand for the
result of another call of the conversation, as ``"$id"``; calls are ordered so that each comes after
those that it builds on. Arguments are checked against the schemas of their tools, and each
linked call becomes one line of canonical JSON. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.session import materialize

#: Parameter names of a tool with their JSON types; a type that ends in "?" may be absent.
ToolSchemas = Mapping[str, Mapping[str, str]]

#: How the types of a JSON value are called when Spark describes it.
TYPE_NAMES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
}


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and no white space; null if it is no JSON."""
    return F.to_json(F.try_parse_json(text))


def argument_errors(name: Column, arguments: Column, schemas: ToolSchemas) -> Column:
    """What is wrong with the arguments of a call, as an array of short texts."""
    parsed = F.try_parse_json(arguments)
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    out = F.array(F.lit("unknown tool"))
    for tool, parameters in schemas.items():
        checks = []
        for parameter, kind in parameters.items():
            path = "$['" + parameter + "']"
            found = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
            wrong = ~found.rlike(f"^({TYPE_NAMES[kind.rstrip('?')]})$")
            absent = found.isNull() | (found == "VOID")
            missing = F.lit(None) if kind.endswith("?") else F.when(absent, F.lit(f"missing {parameter}"))
            checks.append(F.coalesce(missing, F.when(~absent & wrong, F.lit(f"{parameter} is no {kind.rstrip('?')}"))))
        extra = F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, parameters)).cast("array<string>"))
        errors = F.concat(
            F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>"),
            F.transform(extra, lambda p: F.concat(F.lit("unknown "), p)),
        )
        out = F.when(name == tool, F.when(is_object, errors).otherwise(F.array(F.lit("arguments are no object")))).otherwise(out)
    return out


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for a call that builds on no other, else one more than the highest it builds on.

    ``calls`` has conv_id, call_id and arguments. Each round settles the calls whose sources are all
    settled, so the rounds are as many as the longest chain. Calls on a cycle, or that build on one, get no level.
    """
    links = calls.select(
        "conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit('"\\$([^"]+)"'), F.lit(1)))).alias("source")
    )
    ids = calls.select("conv_id", F.col("call_id").alias("source"))
    open_links = materialize(links.join(ids.hint("shuffle_hash"), ["conv_id", "source"], "left_semi"), "call-links")
    waiting = open_links.select("conv_id", "call_id").distinct()
    settled = ready = materialize(
        calls.select("conv_id", "call_id").join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)), "call-levels"
    )
    reached = None
    while not open_links.isEmpty():
        found = open_links.join(ready.withColumnRenamed("call_id", "source"), ["conv_id", "source"], "left")
        if reached is not None:
            found = found.join(reached, ["conv_id", "call_id"], "left")
        else:
            found = found.withColumn("reached", F.lit(-1))
        state = materialize(
            found.groupBy("conv_id", "call_id").agg(
                F.greatest(F.max("level"), F.max("reached")).alias("reached"), F.count_if(F.col("level").isNull()).alias("open")
            ),
            "call-state",
        )
        ready = state.where("open = 0").select("conv_id", "call_id", (F.col("reached") + 1).alias("level"))
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        reached = state.where("open > 0").select("conv_id", "call_id", "reached")
        open_links = materialize(
            found.where("level is null").select("conv_id", "source", "call_id").join(reached, ["conv_id", "call_id"], "left_semi"), "call-links"
        )
    return settled


def link_tool_calls(messages: DataFrame, schemas: ToolSchemas) -> DataFrame:
    """One row per tool call, and per result without a call.

    ``messages`` has conv_id, turn, text, ``tool_calls`` (an array of id, name and arguments as JSON text)
    and ``tool_call_id`` (set on results). Returns conv_id, call_id, level, turn, place (in the message),
    name, result_turn, status, errors, n_calls, n_results and record, the canonical JSON. A conversation's
    calls are in order by level, turn and place.

    ``status`` is ``linked``, ``no result``, ``no call``, ``early result`` (before its call) or ``cyclic``. Of calls or
    results that repeat an identifier in a conversation the first counts; ``n_calls`` and ``n_results``
    tell how many there were. A call without an identifier is named by its turn and place. Rows without a
    conversation belong to one without a name. An empty table gives an empty table; other columns are not read.
    """
    conv_id = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id")
    made = messages.select(conv_id, F.col("turn").cast("long").alias("turn"), F.posexplode("tool_calls").alias("place", "call"))
    own_id = F.concat_ws(":", F.lit("call"), F.coalesce("turn", F.lit(-1)), "place")
    calls = (
        made.groupBy("conv_id", F.coalesce("call.id", own_id).alias("call_id"))
        .agg(
            F.min(F.struct("turn", "place", F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"))).alias("c"),
            F.count(F.lit(1)).alias("n_calls"),
        )
        .select("conv_id", "call_id", "c.*", "n_calls")
    )
    results = (
        messages.where("tool_call_id is not null")
        .groupBy(conv_id, F.col("tool_call_id").cast("string").alias("call_id"))
        .agg(F.min(F.struct(F.col("turn").cast("long").alias("turn"), "text")).alias("r"), F.count(F.lit(1)).alias("n_results"))
        .select("conv_id", "call_id", F.col("r.turn").alias("result_turn"), F.col("r.text").alias("result"), "n_results")
    )
    calls = materialize(calls, "tool-calls")
    linked = calls.join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "full").join(
        call_levels(calls), ["conv_id", "call_id"], "left"
    )
    status = (
        F.when(F.col("n_calls").isNull(), "no call")
        .when(F.col("level").isNull(), "cyclic")
        .when(F.col("n_results").isNull(), "no result")
        .when(F.col("result_turn") < F.col("turn"), "early result")
        .otherwise("linked")
    )
    record = F.to_json(
        F.struct(
            F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments"),
            F.col("call_id").alias("id"),
            F.col("name"),
            F.coalesce(F.try_parse_json("result"), F.col("result").cast("variant")).alias("result"),
        )
    )
    return linked.select(
        "conv_id",
        "call_id",
        "level",
        "turn",
        "place",
        "name",
        "result_turn",
        status.alias("status"),
        F.when(F.col("n_calls").isNotNull(), argument_errors(F.col("name"), F.col("arguments"), schemas)).alias("errors"),
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        record.alias("record"),
    )
