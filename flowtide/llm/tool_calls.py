"""Linking of tool calls in conversations with their results, for chat training data.

Calls and results meet in a hash join on conversation and call id.  Arguments
are checked against the tool's parameters, calls that use earlier results come
after them, and every call becomes one canonical JSON record.  All of it runs as
DataFrame operations, and no conversation is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.llm.staging import staged

REFERENCE = '"@([^"]+)"'
CALL = ["conv_id", "call_id"]


def _json_type(value: Column) -> Column:
    """The JSON Schema type of a variant value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "BIGINT", "integer")
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"), "number")
        .otherwise(F.lower(kind))
    )


def check_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add ``parsed`` (variant) and ``errors`` (sorted texts) to calls.

    ``tools`` has one row per tool: name and parameters, an array of (name, type,
    required) with JSON Schema types.  An integer is also a number, and a
    reference to another call's result fits any type.
    """
    known = tools.select(F.col("name"), F.col("parameters"), F.lit(True).alias("is_known"))
    typed = calls.withColumn("parsed", F.try_parse_json("arguments")).join(known, "name", "left")
    given = F.when(_json_type(F.col("parsed")) == "object", F.expr("CAST(parsed AS MAP<STRING, VARIANT>)"))

    def problem(parameter: Column) -> Column:
        value = F.col("given")[parameter["name"]]
        found = _json_type(value)
        is_reference = F.coalesce(F.to_json(value).rlike(f"^{REFERENCE}$"), F.lit(False))
        fits = (found == parameter["type"]) | ((found == "integer") & (parameter["type"] == "number")) | is_reference
        return F.when(~F.array_contains(F.map_keys("given"), parameter["name"]), F.when(parameter["required"], F.concat(F.lit("missing "), parameter["name"]))).when(
            ~fits, F.concat(F.lit("wrong type of "), parameter["name"])
        )

    unknown = F.transform(
        F.array_except(F.map_keys("given"), F.transform("parameters", lambda p: p["name"])), lambda n: F.concat(F.lit("unknown "), n)
    )
    problems = F.concat(F.filter(F.transform("parameters", problem), lambda p: p.isNotNull()), unknown)
    errors = (
        F.when(F.col("is_known").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.array_sort(problems))
    )
    return typed.withColumn("given", given).withColumn("errors", errors).drop("given", "parameters", "is_known")


def call_steps(calls: DataFrame) -> DataFrame:
    """The step (from 0) at which each call can run, after all calls whose results its arguments name.

    Calls that name an unknown call, themselves or each other in a circle have no
    step.  Every round settles one more step, so the rounds follow the longest
    chain of calls and not the number of rows.
    """
    named = F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))
    needs = staged(calls.select(*CALL, F.explode(named).alias("needed")), "needed-calls")
    steps = staged(calls.select(*CALL).distinct().join(needs, CALL, "left_anti").withColumn("step", F.lit(0)), "call-steps")
    waiting = needs
    while not waiting.isEmpty():
        ready = steps.select("conv_id", F.col("call_id").alias("needed"), "step")
        met = waiting.join(ready, ["conv_id", "needed"], "left").groupBy(*CALL).agg(
            F.max("step").alias("step"), F.min(F.col("step").isNotNull()).alias("all_met")
        )
        settled = staged(met.filter("all_met").select(*CALL, (F.col("step") + 1).alias("step")), "call-steps")
        if settled.isEmpty():
            break
        steps = steps.unionByName(settled)
        waiting = staged(waiting.join(settled, CALL, "left_anti"), "needed-calls")
    return steps


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: conv_id, call_id, turn, step, status, errors and record.

    ``calls`` has conv_id, call_id, turn, name and arguments (JSON text), and
    ``results`` conv_id, call_id, turn and content.  Of several calls or results
    with one id the earliest counts, then the smallest text; rows without an id
    are left out.  The status is the first that holds of ``invalid``,
    ``unordered`` (no step), ``unanswered`` and ``ok``.  The record is JSON
    without blanks and with sorted keys.  Sort by step and turn to replay a
    conversation.
    """
    first = F.min(F.struct("turn", "name", "arguments")).alias("call")
    calls = calls.dropna(subset=CALL).groupBy(*CALL).agg(first).select(*CALL, "call.*")
    calls = staged(calls, "calls")
    answer = F.min(F.struct("turn", "content")).alias("answer")
    answers = results.dropna(subset=CALL).groupBy(*CALL).agg(answer).select(*CALL, F.col("answer")["content"].alias("result"), F.lit(True).alias("answered"))
    linked = check_arguments(calls, tools).join(call_steps(calls), CALL, "left").join(answers.hint("shuffle_hash"), CALL, "left")
    status = (
        F.when(F.size("errors") > 0, "invalid").when(F.col("step").isNull(), "unordered").when(F.col("answered").isNull(), "unanswered").otherwise("ok")
    )
    record = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"), {"ignoreNullFields": "false"}
    )
    return linked.select(*CALL, "turn", "step", status.alias("status"), "errors", record.alias("record"))
