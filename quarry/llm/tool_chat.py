"""Chats with tool calls as canonical JSON, one line per message.

Calls and results are joined by identifier.  Calls of a turn are put in an
order in which every call comes after those whose results it needs, arguments
are checked against the tools' parameters, and every message is written as JSON
with sorted keys and no spaces.  Output is one row per message, so that a chat
of any length never has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# Parameter types and what Spark calls the JSON values that fit them.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*|FLOAT", "boolean": "BOOLEAN",
          "array": "ARRAY.*", "object": "OBJECT.*"}


def call_steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``: 1 for calls that need no other call, else one more than the latest they need.

    Needs outside the chat are ignored.  Calls that need each other in a circle have a null step.
    """
    waiting = cut_lineage(calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct().join(
        calls.select("conv_id", F.col("call_id").alias("need")).distinct(), ["conv_id", "need"]))
    ids = calls.select("conv_id", "call_id").distinct()
    done = cut_lineage(ids.join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(1)))
    step, latest = 1, done
    while not latest.isEmpty():
        step += 1
        ready = latest.select("conv_id", F.col("call_id").alias("need"))
        left = cut_lineage(waiting.join(ready, ["conv_id", "need"], "left_anti"))
        latest = cut_lineage(waiting.join(left, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id").distinct()
                             .withColumn("step", F.lit(step)))
        waiting = left
        done = done.union(latest)
    return ids.join(done, ["conv_id", "call_id"], "left")


def _check_arguments(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """The calls with ``faults``: how their arguments don't fit their tool's parameters."""
    tools = parameters.groupBy("tool").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("listed"))
    given = calls.join(tools, "tool", "left").withColumn("given", F.from_json("arguments", "map<string,variant>"))

    def fault(p: Column) -> Column:
        value = F.element_at("given", p["parameter"])
        fits = F.lit(False)
        for name, pattern in _TYPES.items():
            fits = fits | ((p["type"] == name) & F.schema_of_variant(value).rlike(f"^(?:{pattern})$"))
        return (F.when(value.isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"])))
                .when(~fits, F.concat(F.lit("wrong type of "), p["parameter"])))

    extra = F.transform(F.array_except(F.map_keys("given"), F.col("listed.parameter")), lambda name: F.concat(F.lit("unknown "), name))
    faults = (F.when(F.col("listed").isNull(), F.array(F.lit("unknown tool")))
              .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
              .otherwise(F.array_sort(F.array_distinct(F.concat(F.array_compact(F.transform("listed", fault)), extra)))))
    return given.withColumn("faults", faults).drop("listed", "given")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conv_id, turn, step, role, call_id, json, faults``: one row per message, call and result.

    ``messages(conv_id, turn, role, text)``, ``calls(conv_id, turn, call_id,
    tool, arguments, needs)``, ``results(conv_id, call_id, content)`` and
    ``parameters(tool, parameter, type, required)``; ``arguments`` is JSON text
    and ``needs`` lists call ids.  Sorting by ``conv_id, turn, step, call_id, role``
    gives the chat: a turn's message first, then each call followed by its result.

    Null texts are written as null.  A call without a result, a result without a
    call, a circle of needs and unfit arguments are reported in ``faults``; such
    rows stay.  Repeated messages stay; fully equal calls and results count once.
    Different calls or results under one id all stay, with the fault ``repeated id``;
    such calls share a step, and their results stand in the first call's turn.
    Rows with a null ``conv_id`` form one chat.
    """
    chat = F.struct("conv_id").alias("conv_id")  # unlike a plain null, a struct that holds one equals another in joins
    needs = F.coalesce("needs", F.array().cast("array<string>")).alias("needs")
    calls = calls.select(chat, "turn", "call_id", "tool", "arguments", needs).distinct()
    results = results.select(chat, "call_id", "content").distinct()
    said = messages.select("conv_id", "turn", F.lit(0).alias("step"), "role", F.lit(None).cast("string").alias("call_id"),
                           _json(content=F.col("text"), role=F.col("role")).alias("json"),
                           F.array().cast("array<string>").alias("faults"))
    key = ["conv_id", "call_id"]
    several = F.count(F.lit(1)) > 1
    called = (calls.groupBy(key).agg(F.min("turn").alias("first_turn"), several.alias("calls_differ"))
              .join(call_steps(calls), key, "left"))
    answered = results.groupBy(key).agg(several.alias("results_differ"))
    canonical = F.coalesce(F.to_json(F.try_parse_json("arguments")), "arguments")
    no_id = F.col("call_id").isNull()
    call_faults = F.concat("faults", F.array_compact(F.array(
        F.when(no_id, "no id"), F.when(F.col("calls_differ"), "repeated id"),
        F.when(~no_id & F.col("step").isNull(), "needs form a circle"), F.when(F.col("results_differ").isNull(), "no result"))))
    call_json = _json(arguments=canonical, call_id=F.col("call_id"), role=F.lit("call"), tool=F.col("tool"))
    made = (_check_arguments(calls, parameters).join(called, key, "left").join(answered, key, "left")
            .select("conv_id.conv_id", "turn", F.when(no_id, 1).otherwise(F.col("step")).alias("step"), F.lit("call").alias("role"),
                    "call_id", call_json.alias("json"), call_faults.alias("faults")))
    answer = _json(call_id=F.col("call_id"), content=F.col("content"), role=F.lit("result"))
    result_faults = F.array_compact(F.array(F.when(F.col("calls_differ").isNull(), "no call"),
                                            F.when(F.col("calls_differ") | F.col("results_differ"), "repeated id")))
    got = (results.join(called, key, "left").join(answered, key, "left")
           .select("conv_id.conv_id", F.col("first_turn").alias("turn"), "step", F.lit("result").alias("role"), "call_id",
                   answer.alias("json"), result_faults.alias("faults")))
    return said.union(made).union(got)


def _json(**fields: Column) -> Column:
    """A JSON object with the fields in order of their names, null fields included."""
    return F.to_json(F.struct(*(fields[name].alias(name) for name in sorted(fields))), {"ignoreNullFields": "false"})
