"""Linking tool calls in chats to their results, checking and serialising them.

Calls and results carry an identifier; a hash join on it brings them
together. A call may need the results of others, so calls are put in an order
in which every call follows those it needs. Arguments are checked against the
declared parameters of the tool and written as canonical JSON: keys sorted,
no white space. No step gathers a conversation, however long it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.storage import run_folder, write_table

KEY = ["conv_id", "call_id"]
# JSON kinds by the first word of the type that Spark reports for a value.
JSON_TYPES = {"STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
              "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def order_calls(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) for ``calls`` (conv_id, call_id, needs); steps count from 0.

    A call comes one step after the last call it needs. Identifiers that no
    call has are ignored. Calls that need each other in a circle, and calls
    that need those, have no step (null). One round per step is written out.
    """
    folder = run_folder(calls.sparkSession, "tool_calls")
    needs = write_table(calls.select(*KEY, F.explode("needs").alias("need")).distinct(), f"{folder}/needs")
    waiting = write_table(calls.select(*KEY), f"{folder}/waiting_0")
    steps = []
    while True:
        blocked = needs.join(waiting.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi")
        left = write_table(waiting.join(blocked.select(*KEY), KEY, "left_semi"), f"{folder}/waiting_{len(steps) + 1}")
        steps.append(waiting.join(left, KEY, "left_anti").withColumn("step", F.lit(len(steps))))
        remaining = left.count()
        if not remaining or remaining == waiting.count():
            break
        waiting = left
    circular = left.withColumn("step", F.lit(None).cast("int"))
    return reduce(DataFrame.unionByName, [*steps, circular])


def link_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call: (conv_id, call_id, step, linked, problems, message).

    ``calls`` has (conv_id, call_id, turn, name, arguments, needs), with
    arguments as JSON text; ``results`` (conv_id, call_id, turn, content);
    ``parameters`` (name, parameter, type, required), one row per parameter of a
    tool. Of repeated calls or results with one identifier the earliest
    counts; rows without an identifier are left out, as are results without a
    call. ``problems`` lists what is wrong with the arguments; arguments that
    are no JSON object are missing in ``message``.
    """
    fields = F.struct("turn", "name", "arguments", "needs")
    calls = (calls.dropna(subset=KEY).groupBy(*KEY).agg(F.min(fields).alias("call")).select(*KEY, "call.*")
             .withColumn("needs", F.coalesce("needs", F.array().cast("array<string>"))))
    results = (results.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result")))
    tools = parameters.groupBy("name").agg(F.map_from_entries(F.collect_set(F.struct(
        "parameter", F.struct("type", "required")))).alias("declared"))
    json = F.try_parse_json("arguments")
    given = F.expr("try_variant_get(json, '$', 'map<string, variant>')")
    kinds = F.expr("transform_values(given, (k, v) -> regexp_extract(schema_of_variant(v), '^[A-Z]+', 0))")
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    rows = (calls.join(results, KEY, "left").join(tools, "name", "left").withColumn("json", json)
            .withColumn("given", given).withColumn("kinds", F.transform_values(kinds, lambda _, v: names[v])))
    declared = F.coalesce("declared", F.create_map().cast("map<string, struct<type: string, required: boolean>>"))
    unknown = F.filter(F.map_keys("kinds"), lambda k: ~F.map_contains_key(declared, k))
    missing = F.map_keys(F.map_filter(declared, lambda k, v: v["required"] & ~F.map_contains_key("kinds", k)))
    wrong = F.map_keys(F.map_filter("kinds", lambda k, v: (declared[k]["type"] != v) & ~(
        (declared[k]["type"] == "number") & (v == "integer"))))
    problems = (F.when(F.col("declared").isNull(), F.array(F.lit("unknown tool")))
                .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
                .otherwise(F.array_sort(F.concat(
                    F.transform(unknown, lambda k: F.concat(F.lit("unknown parameter "), k)),
                    F.transform(missing, lambda k: F.concat(F.lit("missing parameter "), k)),
                    F.transform(wrong, lambda k: F.concat(F.lit("wrong type of "), k))))))
    message = F.to_json(F.struct(
        F.when(F.col("given").isNotNull(), F.col("json")).alias("arguments"), F.col("call_id").alias("id"), "name",
        F.array_sort("needs").alias("needs"), F.col("result.content").alias("result")))
    return (rows.join(order_calls(calls), KEY)
            .select(*KEY, "step", F.col("result").isNotNull().alias("linked"), problems.alias("problems"),
                    message.alias("message")))
