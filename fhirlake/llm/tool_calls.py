"""Links tool calls in chats to their results and writes each pair as canonical JSON.

Calls and results meet by conversation and identifier.  Calls that wait for other calls
come after them; otherwise the order of turns holds.  Arguments are checked against the
declared parameters of the tool.  The JSON has sorted keys at every depth and no spaces,
and equal numbers of up to 16 characters are written alike: ``1e2`` and ``100.0`` as ``100``.
DataFrame and SQL functions only.

Defined results: exact copies of a row count once.  Of different calls (or results) with
the same identifier in a conversation, the first by turn links, and of those the least; a
row without a turn comes last.  The others, and those without an identifier or a
conversation, never link and get rows of their own behind the conversation's other rows.
``problem`` is null for a sound call, else the first of: ``no identifier``, ``repeated
identifier``, ``result without call``, ``unknown tool``, ``arguments are no object``,
``missing: ...``, ``undeclared: ...``, ``wrong type: ...``, ``waits for itself``,
``no result``.  A call that waits for an unknown one doesn't wait.  ``step`` is null
without a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fhirlake.session import checkpointed

KEY = ["conv_id", "call_id"]
# JSON types by the first word of the type that Spark sees in a parsed value.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "BIGINT": "integer", "DOUBLE": "number", "DECIMAL": "number", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


# A string, or a number with a fraction or an exponent.
TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?\d++(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)'


def plain_numbers(json: Column) -> Column:
    """JSON text with short numbers in their plainest form, where that is exact; strings stay as they are."""

    def plain(token: Column) -> Column:
        exact = token.try_cast("decimal(38,10)")
        digits = F.regexp_replace(exact.cast("string"), r"\.?0*$", "")
        short = ~token.startswith('"') & (F.length(token) <= 16) & (exact.cast("double") == token.try_cast("double"))
        return F.when(short, digits).otherwise(token)

    between, tokens = F.split(json, TOKEN, -1), F.regexp_extract_all(json, F.lit(TOKEN), F.lit(0))
    rest = F.zip_with(F.transform(tokens, plain), F.slice(between, F.lit(2), F.size(tokens)), lambda token, after: F.concat(token, after))
    return F.concat(between[0], F.array_join(rest, ""))


def first_and_others(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The first row by turn of each identifier, and all different rows besides."""
    rows = rows.select(*KEY, "turn", *columns)
    least = F.min(F.struct(F.isnull("turn").alias("late"), "turn", *columns)).alias("least")
    first = rows.where("call_id is not null and conv_id is not null").groupBy(KEY).agg(least).select(*KEY, "least.*").drop("late")
    return first, rows.subtract(first)


def depths(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, depth: how many calls must come before, one after the other; null in a circle."""
    names = calls.select(*KEY)
    waits = calls.select(*KEY, F.explode("waits_for").alias("other")).distinct()
    waits = checkpointed(waits.join(names.select("conv_id", F.col("call_id").alias("other")), ["conv_id", "other"]))
    known = names.join(waits, KEY, "left_anti").withColumn("depth", F.lit(0))
    while not waits.isEmpty():
        known = checkpointed(known)
        before = known.select("conv_id", F.col("call_id").alias("other"), "depth")
        ready = waits.join(before, ["conv_id", "other"], "left").groupBy(KEY).agg(F.max("depth").alias("depth"), F.count_if(F.isnull("depth")).alias("open"))
        ready = checkpointed(ready.where("open = 0").select(*KEY, (F.col("depth") + 1).alias("depth")))
        if ready.isEmpty():
            break
        known, waits = known.union(ready), checkpointed(waits.join(ready, KEY, "left_anti"))
    return known


def argument_faults(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """conv_id, call_id and ``fault`` for calls whose parsed ``args`` don't fit the tool's parameters."""
    declared = tools.groupBy("name").agg(
        F.map_from_entries(F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type")))).alias("types"),
        F.array_sort(F.collect_set(F.when(F.col("required"), F.col("parameter")))).alias("required"),
    )
    spark = calls.sparkSession
    given = spark.sql(
        "select conv_id, call_id, key, split(schema_of_variant(value), '[<( ]')[0] as seen from {calls}, lateral variant_explode(args)",
        calls=calls.where("schema_of_variant(args) like 'OBJECT%'").select(*KEY, "args"),
    )
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    given = given.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("key", names[F.col("seen")].alias("type")))).alias("given"))
    checked = calls.join(declared, "name", "left").join(given, KEY, "left")
    keys = F.coalesce(F.map_keys("given"), F.array().cast("array<string>"))
    missing = F.array_except("required", keys)
    undeclared = F.array_sort(F.array_except(keys, F.map_keys("types")))

    def differs(key: Column) -> Column:
        want, got = F.col("types")[key], F.col("given")[key]
        return (want != got) & ~((want == "number") & (got == "integer"))

    wrong = F.array_sort(F.filter(keys, differs))
    fault = (
        F.when(F.isnull("types"), "unknown tool")
        .when(~F.coalesce(F.schema_of_variant("args").like("OBJECT%"), F.lit(False)), "arguments are no object")
        .when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", ")))
        .when(F.size(undeclared) > 0, F.concat(F.lit("undeclared: "), F.array_join(undeclared, ", ")))
        .when(F.size(wrong) > 0, F.concat(F.lit("wrong type: "), F.array_join(wrong, ", ")))
    )
    return checked.select(*KEY, fault.alias("fault"))


def linked_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """conv_id, step, call_id, problem and message, a row for each call and each result that links to none.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON), waits_for (identifiers).
    ``results``: conv_id, turn, call_id, content.  ``tools``: name, parameter, type, required;
    a tool without parameters has one row with a null ``parameter``.
    """
    calls, other_calls = first_and_others(calls, "name", "arguments", "waits_for")
    results, other_results = first_and_others(results, "content")
    calls = calls.withColumn("args", F.try_parse_json(plain_numbers(F.col("arguments"))))
    results = results.withColumnRenamed("turn", "result_turn").withColumn("answered", F.lit(True))
    ordered = depths(calls.select(*KEY, "waits_for"))
    linked = calls.join(argument_faults(calls, tools), KEY, "left").join(ordered, KEY, "left").withColumn("called", F.lit(True)).join(results, KEY, "full")
    problem = (
        F.when(F.isnull("called"), "result without call")
        .when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.isnull("depth"), "waits for itself")
        .when(F.isnull("answered"), "no result")
    )
    message = F.to_json(F.struct(F.col("args").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    linked = linked.select(*KEY, "depth", F.coalesce("turn", "result_turn").alias("turn"), problem.alias("problem"), message.alias("message"))
    others = other_calls.withColumn("args", F.try_parse_json(plain_numbers(F.col("arguments")))).unionByName(other_results, allowMissingColumns=True)
    unlinked = F.when(F.isnull("conv_id") | F.isnull("call_id"), "no identifier").otherwise("repeated identifier")
    others = others.select(*KEY, F.lit(None).cast("int").alias("depth"), "turn", unlinked.alias("problem"), message.alias("message"))
    last = F.col("problem").isin("no identifier", "repeated identifier")
    spread = F.when(F.isnull("conv_id"), F.xxhash64("message"))  # rows without a conversation have no order and needn't meet
    order = Window.partitionBy("conv_id", spread).orderBy(F.coalesce(last, F.lit(False)), F.asc_nulls_last("depth"), F.asc_nulls_last("turn"), "call_id", "message")
    step = F.when(F.col("conv_id").isNotNull(), F.row_number().over(order))
    return linked.union(others).select("conv_id", step.alias("step"), "call_id", "problem", "message")
