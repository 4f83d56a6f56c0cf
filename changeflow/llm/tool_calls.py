"""Chat formatting: link tool calls with their results, order them, check arguments, write canonical JSON.

Every message, call and result becomes one event with its own line of JSON, so
a conversation of any length is never gathered in one task.  Calls and results
are linked by a hash join on conversation and call id.  A call may name another
call whose result it needs; following these links to their roots, with steps
that double in length, gives each call its depth, and the order of events puts
a result after its call and a call after the result it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

#: JSON type names and the first letters of the types that Spark's parser finds for them.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT|DECIMAL\\(\\d+,0\\)", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT",
              "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}

#: Of a tool: its parameters, each with a JSON type and whether it is required.
Schemas = dict[str, dict[str, tuple[str, bool]]]


def argument_problems(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments (JSON text), as a list that is empty for a valid call."""
    parsed = F.try_parse_json(arguments)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    problems = F.array(F.lit("unknown tool"))
    for tool, parameters in schemas.items():
        checks = []
        for parameter, (kind, required) in parameters.items():
            found = F.schema_of_variant(F.try_variant_get(parsed, f"$['{parameter}']", "variant"))
            if required:
                checks.append(F.when(found.isNull(), F.lit(f"missing {parameter}")))
            checks.append(F.when(~found.rlike(f"^({JSON_TYPES[kind]})"), F.lit(f"{parameter} is not {kind}")))
        extra = F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, parameters)).cast("array<string>"))
        unknown = F.transform(extra, lambda key: F.concat(F.lit("unknown "), key))
        problems = F.when(name == tool, F.concat(F.array_compact(F.array(*checks).cast("array<string>")), unknown)).otherwise(problems)
    return F.when(is_object, problems).otherwise(F.array(F.lit("arguments are no JSON object")))


def _depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, root_turn, depth`` of calls ``conv_id, call_id, turn, after``; depth -1 in a circle.

    ``back`` is the call that a chain has been followed to, and ``depth`` how
    far that is.  Each round goes on from there by as much as that call has been
    followed itself, so a chain takes as many rounds as the logarithm of its
    length; calls that are not done by then lead into a circle.
    """
    state = staged(calls.selectExpr("conv_id", "call_id", "turn as root_turn", "if(after is null, 0L, 1L) as depth",
                                    "after as back"), "call-chains")
    for _ in range(calls.count().bit_length() + 1):
        waiting = state.where("back is not null")
        if waiting.isEmpty():
            break
        reached = state.selectExpr("conv_id", "call_id as back", "root_turn as turn", "depth as more", "back as further")
        moved = waiting.join(reached, ["conv_id", "back"], "left").selectExpr(
            "conv_id", "call_id", "coalesce(turn, root_turn) as root_turn",
            "depth + coalesce(more, -1L) as depth",  # a call that does not exist is no step
            "further as back")
        state = staged(state.where("back is null").unionByName(moved), "call-chains")
    return state.selectExpr("conv_id", "call_id", "root_turn", "if(back is null, depth, -1L) as depth")


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row for every message, tool call and tool result, in an order that respects what needs what.

    ``messages`` has ``conv_id, turn, role, text``, the ``tool_calls`` a message
    makes (``array<struct<id, name, arguments, after>>``, ``after`` naming the
    call whose result this one needs), and for role ``tool`` the
    ``tool_call_id`` it answers.  Returns ``conv_id, root_turn, depth, stage,
    turn, place``, which order a conversation, ``call_id``, ``linked`` (a result
    has its call, a call at least one result), ``problems`` of a call's
    arguments, and ``json`` with sorted keys and no spaces.

    Where a conversation repeats a call id, the first call stands for it.  A
    null id links to nothing, a null text is an absent key, arguments that are
    no JSON are written as a list of their text, and calls that wait for one another have depth -1.
    """
    said = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           "role", "text", "tool_calls", "tool_call_id")
    plain = said.where("role is null or role <> 'tool'")
    calls = (plain.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
             .selectExpr("conv_id", "turn", "place", "call.id as call_id", "call.name as name",
                         "call.arguments as arguments", "call.after as after"))
    results = said.where("role = 'tool'").selectExpr("conv_id", "turn", "0 as place", "tool_call_id as call_id", "text")

    known = "conv_id is not null and call_id is not null"
    first = staged(calls.where(known).groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "place", "name", "after")).alias("first"))
                   .select("conv_id", "call_id", "first.*"), "calls")
    answered = results.where(known).select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    links = staged(first.select("conv_id", "call_id", F.col("name").alias("tool")).join(_depths(first), ["conv_id", "call_id"])
                   .join(answered, ["conv_id", "call_id"], "left"), "call-links")

    def placed(events: DataFrame) -> DataFrame:
        """Events without an id are kept out of the join, where they would all share one key."""
        found = events.where(known).join(links, ["conv_id", "call_id"], "left")
        return found.unionByName(events.where(f"not ({known})"), allowMissingColumns=True)

    def told(events: DataFrame, stage: int, linked: Column, problems: Column, **fields: Column) -> DataFrame:
        line = F.to_json(F.struct(*(value.alias(key) for key, value in sorted(fields.items()))))
        depth = F.coalesce("depth", F.lit(0).cast("long")) if "depth" in events.columns else F.lit(0).cast("long")
        root = F.coalesce("root_turn", "turn") if "root_turn" in events.columns else F.col("turn")
        call = F.col("call_id") if "call_id" in events.columns else F.lit(None).cast("string")
        return events.select("conv_id", root.alias("root_turn"), depth.alias("depth"), F.lit(stage).alias("stage"), "turn", "place",
                             call.alias("call_id"), linked.alias("linked"), problems.alias("problems"), line.alias("json"))

    none = F.lit(None).cast("array<string>")
    arguments = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.array("arguments")))
    return (told(plain.withColumn("place", F.lit(0)), 0, F.lit(None).cast("boolean"), none, role=F.col("role"), content=F.col("text"))
            .unionByName(told(placed(calls), 1, F.coalesce("answered", F.lit(False)),
                              argument_problems(F.col("name"), F.col("arguments"), schemas),
                              id=F.col("call_id"), name=F.col("name"), type=F.lit("call"), arguments=arguments))
            .unionByName(told(placed(results), 2, F.col("tool").isNotNull(), none,
                              id=F.col("call_id"), name=F.col("tool"), type=F.lit("result"), content=F.col("text"))))
