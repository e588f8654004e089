"""Links tool calls with their results and writes them as canonical JSON.

Calls and results meet by conversation and call id.  A call may name earlier
calls whose results it uses; calls are ordered so that each comes after those.
Arguments are checked against the tool's schema.  Everything is built from
Spark operations; the number of rounds of the ordering is the length of the
longest chain of calls that use each other.

Rows that repeat a call id within a conversation count as one call, with the
smallest row taken and the number of rows in ``copies``; the same goes for
results.  Nothing is lost: what such a row says differently gets a line of its own
with a fault and no ``step``, as does a result without a call.  A missing conversation or id is a value like any other.  Calls in a
cycle, or after a call that does not exist, have a null ``step``.  Arguments
that are no JSON object, or have a repeated name, are invalid and left out of
the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nametrail.llm.storage import materialize

#: Spark's names for the types of JSON values, as schemas call them.
JSON_TYPES = {"BIGINT": "integer", "DOUBLE": "number", "DECIMAL": "number", "VOID": "null"}


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its result, order, faults and canonical line.

    * ``calls``: conversation, position, call_id, tool, arguments (JSON text),
      uses (ids of calls whose results it takes).
    * ``results``: conversation, position, call_id, content.
    * ``tools``: tool, parameters (name to JSON type), required (names).
    """
    link = F.struct("conversation", "call_id")
    made = calls.groupBy(link.alias("link")).agg(
        F.min(F.struct("position", "tool", "arguments", "uses")).alias("call"), F.count("*").alias("copies")
    )
    answers = results.groupBy(link.alias("answers")).agg(F.min(F.struct("position", "content")).alias("result"))
    linked = materialize(
        made.join(answers, F.col("link") == F.col("answers"), "left").select(
            "link.*", "call.*", "copies", F.col("result.content").alias("result"), F.col("answers").isNotNull().alias("answered"),
            F.col("result").alias("answer"),
        ),
        "tool-calls",
    )
    same = F.col("conversation").eqNullSafe(F.col("in_conversation")) & F.col("call_id").eqNullSafe(F.col("ordered_id"))
    checked = linked.join(ordered(linked), same, "left").join(
        tools.select(F.col("tool").alias("known"), "parameters", "required"), F.col("tool") == F.col("known"), "left"
    )
    columns = ["conversation", "step", "position", "call_id", "copies", "faults", canonical_line().alias("line")]
    return checked.withColumn("faults", faults()).select(*columns).unionByName(_unlinked(calls, results, linked).select(*columns))


def _unlinked(calls: DataFrame, results: DataFrame, linked: DataFrame) -> DataFrame:
    """Calls and results that say something else than the ones linked under their id."""

    def others(rows: DataFrame, taken: DataFrame, fields: list[str], fault: str) -> DataFrame:
        said = rows.groupBy(F.struct(*fields).alias("said")).agg(F.count("*").alias("copies"))
        rest = said.join(taken, F.col("said") == F.col("taken"), "left_anti")
        return rest.select("said.*", "copies", F.array(F.lit(fault)).alias("faults"))

    fields = ["conversation", "call_id", "position", "tool", "arguments", "uses"]
    repeated = others(calls, linked.select(F.struct(*fields).alias("taken")), fields, "repeated call id")
    fields = ["conversation", "call_id", "position", "content"]
    answers = linked.where("answered").select(F.struct("conversation", "call_id", "answer.position", "answer.content").alias("taken"))
    spare = others(results.where(F.col("content").isNotNull()), answers, fields, "result without a call of its own")
    both = repeated.unionByName(spare.withColumnRenamed("content", "result"), allowMissingColumns=True)
    return both.withColumn("step", F.lit(None).cast("int"))


def ordered(linked: DataFrame) -> DataFrame:
    """The ``step`` of each call: one more than the latest step among the calls it uses, from 0."""
    names = F.col("conversation").alias("in_conversation"), F.col("call_id").alias("ordered_id")
    uses = F.coalesce(F.array_distinct("uses"), F.array().cast("array<string>"))
    waiting = linked.select(*names, F.size(uses).alias("needs"), uses.alias("uses"))
    steps = waiting.where("needs = 0").select("in_conversation", "ordered_id", F.lit(0).alias("step"))
    edges = materialize(
        waiting.select("in_conversation", "ordered_id", "needs", F.explode("uses").alias("used")), "tool-call-uses"
    )
    done = [materialize(steps, "tool-call-steps")]
    last = done[0]
    met = None
    while not last.isEmpty():
        given = last.select(F.col("in_conversation").alias("of"), F.col("ordered_id").alias("given"))
        fresh = edges.join(
            given, F.col("in_conversation").eqNullSafe(F.col("of")) & (F.col("used") == F.col("given"))
        ).select("in_conversation", "ordered_id", "needs", F.lit(1).alias("have"))
        met = fresh if met is None else met.unionByName(fresh)
        counted = met.groupBy("in_conversation", "ordered_id", "needs").agg(F.sum("have").cast("int").alias("have"))
        met = materialize(counted, "tool-call-needs")
        last = materialize(
            met.where("have = needs").select("in_conversation", "ordered_id", F.lit(len(done)).alias("step")),
            "tool-call-steps",
        )
        met = met.where("have < needs")
        done.append(last)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def _arguments() -> Column:
    return F.from_json("arguments", "map<string,variant>")


def faults() -> Column:
    """What is wrong with a call, as sorted messages; empty for a valid one."""
    kinds = F.transform_values(_arguments(), lambda _, value: F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    names = F.map_keys(_arguments())

    def fits(name: Column) -> Column:
        found, wanted = kinds[name], F.col("parameters")[name]
        kind = F.lower(found)
        for spark_name, json_name in JSON_TYPES.items():
            kind = F.when(found == spark_name, json_name).otherwise(kind)
        return (kind == wanted) | ((wanted == "number") & (kind == "integer"))

    def told(condition: Column, message: str) -> Column:
        return F.when(condition, F.array(F.lit(message))).otherwise(F.array().cast("array<string>"))

    listed = F.coalesce(
        F.concat(
            F.transform(F.array_except("required", names), lambda name: F.concat(F.lit("missing argument "), name)),
            F.transform(
                F.array_except(names, F.map_keys("parameters")), lambda name: F.concat(F.lit("unknown argument "), name)
            ),
            F.transform(
                F.filter(F.array_intersect(names, F.map_keys("parameters")), lambda name: ~fits(name)),
                lambda name: F.concat(F.lit("wrong type of argument "), name),
            ),
        ),
        F.array().cast("array<string>"),
    )
    return F.sort_array(
        F.concat(
            listed,
            told(F.try_parse_json("arguments").isNull() | _arguments().isNull(), "arguments are not an object"),
            told(F.col("known").isNull(), "unknown tool"),
            told(~F.col("answered"), "no result"),
            told(F.col("step").isNull(), "uses a call that never completes"),
        )
    )


def canonical_line() -> Column:
    """The call as JSON with sorted names and no spare white space; null values are left out."""
    return F.to_json(
        F.struct(
            F.try_parse_json("arguments").alias("arguments"),
            F.col("call_id").alias("id"),
            "result",
            "tool",
            F.when(F.size("uses") > 0, F.sort_array(F.array_distinct("uses"))).alias("uses"),
        )
    )
