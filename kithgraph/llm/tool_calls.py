"""Chats with tool use as canonical JSON training records. Built-in functions only.

The logs are three tables: ``messages(conv_id, turn, role, text)``, ``calls(conv_id, turn, call_id,
name, arguments, depends_on)`` with JSON text as arguments and an array of call ids as dependencies,
and ``results(conv_id, call_id, content)``. Other columns are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.corpus import settle
from kithgraph.llm.json_schema import Schema, find_violations
from kithgraph.operators.lineage import (
    UnionAccumulator,
    materialize_and_count,
    union_all,
)
from kithgraph.operators.ordering import with_preceding_aggregates
from kithgraph.operators.skew import salted_join

CALL_KEY = ["chat", "call_id"]
MESSAGES_PER_RECORD = 1_000
# Within a turn: calls by level, then calls that cannot be ordered, then the turn's own messages.
UNORDERED, SPOKEN = 2**31 - 2, 2**31 - 1


def format_chats(
    messages: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: Mapping[str, Schema],
    messages_per_record: int = MESSAGES_PER_RECORD,
) -> DataFrame:
    """Rows of ``conv_id``, ``part``, ``json``, ``n_messages``, ``n_calls``, ``errors``, ``valid``.

    ``json`` is ``{"messages":[...]}`` with sorted keys and no spaces, also within arguments. A
    turn's calls come before its messages, each after those it depends on and otherwise by id, and
    each followed by its result. A chat goes on in further parts after ``messages_per_record``
    messages, where a call and its result count as one, so no row or task has to hold a whole chat.

    ``tools`` has the JSON Schema of each tool's arguments. Faults do not fail the job but are
    listed in ``errors``, as ``call id: fault``:

    - ``unknown_tool``, ``malformed_arguments`` (kept as a JSON string), or a schema violation;
    - ``missing_result``, or ``orphan_result`` for a result without a call, which is put last;
    - ``conflicting_calls``, ``conflicting_results``: rows of one id differ, and the least stands;
    - ``unknown_dependency``, ``later_dependency``, or ``dependency_cycle`` for a call in or behind
      a cycle; ``missing_id`` for a call or result with a null id, which is linked with nothing.

    Repeated rows count once. A null ``conv_id`` is a chat of its own and a null turn comes last.
    Messages of one turn are ordered by their JSON. Other nulls are written as JSON null, and a null
    role is the fault ``missing_role``. Empty tables give no rows.
    """
    if messages_per_record < 1:
        raise ValueError("messages_per_record must be positive")
    calls = settle(_deduplicate_by_id(calls, "turn", "name", "arguments", "depends_on"))
    exchanges = _build_call_entries(
        _with_dependency_levels(calls), _deduplicate_by_id(results, "content"), tools
    )
    entries = settle(union_all([_build_message_entries(messages), exchanges]))

    order = [F.asc_nulls_last("turn"), "level", F.asc_nulls_last("call_id"), "json"]
    placed = with_preceding_aggregates(
        entries, ["chat"], order, totals={"place": F.lit(1)}
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "json")))["json"]
    return (
        placed.groupBy(
            "chat", F.expr(f"place DIV {messages_per_record:d}").alias("part")
        )
        .agg(
            F.format_string('{"messages":[%s]}', F.array_join(ordered, ",")).alias(
                "json"
            ),
            F.sum("messages").alias("n_messages"),
            F.sum("calls").alias("n_calls"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("errors")))).alias(
                "errors"
            ),
        )
        .select("chat.conv_id", "part", "json", "n_messages", "n_calls", "errors")
        .withColumn("valid", F.size("errors") == 0)
    )


def _to_sorted_json(**members: Column) -> Column:
    """A JSON object with sorted keys and its nulls written out."""
    return F.to_json(_sorted_struct(**members), {"ignoreNullFields": "false"})


def _sorted_struct(**members: Column) -> Column:
    return F.struct(*(members[name].alias(name) for name in sorted(members)))


def _collect_errors(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(holds, name) for name, holds in conditions.items()))
    )


def _chat_join_key() -> Column:
    """The conversation as a join key under which null equals null."""
    return F.struct("conv_id").alias("chat")


def _build_message_entries(messages: DataFrame) -> DataFrame:
    role = F.col("role").cast("string")
    text = F.col("text").cast("string")
    return messages.select(
        _chat_join_key(),
        "turn",
        F.lit(SPOKEN).alias("level"),
        _to_sorted_json(role=role, content=text).alias("json"),
        F.lit(1).alias("messages"),
        F.lit(0).alias("calls"),
        _collect_errors(missing_role=F.isnull(role)).alias("errors"),
    ).distinct()


def _deduplicate_by_id(rows: DataFrame, *content: str) -> DataFrame:
    """Reduce each id to one row before any join, so that a reused id is never a hot key."""
    row = F.struct(*content)
    nameless = F.when(F.isnull("call_id"), row).alias("nameless")
    return (
        rows.groupBy(
            _chat_join_key(), F.col("call_id").cast("string").alias("call_id"), nameless
        )
        .agg(F.min(row).alias("row"), (F.min(row) != F.max(row)).alias("conflict"))
        .select(*CALL_KEY, "row.*", "conflict")
    )


def _with_dependency_levels(calls: DataFrame) -> DataFrame:
    """Add each call's ``level`` within its turn, and what is wrong with its dependencies."""
    needed = F.explode(
        F.array_distinct(F.col("depends_on").cast("array<string>"))
    ).alias("needed")
    targets = calls.selectExpr(
        "chat", "call_id AS needed", "turn AS needed_turn", "true AS known"
    )
    wishes = calls.filter(F.isnotnull("call_id")).select(*CALL_KEY, "turn", needed)
    needs = settle(salted_join(wishes, targets, ["chat", "needed"], "left"))

    same_turn = F.col("known") & F.col("needed_turn").eqNullSafe(F.col("turn"))
    is_later = F.coalesce(F.col("needed_turn") > F.col("turn"), F.isnotnull("turn"))
    flaws = needs.groupBy(*CALL_KEY).agg(
        F.bool_or(F.isnull("known")).alias("needs_unknown"),
        F.bool_or(F.col("known") & is_later).alias("needs_later"),
    )
    levels = _levels(needs.filter(same_turn).select(*CALL_KEY, "needed"))
    findings = flaws.join(levels.hint("shuffle_hash"), CALL_KEY, "left")
    return calls.join(findings.hint("shuffle_hash"), CALL_KEY, "left").fillna(
        {"level": 0}
    )


def _levels(waits: DataFrame) -> DataFrame:
    """Kahn's algorithm on all chats at once: the longest chain that each waiting call is behind.

    A step ends every wait for a call that does not wait itself. There is a step per link of the
    longest chain within one turn.
    """
    reached, level, (waits, left) = UnionAccumulator(), 1, materialize_and_count(waits)
    while True:
        waiting = waits.select(*CALL_KEY).distinct()
        reached.add(waiting.withColumn("level", F.lit(level)))
        if left == 0 or level == UNORDERED:
            return reached.rows().groupBy(*CALL_KEY).agg(F.max("level").alias("level"))
        blockers = waiting.toDF("chat", "needed")
        before = left
        waits, left = materialize_and_count(
            salted_join(waits, blockers, ["chat", "needed"], "left_semi")
        )
        level = level + 1 if left < before else UNORDERED


def _build_call_entries(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """An entry for each call with its result, and for each result without a call."""
    calls = calls.withColumns(
        {"called": F.lit(True), "parsed": F.try_parse_json("arguments")}
    )
    results = results.selectExpr(
        *CALL_KEY, "content", "conflict AS disputed", "true AS answered"
    )
    called = F.isnotnull("called")
    answered = F.isnotnull("answered")
    name = F.col("name")

    as_text = F.col("arguments").cast("variant")
    function = _sorted_struct(name=name, arguments=F.coalesce("parsed", as_text))
    call = _sorted_struct(
        id=F.col("call_id"), type=F.lit("function"), function=function
    )
    asked = _to_sorted_json(
        role=F.lit("assistant"), content=F.lit(None), tool_calls=F.array(call)
    )
    told = _to_sorted_json(
        role=F.lit("tool"), content=F.col("content"), tool_call_id=F.col("call_id")
    )

    broken = (
        F.when(name == tool, find_violations(F.col("parsed"), tools[tool]))
        for tool in tools
    )
    faults = F.concat(
        F.coalesce(*broken, _collect_errors(unknown_tool=called)),
        _collect_errors(
            missing_id=F.isnull("call_id"),
            malformed_arguments=called & F.isnull("parsed"),
            missing_result=~answered,
            orphan_result=~called,
            conflicting_calls=F.col("conflict"),
            conflicting_results=F.col("disputed"),
            unknown_dependency=F.col("needs_unknown"),
            later_dependency=F.col("needs_later"),
            dependency_cycle=F.col("level") == UNORDERED,
        ),
    )
    return calls.join(results.hint("shuffle_hash"), CALL_KEY, "full").select(
        *CALL_KEY,
        "turn",
        F.coalesce("level", F.lit(SPOKEN)).alias("level"),
        F.concat_ws(",", F.when(called, asked), F.when(answered, told)).alias("json"),
        (called.cast("int") + answered.cast("int")).alias("messages"),
        called.cast("int").alias("calls"),
        F.transform(faults, lambda fault: F.concat_ws(": ", "call_id", fault)).alias(
            "errors"
        ),
    )
