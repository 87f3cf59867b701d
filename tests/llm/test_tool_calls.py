"""Tests for linking, ordering, validating and serialising tool calls. All chats are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from kithgraph.llm.json_schema import find_violations
from kithgraph.llm.tool_calls import format_chats

SCHEMAS = (
    "conv_id long, turn long, role string, text string",
    "conv_id long, turn long, call_id string, name string, arguments string, "
    "depends_on array<string>",
    "conv_id long, call_id string, content string",
)
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["c", "f", 0]},
        "at": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["x"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "any": {}}


def collect_formatted_chats(spark, messages, calls, results, **options):
    input_dfs = [
        spark.createDataFrame(rows, schema)
        .coalesce(1)
        .selectExpr("*", "1 AS json", "2 AS chat")
        for rows, schema in zip((messages, calls, results), SCHEMAS)
    ]
    return (
        format_chats(*input_dfs, TOOLS, **options).orderBy("conv_id", "part").collect()
    )


def call_ids(records):
    messages = [
        message for record in records for message in json.loads(record.json)["messages"]
    ]
    return [
        message["tool_calls"][0]["id"]
        for message in messages
        if "tool_calls" in message
    ]


@pytest.fixture(scope="module")
def chats(spark):
    messages = [
        (1, 1, "assistant", "Sunny."),
        (1, 0, "user", 'Weather in "Zürich"?\n'),
        (1, 0, "user", 'Weather in "Zürich"?\n'),
        (None, None, "user", "x" * 300_000),
        (None, 0, "user", ""),
        (None, 0, None, None),
    ]
    calls = [
        (
            1,
            1,
            "w",
            "weather",
            '{ "days": 2, "city": "Z\\u00fcrich", "at":[{"y":1,"x":2}]}',
            None,
        ),
        *(
            (2, 1, call_id, "any", "{}", deps)
            for call_id, *deps in ["abc", "bd", "cdd", "d", "ez"]
        ),
        (2, 0, "z", "any", "{}", []),
        *(
            (3, 1, call_id, "any", "{}", deps)
            for call_id, *deps in ["ab", "ba", "ca", "dd", "eq"]
        ),
        (3, 0, "f", "any", "{}", ["e"]),
        (4, 1, "a", None, None, [None]),
        (4, 1, "b", "weather", "{broken", None),
        (4, 1, "c", "weather", "{}", None),
        (4, 2, "c", "weather", "{}", None),
        (4, 1, None, "any", "1", None),
        (None, 0, "w", "any", "[]", None),
    ]
    results = [
        (row[0], row[2], "fine") for row in calls if (row[0], row[2]) != (4, "b")
    ]
    results += [(4, "c", "other"), (5, "w", None)]
    return {
        row.conv_id: row
        for row in collect_formatted_chats(spark, messages, calls + calls[:1], results)
    }


def test_valid_chat_serialises_to_canonical_json(chats):
    arguments = {"city": "Zürich", "days": 2, "at": [{"x": 2, "y": 1}]}
    call = {
        "id": "w",
        "type": "function",
        "function": {"name": "weather", "arguments": arguments},
    }
    messages = [
        {"role": "user", "content": 'Weather in "Zürich"?\n'},
        {"role": "assistant", "content": None, "tool_calls": [call]},
        {"role": "tool", "content": "fine", "tool_call_id": "w"},
        {"role": "assistant", "content": "Sunny."},
    ]
    expected_json = json.dumps(
        {"messages": messages}, sort_keys=True, separators=",:", ensure_ascii=False
    )
    assert chats[1] == (1, 0, expected_json, 4, 1, [], True)


def test_calls_are_topologically_sorted(chats):
    assert (call_ids([chats[2]]), chats[2].valid) == (list("zdebca"), True)


def test_invalid_dependencies_are_reported(chats):
    assert call_ids([chats[3]]) == list("feabcd")
    cycle_errors = [f"{call_id}: dependency_cycle" for call_id in "abcd"]
    assert chats[3].errors == [
        *cycle_errors,
        "e: unknown_dependency",
        "f: later_dependency",
    ]


def test_invalid_calls_and_results_are_reported(chats):
    assert chats[4].errors == [
        "a: malformed_arguments",
        "a: unknown_dependency",
        "a: unknown_tool",
        "b: malformed_arguments",
        "b: missing_result",
        "c: $.city:required",
        "c: conflicting_calls",
        "c: conflicting_results",
        "missing_id",
        "missing_result",
        "orphan_result",
    ]
    assert '"arguments":"{broken"' in chats[4].json
    assert (chats[5].n_calls, chats[5].errors) == (0, ["w: orphan_result"])


def test_nulls_ties_and_long_texts(chats):
    contents = [
        message["content"] for message in json.loads(chats[None].json)["messages"]
    ]
    assert contents == [None, "fine", "", None, "x" * 300_000]
    assert chats[None].errors == ["missing_role"]


def test_oversized_chat_is_split_into_ordered_parts(tight_spark):
    calls = [(1, 0, f"{n:02}", "any", "{}", ["99"] * (n < 99)) for n in range(50, 100)]
    messages = [(1, turn, "user", str(turn)) for turn in range(45)]
    records = collect_formatted_chats(
        tight_spark, messages, calls, [], messages_per_record=20
    )
    assert [(row.part, row.n_messages) for row in records] == [
        *enumerate([20, 20, 20, 20, 15])
    ]
    assert call_ids(records) == ["99", *map(str, range(50, 99))]


def test_empty_tables(spark):
    assert collect_formatted_chats(spark, [], [], []) == []


def test_json_schema_validation(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": 0, "at": []}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"city": null, "days": "3", "unit": "0"}': [
            "$.city:type",
            "$.days:type",
            "$.unit:enum",
        ],
        '{"city": "o"}': ["$.city:minLength", "$.city:pattern"],
        '{"city": "Oslo", "days": 7.5}': ["$.days:type", "$.days:maximum"],
        '{"days": 0, "x": 1}': [
            "$.city:required",
            "$:additionalProperties",
            "$.days:minimum",
        ],
        '{"city": "Oslo", "at": [1,{},{}]}': [
            "$.at:maxItems",
            "$.at[]:type",
            "$.at[].x:required",
        ],
        '["Oslo"]': ["$:type"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            df.select(
                "text", find_violations(F.parse_json("text"), WEATHER_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []})
