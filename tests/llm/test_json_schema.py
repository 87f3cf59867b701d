"""Tests for references, composition and bounds in tool JSON schemas. All arguments are synthetic."""

import pytest
from pyspark.sql import functions as F

from kithgraph.llm.json_schema import find_violations

TRIP_SCHEMA = {
    "$defs": {
        "name": {"type": "string", "minLength": 1},
        "stop": {
            "properties": {"city": {"$ref": "#/$defs/name"}},
            "required": ["city"],
        },
    },
    "properties": {
        "start": {"$ref": "#/$defs/stop"},
        "via": {"items": {"$ref": "#/$defs/stop"}, "uniqueItems": True},
        "note": {"anyOf": [{"$ref": "#/$defs/name"}, {"type": "null"}]},
        "seats": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 10}]},
        "share": {"allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 1}]},
        "by": {"not": {"const": "air"}},
        "fares": {
            "properties": {"currency": {"const": "EUR"}},
            "additionalProperties": {"type": "number"},
            "minProperties": 1,
            "maxProperties": 2,
        },
    },
}
CASES = {
    "{}": [],
    None: [],
    '{"start": {"city": "Oslo"}, "via": [{"city": "A"}, {"city": "B"}], "note": null}': [],
    '{"note": "x", "seats": 3, "share": 0.5, "by": "rail"}': [],
    '{"seats": 10.5, "fares": {"currency": "EUR", "adult": 9.5}}': [],
    '{"start": {}, "via": [{"city": ""}]}': [
        "$.start.city:required",
        "$.via[].city:minLength",
    ],
    '{"via": [{"city": "A", "day": 1}, {"day": 1.0, "city": "A"}]}': [
        "$.via:uniqueItems"
    ],
    '{"note": "", "seats": 12}': ["$.note:anyOf", "$.seats:oneOf"],
    '{"note": 1, "seats": 2.5}': ["$.note:anyOf", "$.seats:oneOf"],
    '{"share": 0, "by": "air"}': ["$.share:exclusiveMinimum", "$.by:not"],
    '{"share": 1, "fares": {}}': ["$.share:exclusiveMaximum", "$.fares:minProperties"],
    '{"fares": {"currency": null, "adult": "9", "child": null}}': [
        "$.fares:maxProperties",
        "$.fares.currency:const",
        "$.fares.*:type",
    ],
}


def test_validates_composed_schemas(spark):
    df = spark.createDataFrame([(text,) for text in CASES], "text string").coalesce(1)
    assert (
        dict(
            df.select(
                "text", find_violations(F.parse_json("text"), TRIP_SCHEMA)
            ).collect()
        )
        == CASES
    )


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"items": {"$ref": "#"}}, "recursive"),
        (
            {"$ref": "#/$defs/a", "$defs": {"a": {"items": {"$ref": "#/$defs/a"}}}},
            "recursive",
        ),
        ({"$ref": "other.json#/a"}, "outside"),
        ({"$ref": "#/$defs/absent"}, "nowhere"),
        ({"anyOf": []}, "lists no schema"),
        ({"anyOf": [{"multipleOf": 2}]}, "unsupported"),
    ],
)
def test_rejects_invalid_or_unsupported_schemas(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        find_violations(F.parse_json("text"), schema)
