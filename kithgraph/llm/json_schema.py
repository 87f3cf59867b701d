"""Validate variant values against a JSON Schema using column expressions."""

import json
from collections.abc import Iterator, Mapping
from operator import le, lt
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regexes that identify each type from the start of a value's canonical JSON.
TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": "[-0-9]",
    "integer": r"-?[0-9]+(\.0)?$",
    "boolean": "[tf]",
    "null": "n",
}
VALIDATION_KEYWORDS = {
    *("type", "enum", "const"),
    *("minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"),
    *("minLength", "maxLength", "pattern"),
    *("items", "minItems", "maxItems", "uniqueItems"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "minProperties",
        "maxProperties",
    ),
    *("allOf", "anyOf", "oneOf", "not", "$ref"),
}
ANNOTATION_KEYWORDS = {
    *("$schema", "$comment", "$defs", "definitions"),
    *("title", "description", "default", "examples", "format", "deprecated"),
}

Schema = Mapping[str, Any]


def find_violations(value: Column, schema: Schema) -> Column:
    """Return a variant's schema violations as an array of ``path:keyword``, empty for SQL null.

    A ``$ref`` may point to any part of ``schema``, such as ``#/$defs/place``. Raises ``ValueError``
    if the schema has an unsupported keyword, an empty ``allOf``, ``anyOf`` or ``oneOf``, or an
    external, unresolvable or circular reference.
    """
    return F.array_distinct(_collect_violations(value, schema, "$", _Scope(schema)))


class _Scope(NamedTuple):
    """The root schema and the references followed to reach the current subschema."""

    root: Schema
    followed: tuple[str, ...] = ()

    def follow(self, reference: str) -> tuple[Schema, "_Scope"]:
        if reference in ("#", *self.followed):
            raise ValueError(f"the schema reference {reference} is recursive")
        if not reference.startswith("#/"):
            raise ValueError(
                f"the schema reference {reference} leads outside the schema"
            )
        target = self.root
        for segment in unquote(reference).split("/")[1:]:
            name = segment.replace("~1", "/").replace("~0", "~")
            try:
                target = target[int(name) if isinstance(target, list) else name]
            except (LookupError, TypeError, ValueError):
                raise ValueError(
                    f"the schema reference {reference} leads nowhere"
                ) from None
        return target, _Scope(self.root, (*self.followed, reference))


def _collect_violations(
    value: Column, schema: Schema, path: str, scope: _Scope
) -> Column:
    if unknown := schema.keys() - VALIDATION_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported schema keywords at {path}: {sorted(unknown)}")
    if empty := [
        name for name in ("allOf", "anyOf", "oneOf") if not schema.get(name, True)
    ]:
        raise ValueError(f"{empty[0]} at {path} lists no schema")

    def validate_elements(values: Column, subschema: Schema, suffix: str) -> Column:
        per_element = F.transform(
            values,
            lambda item: _collect_violations(item, subschema, path + suffix, scope),
        )
        return F.coalesce(F.flatten(per_element), F.array())

    checks = [
        *_value_checks(value, schema),
        *_combinator_checks(value, schema, path, scope),
    ]
    direct_violations = F.array(
        *(F.when(is_violated, f"{path}{rule}") for rule, is_violated in checks)
    )
    violations = [F.array_compact(direct_violations.cast("array<string>"))]
    violations += [
        _collect_violations(value, subschema, path, scope)
        for subschema in schema.get("allOf", [])
    ]
    if "$ref" in schema:
        target, inner_scope = scope.follow(schema["$ref"])
        violations.append(_collect_violations(value, target, path, inner_scope))
    for name, property_schema in schema.get("properties", {}).items():
        violations.append(
            _collect_violations(
                _as_variant_map(value)[name], property_schema, f"{path}.{name}", scope
            )
        )
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        declared = _declared_properties(schema)
        additional = F.map_filter(
            _as_variant_map(value), lambda name, _: ~F.array_contains(declared, name)
        )
        violations.append(
            validate_elements(F.map_values(additional), additional_schema, ".*")
        )
    if "items" in schema:
        violations.append(validate_elements(_items(value), schema["items"], "[]"))
    return F.concat(*violations)


def _combinator_checks(
    value: Column, schema: Schema, path: str, scope: _Scope
) -> Iterator[tuple[str, Column]]:
    """Yield ``(rule, is_violated)`` pairs for the ``anyOf``, ``oneOf`` and ``not`` keywords."""

    def count_matches(subschemas: list[Schema]) -> Column:
        matches = (
            F.size(_collect_violations(value, subschema, path, scope)) == 0
            for subschema in subschemas
        )
        return F.when(
            F.isnotnull(value), sum(is_match.cast("int") for is_match in matches)
        )

    if "anyOf" in schema:
        yield ":anyOf", count_matches(schema["anyOf"]) == 0
    if "oneOf" in schema:
        yield ":oneOf", count_matches(schema["oneOf"]) != 1
    if "not" in schema:
        yield ":not", count_matches([schema["not"]]) == 1


def _value_checks(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield ``(rule, is_violated)`` pairs for the constraints on the value itself."""
    if types := schema.get("type"):
        yield ":type", ~_matches_type(
            value, *([types] if isinstance(types, str) else types)
        )
    if "enum" in schema:
        yield ":enum", ~F.to_json(value).isin(
            [_to_canonical_json(option) for option in schema["enum"]]
        )
    if "const" in schema:
        yield ":const", F.to_json(value) != _to_canonical_json(schema["const"])

    text = F.when(_matches_type(value, "string"), value.try_cast("string"))
    number = F.when(_matches_type(value, "number"), value.try_cast("double"))
    items = _items(value)
    keys = F.map_keys(_as_variant_map(value))
    range_checks = {
        ("minimum", "maximum"): (number, lt),
        ("exclusiveMinimum", "exclusiveMaximum"): (number, le),
        ("minLength", "maxLength"): (F.length(text), lt),
        ("minItems", "maxItems"): (F.array_size(items), lt),
        ("minProperties", "maxProperties"): (F.array_size(keys), lt),
    }
    for (min_keyword, max_keyword), (actual, compare) in range_checks.items():
        if min_keyword in schema:
            yield f":{min_keyword}", compare(actual, schema[min_keyword])
        if max_keyword in schema:
            yield f":{max_keyword}", compare(schema[max_keyword], actual)
    if "pattern" in schema:
        yield ":pattern", ~text.rlike(schema["pattern"])
    if schema.get("uniqueItems"):
        distinct_items = F.array_distinct(
            F.transform(items, lambda item: F.to_json(item))
        )
        yield ":uniqueItems", F.array_size(distinct_items) < F.array_size(items)

    for name in schema.get("required", []):
        yield f".{name}:required", ~F.array_contains(keys, name)
    if schema.get("additionalProperties") is False:
        yield ":additionalProperties", F.array_size(
            F.array_except(keys, _declared_properties(schema))
        ) > 0


def _to_canonical_json(constant: Any) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(constant))))


def _declared_properties(schema: Schema) -> Column:
    return F.lit(list(schema.get("properties", {}))).cast("array<string>")


def _matches_type(value: Column, *types: str) -> Column:
    return F.to_json(value).rlike(
        f"^(?:{'|'.join(TYPE_PATTERNS[name] for name in types)})"
    )


def _as_variant_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _items(value: Column) -> Column:
    return value.try_cast("array<variant>")
