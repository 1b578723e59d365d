"""Validate JSON values against a JSON Schema using built-in expressions on Spark's variant type."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    to_json,
    transform,
    try_element_at,
    when,
)

from offermill.functions.values import any_of

type Schema = Mapping[str, Any]

# Patterns that identify each JSON Schema type from the start of a value's canonical JSON text.
_TYPE_PATTERNS = {
    "object": r"\A\{",
    "array": r"\A\[",
    "string": r'\A"',
    "boolean": r"\A[tf]",
    "null": r"\An",
    "number": r"\A[-0-9]",
}
_BOUND_KEYWORDS = {
    "minimum": "number",
    "maximum": "number",
    "minLength": "string",
    "maxLength": "string",
    "minItems": "array",
    "maxItems": "array",
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's violations of ``schema`` as an array of ``path: keyword`` strings.

    A missing value (SQL NULL) has no violations. Unsupported keywords raise `ValueError`, so that
    no rule is silently ignored.
    """
    if (
        unsupported := schema.keys()
        - _VALIDATION_KEYWORDS
        - _BOUND_KEYWORDS.keys()
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    value_errors = [
        when(failed, f"{path}: {keyword}")
        for keyword, failed in _check_value_rules(value, schema)
    ]
    all_errors = concat(
        array(*value_errors).cast("array<string>"),
        *_check_nested_rules(value, schema, path),
    )
    return array_distinct(array_compact(all_errors))


def _check_value_rules(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~any_of(
            _has_type(value, json_type) for json_type in allowed_types
        )
    if "enum" in schema:
        choices = (
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        )
        yield "enum", ~to_json(value).isin(*choices)
    text = value.try_cast("string")
    if "pattern" in schema:
        yield "pattern", _has_type(value, "string") & ~text.rlike(schema["pattern"])
    measure_by_type = {
        "number": value.try_cast("double"),
        "string": length(text),
        "array": array_size(value.try_cast("array<variant>")),
    }
    for keyword, json_type in _BOUND_KEYWORDS.items():
        if keyword in schema:
            measure = measure_by_type[json_type]
            bound = schema[keyword]
            out_of_bounds = (
                measure < bound if keyword.startswith("min") else measure > bound
            )
            yield keyword, _has_type(value, json_type) & out_of_bounds


def _check_nested_rules(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    members = value.try_cast("map<string, variant>")
    properties = schema.get("properties", {})

    def validate_elements(
        elements: Column, subschema: Schema, element_path: str
    ) -> Column:
        errors = transform(
            elements, lambda element: violations(element, subschema, element_path)
        )
        return coalesce(flatten(errors), array())

    for name in schema.get("required", ()):
        yield array(when(~map_contains_key(members, name), f"{path}.{name}: required"))
    for name, subschema in properties.items():
        yield violations(
            try_element_at(members, lit(name)), subschema, f"{path}.{name}"
        )
    extra_values = map_values(
        map_filter(members, lambda name, _: ~name.isin(list(properties)))
    )
    match schema.get("additionalProperties", True):
        case False:
            yield array(
                when(array_size(extra_values) > 0, f"{path}: additionalProperties")
            )
        case Mapping() as subschema:
            yield validate_elements(extra_values, subschema, f"{path}.*")
    if "items" in schema:
        yield validate_elements(
            value.try_cast("array<variant>"), schema["items"], f"{path}[]"
        )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return to_json(value).rlike(_TYPE_PATTERNS[json_type])
