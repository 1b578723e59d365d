"""Strict field extraction from JSON strings and event payloads.

Spark's JSON functions are lenient: they accept single quotes and raw control characters, and
they stop reading at the end of the first value, so two concatenated records parse as one.
These expressions add validation so that malformed input never yields a value.
"""

import re
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = (
    r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*)*+"'
)
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|0|-?[1-9]\d*|null"

# Matches text that starts an object, has only valid strings and no single quotes outside them.
_STANDARD_QUOTING_PATTERN = rf"""\A\s*+\{{(?:[^"']++|{_STRING_PATTERN})*+\z"""
# Captures the text before the next number with a fraction or exponent, then the number itself.
_NEXT_DECIMAL_PATTERN = (
    rf"""\G((?:[^"\d-]++|{_STRING_PATTERN}|-?\d++(?![.eE]))*+)(-?\d[-+.\deE]*+)"""
)
_END_SENTINEL = "end of the enclosed record"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object. Null input returns null.

    A regex fast path covers nearly all log records: strings, integers and nulls, nested at most
    once. Other input is wrapped in an array, followed by a sentinel. The sentinel parses as the
    second element only if the input is a single complete value.
    """
    shallow_pattern = _object_pattern(
        f"{_SCALAR_PATTERN}|{_object_pattern(_SCALAR_PATTERN)}"
    )
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    is_single_value = get_json_object(wrapped, "$[1]").eqNullSafe(_END_SENTINEL)
    return text.rlike(rf"\A{shallow_pattern}\z") | (
        text.rlike(_STANDARD_QUOTING_PATTERN) & is_single_value
    )


def json_field(text: Column, key: str) -> Column:
    """Extract the top-level field ``key`` as a string; null if missing or the object is invalid.

    Payload parsing is the largest per-row cost in most jobs. Typical payloads (a few simple
    fields without escapes) take a regex fast path that matches only valid JSON and is much
    cheaper than a strict parse. All other input falls back to the parser.
    """
    regex_value = get(regexp_extract_all(text, lit(_plain_object_pattern(key)), 1), 0)
    field_value = get_json_object(text, f"$.{key}")
    verbatim_value = get_json_object(quote_decimals(text), f"$.{key}")
    parsed = when(contains_decimal(text, key), verbatim_value).otherwise(field_value)
    return coalesce(regex_value, when(is_json_object(text), parsed))


def contains_decimal(text: Column, *keys: str) -> Column:
    """Check whether any of ``keys``, at any depth, holds a number with a fraction or exponent."""
    return text.rlike(rf'"(?:{"|".join(keys)})"\s*:\s*-?\d+[.eE]')


def quote_decimals(text: Column, prefix: str = "") -> Column:
    """Quote the decimal numbers in valid JSON ``text`` so that parsing preserves their format."""
    return regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{prefix}$2"')


def member_as_json(text: Column, key: str, parsed: Column) -> Column:
    """Return the field ``key`` as JSON text, given the string ``parsed`` from Spark's parser.

    The parser strips string quotes and reformats decimals, so affected rows are parsed again.
    """
    marker = uuid4().hex
    member = try_variant_get(
        try_parse_json(quote_decimals(text, marker)), f"$.{key}", "variant"
    )
    exact_json = regexp_replace(to_json(member), f'"{marker}([^"]*)"', "$1")
    needs_reparse = text.rlike(rf'"{key}"\s*:\s*"|(?:"\s*:|[,\[])\s*-?\d+[.eE]')
    return coalesce(when(parsed.isNotNull() & needs_reparse, exact_json), parsed)


def json_integer(text: Column, key: str) -> Column:
    """Extract the top-level field ``key`` if it is a JSON integer, otherwise null."""
    member = to_json(try_variant_get(try_parse_json(text), f"$.{key}", "variant"))
    digits = regexp_extract(member, r"\A-?\d+\z", 0)
    return when(is_json_object(text), digits.try_cast("decimal(38,0)"))


def json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` with a struct or map ``schema``; null unless it is a valid JSON object."""
    return when(is_json_object(text), from_json(text, schema, _STRICT_JSON_OPTIONS))


def payload_field(payload: Column, payload_type: DataType, key: str) -> Column:
    """Extract ``key`` as a string from a JSON string, map or struct payload."""
    if isinstance(payload_type, StringType):
        return json_field(payload, key)
    if isinstance(payload_type, MapType):
        return try_element_at(payload, lit(key)).cast("string")
    if isinstance(payload_type, StructType) and key in payload_type.names:
        return payload.getField(key).cast("string")
    return lit(None).cast("string")


def _object_pattern(value_pattern: str) -> str:
    """Build a regex for a JSON object whose values all match ``value_pattern``."""
    separator_or_end = r'(?:, ?(?=")|(?=\}))'
    return rf"\{{(?:{_STRING_PATTERN}: ?(?:{value_pattern}){separator_or_end})*+\}}"


def _plain_object_pattern(key: str) -> str:
    """Build a regex that captures the single ``key`` field in an object of words and digits."""
    if not re.fullmatch(r"\w+", key, re.ASCII):
        raise ValueError(
            f"a JSON key must consist of letters, digits and underscores: {key!r}"
        )
    other_member = rf'(?!"{key}")"\w+": ?(?:\d|"\w*"|\{{"\w+": ?"\w*"\}})'
    text_or_digit = r'"?+((?<=")[^"\\\x00-\x1f]*(?=")|(?<!")\d(?!"))"?+'
    return rf'\A\{{(?:{other_member}, ?)*+"{key}": ?{text_or_digit}(?:, ?{other_member})*+\}}\z'
