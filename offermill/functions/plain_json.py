"""Fast path for reading plain JSON, which covers most log records, without a full parser.

Plain JSON has strings without escapes, integers, booleans, nulls and objects of those, with at most
one space after a comma or colon. The patterns match only valid JSON and produce the same results
as Spark's parser. Unmatched input must fall back to the parser.

Records are matched and split in Arrow batches, because running a regex over a whole line is several
times more expensive in the JVM.
"""

import re
import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit, replace, str_to_map, when

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_PATTERN = r'"[ !#-\[\]-~\x{a0}-\x{d7ff}]*"'
_INTEGER_PATTERN = r"0|-?[1-9]\d{0,17}"
_SCALAR_PATTERN = f"{_STRING_PATTERN}|{_INTEGER_PATTERN}|true|false"
_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"


def _object_pattern(member_pattern: str) -> str:
    return rf"\{{(?:(?:{member_pattern})(?:, ?(?:{member_pattern}))*)?\}}"


_INNER_OBJECT_PATTERN = _object_pattern(rf'"\w+": ?(?:{_SCALAR_PATTERN}|null)')
_OBJECT_PATTERN = _object_pattern(
    rf'"\w+": ?(?:{_SCALAR_PATTERN}|null|{_INNER_OBJECT_PATTERN})'
)

# Value pattern for each supported field type. An ``object`` is kept as a JSON string.
_VALUE_PATTERNS = {
    "string": f"{_SCALAR_PATTERN}|{_OBJECT_PATTERN}",
    "object": _OBJECT_PATTERN,
    "date": f'"{_DATE_PATTERN}"',
    "timestamp_ntz": rf'"{_DATE_PATTERN}(?:"|[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?")',
}
_TIME_TYPES = {"date": pa.date32(), "timestamp_ntz": pa.timestamp("us")}
_MAX_MAP_ENTRIES = 8


def is_plain_field(name: str, field_type: str) -> bool:
    """Check whether the fast path supports a field with this name and type."""
    return (
        field_type in _VALUE_PATTERNS
        and re.fullmatch(r"\w+", name, re.ASCII) is not None
    )


def drop_plain_records(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Drop lines that are plain JSON objects with a subset of ``field_types``, in any order."""
    pattern = _record_pattern(field_types)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pc.invert(pc.match_substring_regex(batch["value"], pattern))
            )

    return lines.mapInArrow(filter_batches, lines.schema) if field_types else lines


def read_plain_records(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Extract the given fields of plain records into ``plain_1``, ``plain_2`` and so on.

    Returns one row per line. The raw ``value`` is kept only for lines that need the full parser.
    """
    pattern = _record_pattern(field_types)
    names = ["value", *(f"plain_{index}" for index in range(1, len(field_types) + 1))]
    types = [
        "string",
        *(
            dtype if dtype in _TIME_TYPES else "string"
            for dtype in field_types.values()
        ),
    ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["value"]
            try:
                columns = _columns(
                    texts, pc.match_substring_regex(texts, pattern), field_types
                )
            except pa.ArrowInvalid:
                # Fall back to the full parser, which reports invalid dates and times.
                columns = _columns(texts, pa.repeat(False, len(texts)), field_types)
            yield pa.record_batch(columns, names)

    schema = ", ".join(map(" ".join, zip(names, types, strict=True)))
    return lines.mapInArrow(parse_batches, schema) if field_types else lines


def plain_map(text: Column) -> Column:
    """Parse a small object with unique keys and word or integer values as a map, otherwise null."""
    entries = ""
    for index in reversed(range(_MAX_MAP_ENTRIES)):
        unique_key_check = "".join(rf'(?!\{group}")' for group in range(1, index + 1))
        suffix = rf"(?:\}}|, ?{entries})" if entries else r"\}"
        entries = rf'"{unique_key_check}(\w+)": ?(?:"\w*"|{_INTEGER_PATTERN}){suffix}'
    unquoted = replace(text.substr(lit(2), length(text) - 2), lit('"'))
    compact = when(text.contains(" "), replace(unquoted, lit(" "))).otherwise(unquoted)
    return when(text.rlike(rf"\A\{{{entries}\z"), str_to_map(compact))


def _record_pattern(field_types: Mapping[str, str]) -> str:
    member_patterns = (
        f'"(?:{names})": ?(?:{value_pattern}|null)'
        for field_type, value_pattern in _VALUE_PATTERNS.items()
        if (
            names := "|".join(
                name for name in field_types if field_types[name] == field_type
            )
        )
    )
    return rf"\A{_object_pattern('|'.join(member_patterns))}\z"


def _columns(
    texts: pa.Array, is_plain: pa.Array, field_types: Mapping[str, str]
) -> list[pa.Array]:
    """Return the unmatched texts, then one array per field. Duplicate keys keep the last value."""
    data, starts, stops, record_indices = _locate_members(texts.filter(is_plain))
    row_indices = (
        pc.indices_nonzero(is_plain).to_numpy().astype(np.intp)[record_indices]
    )
    members = _split_at_offsets(data, starts)
    columns = [pc.if_else(is_plain, None, texts)]
    for name, field_type in field_types.items():
        key = f'"{name}":'
        matches = np.flatnonzero(pc.starts_with(members, key))
        start = starts[matches] + len(key)
        stop = stops[matches]
        is_quoted = data[start] == ord('"')
        is_null = data[start] == ord("n")
        values_and_gaps = _split_at_offsets(
            data, np.column_stack([start + is_quoted, stop - is_quoted])
        )
        value_indices = np.full(len(texts), -1)
        value_indices[row_indices[matches]] = np.where(
            is_null, -1, 2 * np.arange(len(matches))
        )
        values = values_and_gaps.take(pa.array(value_indices, mask=value_indices < 0))
        columns.append(values.cast(_TIME_TYPES.get(field_type, texts.type)))
    return columns


def _locate_members(records: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the minified record bytes and each top-level member's start, stop and record index.

    Plain strings contain no escapes, so every quote opens or closes a string.
    """
    record_list = pa.ListArray.from_arrays([0, len(records)], records)
    joined = pc.binary_join(record_list, pa.scalar("", records.type))[0]
    data = np.frombuffer(joined.as_buffer(), np.uint8)
    is_delimiter = data == ord('"')
    for delimiter in b"{}, ":
        is_delimiter |= data == delimiter
    offsets = np.flatnonzero(is_delimiter)
    is_quote = data.take(offsets) == ord('"')
    offsets = offsets.compress(~(is_quote | np.logical_xor.accumulate(is_quote)))
    delimiters = data.take(offsets)
    if (is_space := delimiters == ord(" ")).any():
        data = np.delete(data, offsets[is_space])
        offsets = offsets - np.cumsum(is_space)
    is_open = delimiters == ord("{")
    is_close = delimiters == ord("}")
    depth = np.cumsum(is_open.astype(np.int8) - is_close, dtype=np.int8) + is_close
    top_level = np.flatnonzero((depth == 1) & ~is_space)
    bounds = offsets[top_level]
    leading = np.flatnonzero(~is_close[top_level])
    return (
        data,
        bounds[leading] + 1,
        bounds[leading + 1],
        np.cumsum(is_open[top_level[leading]]) - 1,
    )


def _split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` at the ``starts`` offsets into a zero-copy string array."""
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(starts.size, offsets, pa.py_buffer(data))
