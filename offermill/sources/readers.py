"""Strict readers for logs and saved datasets. A malformed record fails the job that reads it.

For files that may contain malformed lines, use `offermill.sources.ingest`.
"""

import csv
import logging
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    from_json,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    to_date,
    trim,
    when,
)

from offermill.columns import (
    AMOUNT,
    DATASET_TYPES,
    DAY,
    LANDING_DATE,
    OFFER,
    PAYLOAD,
    TIME,
    USER,
)
from offermill.frames import create_literal_df, union_all
from offermill.functions.csv_text import has_malformed_quoting
from offermill.functions.json_text import (
    contains_decimal,
    is_json_object,
    json_field,
    json_object,
    member_as_json,
)
from offermill.functions.plain_json import (
    is_plain_field,
    plain_map,
    read_plain_records,
    drop_plain_records,
)
from offermill.logs import (
    OFFER_PAYLOAD_KEY,
    EventLogs,
    MissingColumnError,
    source_column,
)
from offermill.session import run_per_key
from offermill.storage.files import HadoopPath
from offermill.storage.scratch import materialize
from offermill.storage.sinks import CSV_DIALECT

log = logging.getLogger(__name__)

_TEXT_MAP = "map<string,string>"
# Fields not declared in the feed schema are read as strings, except for these.
_EXTRA_TYPES = {LANDING_DATE: "date"}
# An undeclared field with one of these names would be mistaken for a canonical column.
_RESERVED_NAMES = {*DATASET_TYPES, AMOUNT, DAY, OFFER_PAYLOAD_KEY}
_MAX_FIELDS = 10_000
_MAX_COMMON_FIELDS = 32
_SAMPLE_RECORDS = 1000


class MalformedRecordError(ValueError):
    """Raised when a strict reader encounters a malformed record."""


class LogPaths(NamedTuple):
    """Input paths of the three logs. Each path is a file, a directory or a glob."""

    prints: str
    taps: str
    pays: str


@dataclass(frozen=True)
class FeedSchema:
    """The declared column types of a feed's JSON Lines (prints and taps) and CSV (pays) files."""

    json_types: Mapping[str, str]
    csv_types: Mapping[str, str]


_RAW_PAY_TYPES = {
    "pay_date": "timestamp_ntz",
    "total": "double",
    "user_id": "string",
    "value_prop": "string",
}
_FLAT_EVENT_TYPES = {
    "user_id": "string",
    "value_prop_id": "string",
    "timestamp": "timestamp_ntz",
}

FEED_SCHEMAS = {
    # Read the payload as a string, so a non-object yields a null offer instead of failing the job.
    "raw": FeedSchema(
        {"day": "timestamp_ntz", "event_data": "string", "user_id": "string"},
        _RAW_PAY_TYPES,
    ),
    "typed": FeedSchema(
        {"day": "date", "event_data": _TEXT_MAP, "user_id": "string"},
        {**_RAW_PAY_TYPES, "pay_date": "date"},
    ),
    "flat": FeedSchema(_FLAT_EVENT_TYPES, {**_FLAT_EVENT_TYPES, "amount": "double"}),
}


def read_logs(
    spark: SparkSession,
    paths: LogPaths,
    layout: str = "raw",
    *,
    parse_once: bool = True,
    line_breaks: bool = False,
) -> EventLogs:
    """Read each of the three logs from a Parquet table or from text files in the given layout.

    Undeclared fields are preserved. Any that collide with a canonical or dataset column name are
    prefixed with ``extra_``, so they cannot affect a label or feature.

    Jobs scan a log repeatedly for a few columns or days, but text files allow no column or
    partition pruning. Text is therefore parsed eagerly into scratch space, partitioned by
    ``event_day``; disable ``parse_once`` for a single pass. See `read_csv` for ``line_breaks``.
    """
    if layout not in FEED_SCHEMAS:
        raise ValueError(f"{layout!r} is not one of the layouts {sorted(FEED_SCHEMAS)}")
    json_types = FEED_SCHEMAS[layout].json_types
    csv_types = FEED_SCHEMAS[layout].csv_types

    def read_log(name: str) -> DataFrame:
        path = getattr(paths, name)
        types = csv_types if name == "pays" else json_types
        if is_parquet_table(spark, path):
            return _with_declared_payload(spark.read.parquet(path), json_types)
        if name == "pays":
            parsed_df = read_csv(spark, path, types, line_breaks=line_breaks)
        else:
            parsed_df = read_json_lines(spark, path, types)
        extra_fields = set(parsed_df.columns) - types.keys()
        parsed_df = parsed_df.withColumnsRenamed(
            {
                field: f"extra_{field}"
                for field in extra_fields
                if field.lower() in _RESERVED_NAMES
            }
        )
        if not parse_once:
            return parsed_df
        with_day_df = parsed_df.withColumn(
            DAY, to_date(source_column(parsed_df, name, TIME))
        )
        return materialize(with_day_df, name, partition_by=DAY)

    return EventLogs(**run_per_key(spark, LogPaths._fields, read_log))


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, or the first file under it, has a ``.parquet`` extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return (HadoopPath(spark, path).first_file_name() or "").endswith(".parquet")


def read_json_lines(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read JSON Lines using ``types``; fail if a declared field is missing from every record.

    All undeclared fields, however rare, are appended as strings. A first pass discovers them and
    checks that each line is blank or exactly one object, since Spark ignores trailing content.

    In both passes, plain records with the common fields are read in Arrow batches, and other
    lines fall back to the JSON parser. The choice of common fields only affects performance.
    """
    common_fields = _infer_common_fields(spark, path, types)
    found_fields = _discover_json_fields(spark, path, common_fields)
    if found_fields is not None and (
        missing := [name for name in types if name not in found_fields]
    ):
        raise MissingColumnError(f"no record of {path} has the fields {missing}")
    read_types = {
        name: "string" if dtype == _TEXT_MAP else dtype for name, dtype in types.items()
    }
    for name in sorted((found_fields or set()) - types.keys()):
        if name.lower() in map(str.lower, read_types):
            log.warning(
                "The field %s of %s is left out: another differs only in case",
                name,
                path,
            )
        else:
            read_types[name] = _EXTRA_TYPES.get(name, "string")
    line, fields = col("value"), col("fields")
    field_exprs = {name: fields[name] for name in read_types}
    for name in field_exprs.keys() & {USER, OFFER}:
        raw_value = when(contains_decimal(line, name), json_field(line, name))
        field_exprs[name] = raw_value.otherwise(field_exprs[name])
    if PAYLOAD in field_exprs:
        field_exprs[PAYLOAD] = member_as_json(line, PAYLOAD, field_exprs[PAYLOAD])
    plain_types = {
        name: dtype for name, dtype in common_fields.items() if name in read_types
    }
    is_plain = line.isNull()
    for index, name in enumerate(plain_types, 1):
        field_exprs[name] = when(is_plain, col(f"plain_{index}")).otherwise(
            field_exprs[name]
        )
    parsed = from_json(line, _to_ddl(read_types), {"mode": "FAILFAST"})
    events = (
        read_plain_records(_read_nonblank_lines(spark, path), plain_types)
        .withColumn("fields", when(~is_plain, parsed))
        .select(*(expr.alias(name) for name, expr in field_exprs.items()))
    )
    return _with_declared_payload(events, types)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    *,
    require_all: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, resolving columns by name from each file's header.

    Columns listed in ``types`` use those types and the rest are strings. Nulls, empty strings,
    surrounding whitespace and quotes all round-trip with `offermill.storage.sinks.write_csv`.

    By default, each line is one record and an unclosed quote is an error. ``line_breaks`` allows
    multiline quoted values; a file that contains them is read by a single task.
    """
    dfs = []
    for header, is_multiline, paths in _group_csv_files(spark, path, line_breaks):
        column_names = next(csv.reader([header]))
        if require_all and (
            missing := [name for name in types if name not in column_names]
        ):
            raise MissingColumnError(f"{paths[0]} lacks the columns {missing}")
        reader = spark.read.options(
            **CSV_DIALECT,
            header=True,
            mode="FAILFAST",
            multiLine=is_multiline,
            # Spark also reads quoted empty strings as null unless nullValue is set to a sentinel.
            nullValue=uuid4().hex,
        )
        schema = _to_ddl(
            {
                name: {**_EXTRA_TYPES, **types}.get(name, "string")
                for name in column_names
            }
        )
        dfs.append(reader.csv(paths, schema))
    return union_all(dfs) if dfs else create_literal_df(spark, [], _to_ddl(types))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved dataset from a CSV file or directory of part files, allowing missing columns."""
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"there is no dataset at {path}")
    return read_csv(spark, path, DATASET_TYPES, require_all=False, line_breaks=True)


def _group_csv_files(
    spark: SparkSession, path: str, line_breaks: bool
) -> list[tuple[str, bool, list[str]]]:
    """Group the files under ``path`` by header and by whether they have multiline records.

    Spark binds CSV columns by position, so each distinct header needs a separate read. Files are
    not splittable in multiline mode, so it is only enabled for those that need it.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    has_open_quote = (
        quote_count % 2 == 1 if line_breaks else has_malformed_quoting(col("value"))
    )
    lines = spark.read.text(path).select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("place"),
    )
    open_quote_count = count_if(has_open_quote)
    file_stats = (
        lines.where((col("split_start") == 0) | has_open_quote)
        .where(trim("value") != "")
        .groupBy("file")
        .agg(
            F.min(struct("split_start", "place", "value"))["value"].alias("header"),
            (open_quote_count > 0).alias("spans_lines"),
            (open_quote_count % 2 == 1 if line_breaks else open_quote_count > 0).alias(
                "is_broken"
            ),
        )
    )
    by_format = file_stats.groupBy("header", "spans_lines")
    formats = by_format.agg(F.min(when(col("is_broken"), col("file")))).collect()
    if malformed_files := [unquote(file) for *_, file in formats if file]:
        raise MalformedRecordError(
            f"the quoting of a record in {malformed_files[0]} is broken"
        )
    if len(formats) <= 1:
        return [(header, is_multiline, [path]) for header, is_multiline, _ in formats]
    return [
        (header, is_multiline, sorted(map(_escape_glob_path, files)))
        for header, is_multiline, files in sorted(
            by_format.agg(collect_list("file")).collect()
        )
    ]


def _read_nonblank_lines(spark: SparkSession, path: str) -> DataFrame:
    line = col("value")
    return spark.read.text(path).where(line.startswith("{") | line.rlike(r"\S"))


def _infer_common_fields(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> dict[str, str]:
    """Sample the first records and return the most common regex-parsable fields and their types."""
    field_names = F.slice(json_object_keys("value"), 1, _MAX_COMMON_FIELDS)
    sample_rows = (
        _read_nonblank_lines(spark, path).select(field_names).take(_SAMPLE_RECORDS)
    )
    counts = Counter(name for (fields,) in sample_rows for name in fields or ())
    declared_types = {**_EXTRA_TYPES, **types}
    field_types = {
        name: declared_types.get(name, "string")
        for name, _ in counts.most_common(_MAX_COMMON_FIELDS)
    }
    if field_types.get(PAYLOAD) in ("string", _TEXT_MAP):
        field_types[PAYLOAD] = "object"
    return {
        name: dtype
        for name, dtype in field_types.items()
        if is_plain_field(name, dtype)
    }


def _discover_json_fields(
    spark: SparkSession, path: str, common_fields: Mapping[str, str]
) -> set[str] | None:
    """Return all field names in the records under ``path``, or None if there are no records.

    ``common_fields`` are already known to exist, so plain records with just those are skipped.
    """
    line = col("value")
    is_malformed = ~is_json_object(line)
    lines = _read_nonblank_lines(spark, path)
    field_rows = (
        drop_plain_records(lines, common_fields)
        .select(is_malformed.alias("damaged"), json_object_keys(line).alias("fields"))
        .distinct()
        .select("damaged", explode_outer("fields"))
        .distinct()
        .take(_MAX_FIELDS + 1)
    )
    if any(malformed for malformed, _ in field_rows):
        with_path_df = drop_plain_records(
            lines.select(line, "_metadata.file_path"), common_fields
        )
        file = unquote(with_path_df.where(is_malformed).first()["file_path"])
        raise MalformedRecordError(f"a line of {file} is not exactly one JSON object")
    if len(field_rows) > _MAX_FIELDS:
        raise ValueError(f"{path} has more than {_MAX_FIELDS} different fields")
    fields = {*common_fields, *(field for _, field in field_rows if field is not None)}
    return fields if field_rows or common_fields else None


def _with_declared_payload(events: DataFrame, types: Mapping[str, str]) -> DataFrame:
    if types.get(PAYLOAD) == _TEXT_MAP and (PAYLOAD, "string") in events.dtypes:
        payload = col(PAYLOAD)
        return events.withColumn(
            PAYLOAD, coalesce(plain_map(payload), json_object(payload, _TEXT_MAP))
        )
    return events


def _to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in types.items()
    )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
