"""Parse and validate log lines independently, so a malformed line does not affect the others.

Every line gets exactly one ``outcome``: ``accepted``, ``blank``, ``header`` or a rejection reason.
The canonical columns are only meaningful for accepted lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    get,
    get_json_object,
    json_tuple,
    lit,
    min_by,
    nullif,
    octet_length,
    when,
)

from offermill.columns import AMOUNT, LOG, OFFER, PAYLOAD, TIME, USER
from offermill.frames import block_filter_pushdown, union_with_source
from offermill.functions.csv_text import csv_fields
from offermill.functions.json_text import (
    contains_decimal,
    is_json_object,
    json_field,
    quote_decimals,
)
from offermill.functions.times import parse_log_time
from offermill.functions.values import any_of, is_blank, null_to_zero
from offermill.logs import OFFER_PAYLOAD_KEY, EventLogs
from offermill.operators.skew import LookupTable
from offermill.sources.lines import FILE, LINE, LINE_NO

OUTCOME = "outcome"
ACCEPTED = "accepted"
REJECTION_REASONS = (
    "bad_json",
    "missing_column",
    "bad_fields",
    "bad_time",
    "bad_amount",
)

# The fields of a print or tap record, and the required columns of a payment file.
EVENT_FIELDS = ("day", "event_data", "user_id")
PAY_COLUMNS = ("pay_date", "total", "user_id", "value_prop")

_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def is_accepted() -> Column:
    """Return a predicate matching parsed lines that contain a valid event."""
    return col(OUTCOME) == ACCEPTED


def is_rejected() -> Column:
    """Return a predicate matching malformed lines, which excludes blank lines and headers."""
    return col(OUTCOME).isin(*REJECTION_REASONS)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate print or tap lines, expecting one JSON object per line."""
    line, record = col(LINE), col("record")
    quoted_line = when(
        contains_decimal(line, USER, OFFER_PAYLOAD_KEY), quote_decimals(line)
    )
    fields = json_tuple(when(col("is_object"), record), *EVENT_FIELDS).alias(
        *EVENT_FIELDS
    )
    parsed_df = (
        lines.withColumns(
            {"is_object": is_json_object(line), "record": quoted_line.otherwise(line)}
        )
        .select("*", fields)
        .withColumn(TIME, parse_log_time(col("day")))
    )
    outcome = (
        when(is_blank(line), "blank")
        .when(~col("is_object"), "bad_json")
        .when(col("day").isNotNull() & col(TIME).isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    # If the line has escapes, a payload that looks like an object may be a JSON-encoded string.
    offer = when(
        line.contains("\\"), get_json_object(record, f"$.{PAYLOAD}.{OFFER_PAYLOAD_KEY}")
    )
    offer = offer.otherwise(json_field(col(PAYLOAD), OFFER_PAYLOAD_KEY))
    return parsed_df.select(
        FILE, LINE_NO, LINE, outcome.alias(OUTCOME), USER, offer.alias(OFFER), TIME
    )


def parse_pay_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each payment line against the header of its source file.

    Headers are joined to the lines, so a large file is never shuffled into a single task.
    """
    with_header_df = _parse_pay_headers(lines).attach_to(lines, [FILE])
    split_df = block_filter_pushdown(
        with_header_df.withColumn("fields", csv_fields(col(LINE))), "fields"
    )
    field_exprs = {
        name: nullif(get("fields", col(f"{name}_place")), lit(""))
        for name in PAY_COLUMNS
    }
    total = col("total")
    typed_df = split_df.withColumns(field_exprs).withColumns(
        {
            TIME: parse_log_time(col("pay_date")),
            AMOUNT: when(total.rlike(_DECIMAL_PATTERN), total.try_cast("double")),
        }
    )
    outcome = (
        when(col(LINE_NO) == col("header_no"), "header")
        .when(is_blank(col(LINE)), "blank")
        .when(
            any_of(col(f"{name}_place") < 0 for name in PAY_COLUMNS), "missing_column"
        )
        .when(~array_size("fields").eqNullSafe(col("width")), "bad_fields")
        .when(col("pay_date").isNotNull() & col(TIME).isNull(), "bad_time")
        .when((total != "NaN") & col(AMOUNT).isNull(), "bad_amount")
        .otherwise(ACCEPTED)
    )
    return typed_df.select(
        FILE,
        LINE_NO,
        LINE,
        outcome.alias(OUTCOME),
        USER,
        col("value_prop").alias(OFFER),
        TIME,
        AMOUNT,
    )


def parse_lines(log_name: str, lines: DataFrame) -> DataFrame:
    """Parse and validate ``lines`` using the file format of the log ``log_name``."""
    return parse_pay_lines(lines) if log_name == "pays" else parse_json_lines(lines)


def parse_logs(lines: EventLogs) -> DataFrame:
    """Parse the lines of all three logs and union them, adding a ``log_name`` column."""
    parsed_logs = {name: parse_lines(name, df) for name, df in lines.by_name().items()}
    return union_with_source(parsed_logs, LOG)


def build_load_report(parsed_df: DataFrame) -> DataFrame:
    """Return the line count, first line number and byte count per log, file and outcome."""
    return parsed_df.groupBy(LOG, FILE, OUTCOME).agg(
        count("*").alias("line_count"),
        F.min(LINE_NO).alias("first_line_no"),
        F.sum(octet_length(LINE)).alias("byte_count"),
    )


def _parse_pay_headers(lines: DataFrame) -> LookupTable:
    """Return each file's header line number, column count and column indexes (-1 if missing)."""
    first_lines = lines.groupBy(FILE).agg(
        F.min(LINE_NO).alias("header_no"), min_by(LINE, LINE_NO).alias("header")
    )
    column_indexes = (
        (null_to_zero(array_position("names", name)) - 1)
        .cast("int")
        .alias(f"{name}_place")
        for name in PAY_COLUMNS
    )
    headers = first_lines.withColumn("names", csv_fields(col("header")))
    return LookupTable.of(
        headers.select(
            FILE, "header_no", array_size("names").alias("width"), *column_indexes
        )
    )
