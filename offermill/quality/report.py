"""Plain-text dataset summary. Spark computes the statistics; one row per column is collected."""

import math
from collections.abc import Sequence
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count_distinct

from offermill.columns import LABEL, USER
from offermill.frames import create_literal_df
from offermill.functions.times import Instant, as_datetime
from offermill.quality.profiling import summarize_columns
from offermill.storage.files import HadoopPath

_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")
_UNDEFINED = "nan"

# Report templates. Downstream consumers depend on this exact wording.
_HEADER_TEMPLATE = """\
==================================================
DATASET SUMMARY REPORT
==================================================
Generation date: {generated_at:%Y-%m-%d %H:%M:%S}
Total records: {rows:,}
Total columns: {columns}

COLUMNS:
--------------------"""
_COLUMN_TEMPLATE = "{name}: {type} | Nulls: {nulls} ({percent}%) | {details}"
_CLICKS_TEMPLATE = """
CLICK STATISTICS:
--------------------
Click rate: {percent}%
Total clicks: {clicks:,}
Total impressions: {rows:,}"""
_USERS_TEMPLATE = """
USER STATISTICS:
--------------------
Unique users: {users:,}
Average records per user: {average}"""


def build_summary_lines(
    dataset: DataFrame, generated_at: Instant | None = None
) -> list[str]:
    """Build the report lines, including the click and user sections if their columns exist."""
    stats_by_column = {
        row["column_name"]: row for row in summarize_columns(dataset).collect()
    }
    column_stats = [stats_by_column[name] for name in dataset.columns]
    report_time = datetime.now() if generated_at is None else as_datetime(generated_at)

    header = _HEADER_TEMPLATE.format(
        generated_at=report_time,
        rows=column_stats[0]["total_rows"],
        columns=len(column_stats),
    )
    lines = [*header.split("\n"), *map(_format_column_line, column_stats)]
    if LABEL in stats_by_column:
        lines += _format_click_section(stats_by_column[LABEL])
    if USER in stats_by_column:
        lines += _format_user_section(stats_by_column[USER], dataset)
    return lines


def write_summary_report(
    dataset: DataFrame, path: str, generated_at: Instant | None = None
) -> DataFrame:
    """Write the report to one UTF-8 text file and return ``line_no`` and ``line_text`` rows."""
    spark = dataset.sparkSession
    lines = build_summary_lines(dataset, generated_at)
    HadoopPath(spark, path).write_text("".join(f"{line}\n" for line in lines))
    return create_literal_df(
        spark, enumerate(lines, 1), "line_no int, line_text string"
    )


def format_decimal(number: float | None, decimals: int = 2) -> str:
    """Format ``number`` rounded half up to ``decimals`` places; return ``nan`` for None or NaN."""
    if number is None or math.isnan(number):
        return _UNDEFINED
    with localcontext(rounding=ROUND_HALF_UP):
        return f"{Decimal(repr(number)):z.{decimals}f}"


def _format_column_line(column: Row) -> str:
    if column["data_type"] == "string":
        details = f"Unique: {column['unique_count']}"
    elif column["data_type"] in _TIME_TYPES:
        details = f"Min: {_format_date(column['min_time'])} | Max: {_format_date(column['max_time'])}"
    else:
        details = f"Mean: {format_decimal(column['mean'])} | Std: {format_decimal(column['std'])}"
    return _COLUMN_TEMPLATE.format(
        name=column["column_name"],
        type=column["data_type"],
        nulls=column["null_count"],
        percent=format_decimal(column["null_percent"], 1),
        details=details,
    )


def _format_click_section(label_stats: Row) -> Sequence[str]:
    labelled_count = label_stats["total_rows"] - label_stats["null_count"]
    click_count = round((label_stats["mean"] or 0) * labelled_count)
    percent = format_decimal(
        100 * click_count / labelled_count if labelled_count else None
    )
    return _CLICKS_TEMPLATE.format(
        percent=percent, clicks=click_count, rows=label_stats["total_rows"]
    ).split("\n")


def _format_user_section(user_stats: Row, dataset: DataFrame) -> Sequence[str]:
    user_count = user_stats["unique_count"]
    if user_count is None:
        # The column summary only has distinct counts for strings, and these IDs are another type.
        user_count = dataset.agg(count_distinct(USER)).first()[0]
    average = format_decimal(
        user_stats["total_rows"] / user_count if user_count else None
    )
    return _USERS_TEMPLATE.format(users=user_count, average=average).split("\n")


def _format_date(timestamp: datetime | None) -> str:
    return _UNDEFINED if timestamp is None else timestamp.date().isoformat()
