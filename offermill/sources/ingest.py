"""Ingest raw logs and log files with malformed lines into canonical Parquet tables."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    json_object_keys,
    least,
    to_date,
    when,
)

from offermill.columns import DAY, EVENT_KEY, LOG, STACKED_SCHEMA, TIME
from offermill.frames import cached, union_with_source
from offermill.functions.times import Instant, time_literal
from offermill.logs import EventLogs, MissingColumnError
from offermill.session import run_per_key, run_concurrently
from offermill.sources.lines import FILE, LINE, LINE_NO
from offermill.sources.parsing import (
    ACCEPTED,
    EVENT_FIELDS,
    OUTCOME,
    PAY_COLUMNS,
    REJECTION_REASONS,
    is_accepted,
    is_rejected,
    parse_lines,
)
from offermill.storage.scratch import scratch_scope
from offermill.storage.sinks import write_table

log = logging.getLogger(__name__)


class RejectedLinesError(ValueError):
    """Raised when lines are rejected in strict mode."""


def ingest_lines(
    lines_by_log: Mapping[str, DataFrame],
    output_dir: str,
    *,
    strict: bool = False,
    require_columns: bool = False,
) -> dict[str, DataFrame]:
    """Parse each log's lines once, write the accepted rows and quarantine the rejected lines.

    Accepted rows are written to ``output_dir/<log>``, partitioned by ``event_day``, and returned.
    Rejected lines are written to ``output_dir/quarantine/log_name=<log>`` with their file, line
    number, text and rejection reason.

    The load fails before writing any output if ``strict`` is set and any line is rejected, or if
    ``require_columns`` is set and a required field is missing from all records of a non-empty log.
    """
    spark = next(iter(lines_by_log.values())).sparkSession

    def parse_log(log_name: str) -> DataFrame:
        return parse_lines(log_name, lines_by_log[log_name]).withColumn(
            LINE, when(is_rejected(), col(LINE))
        )

    def write_accepted(log_name: str, parsed_df: DataFrame) -> DataFrame:
        events = (
            parsed_df.where(is_accepted())
            .drop(LINE, OUTCOME)
            .withColumn(DAY, to_date(TIME))
        )
        return write_table(events, f"{output_dir}/{log_name}", partition_by=[DAY])

    def write_rejected(log_name: str, parsed_df: DataFrame) -> None:
        write_table(
            select_rejected_lines(parsed_df),
            f"{output_dir}/quarantine/{LOG}={log_name}",
        )

    with scratch_scope(spark), ExitStack() as cache_stack:
        parsed_by_log = {
            log_name: cache_stack.enter_context(cached(df))
            for log_name, df in run_per_key(spark, lines_by_log, parse_log).items()
        }
        outcomes = _count_outcomes(union_with_source(parsed_by_log, LOG))
        if require_columns:
            for log_name, df in lines_by_log.items():
                _require_columns(
                    log_name, df, [row for row in outcomes if row[LOG] == log_name]
                )
        _report_outcomes(outcomes, strict)
        write_actions = [
            partial(write, *entry)
            for write in (write_accepted, write_rejected)
            for entry in parsed_by_log.items()
        ]
        return dict(zip(parsed_by_log, run_concurrently(spark, write_actions)))


def select_rejected_lines(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the rejected lines with their file, line number, raw text and rejection reason."""
    reason = col(OUTCOME).alias("reason")
    return parsed_df.where(is_rejected()).select(
        *extra_cols, FILE, LINE_NO, LINE, reason
    )


def store_events(logs: EventLogs, path: str) -> DataFrame:
    """Write logs of any layout to one canonical table partitioned by log and day, and return it.

    Payloads are parsed only once, at write time, and `read_events` can prune partitions by day.
    """
    events = logs.canonical().stacked().withColumn(DAY, to_date(TIME))
    return write_table(events, path, partition_by=[LOG, DAY]).drop(DAY)


def read_events(
    spark: SparkSession,
    path: str,
    first_day: Instant | None = None,
    last_day: Instant | None = None,
) -> EventLogs:
    """Read the canonical logs written by `store_events`, optionally for an inclusive date range."""
    events = spark.read.schema(f"{STACKED_SCHEMA}, {DAY} date").parquet(path)
    if first_day is not None:
        events = events.where(col(DAY) >= to_date(time_literal(first_day)))
    if last_day is not None:
        events = events.where(col(DAY) <= to_date(time_literal(last_day)))
    return EventLogs.unstack(events)


def _count_outcomes(parsed_df: DataFrame) -> list[Row]:
    """Count lines per log and outcome, and flag whether every key column has a non-null value."""
    keys_populated = least(*map(F.count, EVENT_KEY)) > 0
    agg_exprs = F.count("*").alias("lines"), keys_populated.alias("all_filled")
    return sorted(parsed_df.groupBy(LOG, OUTCOME).agg(*agg_exprs).collect())


def _require_columns(log_name: str, lines_df: DataFrame, outcomes: list[Row]) -> None:
    populated_by_outcome = {row[OUTCOME]: row["all_filled"] for row in outcomes}
    if log_name == "pays":
        if populated_by_outcome.keys() - {"header", "blank"} == {"missing_column"}:
            raise MissingColumnError(
                f"no file of pays has all the columns {PAY_COLUMNS}"
            )
    elif not populated_by_outcome.get(ACCEPTED, True):
        # Check the raw JSON keys to distinguish an all-null field from a missing one.
        json_keys = json_object_keys(LINE)
        field_counts = lines_df.agg(
            *(count_if(array_contains(json_keys, field)) for field in EVENT_FIELDS)
        )
        if missing_fields := [
            field
            for field, count in zip(EVENT_FIELDS, field_counts.first())
            if not count
        ]:
            raise MissingColumnError(
                f"no record of {log_name} has the fields {missing_fields}"
            )


def _report_outcomes(outcomes: list[Row], strict: bool) -> None:
    rejections = []
    for log_name, outcome, count, keys_populated in outcomes:
        if outcome == ACCEPTED:
            log.info("Loaded %d rows of %s", count, log_name)
            if not keys_populated:
                log.warning(
                    "The user, offer or time is null in every row of %s", log_name
                )
        elif outcome in REJECTION_REASONS:
            rejections.append(f"{count} of {log_name} as {outcome}")
    if rejections and strict:
        raise RejectedLinesError(f"lines were rejected: {', '.join(rejections)}")
    if rejections:
        log.warning("Lines set aside: %s", ", ".join(rejections))
