"""The three event logs, and their normalization from any supported schema to canonical columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date

from offermill.columns import AMOUNT, DAY, EVENT_KEY, LOG, OFFER, PAYLOAD, TIME, USER
from offermill.frames import union_with_source
from offermill.functions.json_text import payload_field
from offermill.functions.times import time_literal
from offermill.functions.values import nan_to_null
from offermill.windows import Windows

# Candidate source columns for each canonical column, in order of preference.
SOURCE_COLUMNS = {
    USER: ("user_id",),
    OFFER: ("value_prop_id", "value_prop", "event_data"),
    TIME: ("timestamp", "day", "pay_date"),
    AMOUNT: ("amount", "total"),
}
# The payload field that identifies the offer.
OFFER_PAYLOAD_KEY = "value_prop"


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def source_column(table: DataFrame, name: str, target: str) -> str:
    """Resolve the source column in log ``name`` for the canonical column ``target``."""
    for candidate in SOURCE_COLUMNS[target]:
        if candidate in table.columns:
            return candidate
    choices = " or ".join(SOURCE_COLUMNS[target])
    raise MissingColumnError(
        f"{name} needs a column called {choices}; it has {table.columns}"
    )


def canonical_log(
    table: DataFrame, name: str, *, with_amount: bool = False
) -> DataFrame:
    """Add the canonical columns to a log, preserving its other columns and all rows.

    Each canonical column comes from the first of its `SOURCE_COLUMNS` present in the table. The
    source is resolved per table, so a null never falls back to another column. Dates become
    midnight timestamps, NaN amounts become null, and strings are left unchanged.
    """
    resolve_source = partial(source_column, table, name)
    offer = col(resolve_source(OFFER))
    if resolve_source(OFFER) == PAYLOAD:
        offer = payload_field(offer, table.schema[PAYLOAD].dataType, OFFER_PAYLOAD_KEY)
    columns = {
        USER: col(resolve_source(USER)).cast("string"),
        OFFER: offer.cast("string"),
        TIME: col(resolve_source(TIME)).cast("timestamp_ntz"),
    }
    if with_amount:
        columns[AMOUNT] = nan_to_null(col(resolve_source(AMOUNT)).cast("double"))
    return table.withColumns(columns)


def stack_logs(logs: Mapping[str, DataFrame], *extra_columns: str) -> DataFrame:
    """Union canonical logs, returning ``log_name``, the event key, ``amount`` and extra columns.

    Aggregating the union once avoids a separate aggregation and join per log.
    """
    null_amount = lit(None).cast("double").alias(AMOUNT)
    aligned = {
        name: table.select(
            *EVENT_KEY, AMOUNT if name == "pays" else null_amount, *extra_columns
        )
        for name, table in logs.items()
    }
    return union_with_source(aligned, LOG)


def has_event_day(table: DataFrame) -> bool:
    """Return whether a log has the reserved ``event_day`` column, which holds the event date."""
    return (DAY, "date") in table.dtypes


def is_from_log(name: str) -> Column:
    """Return a predicate on unioned logs that matches rows from log ``name``."""
    return col(LOG) == name


class EventLogs(NamedTuple):
    """Batch or streaming impressions (``prints``), clicks (``taps``) and payments (``pays``)."""

    prints: DataFrame
    taps: DataFrame
    pays: DataFrame

    @classmethod
    def unstack(cls, events: DataFrame) -> EventLogs:
        """Split unioned logs by ``log_name``."""
        return cls(*(events.where(is_from_log(name)).drop(LOG) for name in cls._fields))

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the logs belong to."""
        return self.prints.sparkSession

    def by_name(self) -> dict[str, DataFrame]:
        """Return the logs keyed by name."""
        return self._asdict()

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> EventLogs:
        """Apply ``transform`` to each log."""
        return EventLogs(*map(transform, self))

    def where(self, condition: Column) -> EventLogs:
        """Filter each log by ``condition``."""
        return self.map(lambda table: table.where(condition))

    def between(self, start: datetime | None, end: datetime | None) -> EventLogs:
        """Filter canonical logs to events between ``start`` and ``end``, inclusive.

        Parquet predicate pushdown does not apply to ``timestamp_ntz``, so logs with ``event_day``
        are also filtered on that column. Every log written by this library has it.
        """
        bounds = time_literal(start), time_literal(end)
        day_filter = col(DAY).between(*map(to_date, bounds))
        pruned = self.map(
            lambda table: table.where(day_filter) if has_event_day(table) else table
        )
        return pruned.where(col(TIME).between(*bounds))

    def recent(self, windows: Windows) -> EventLogs:
        """Return the events in the recent window."""
        return self.between(windows.recent_start, windows.end)

    def history(self, windows: Windows) -> EventLogs:
        """Return the events in the history window."""
        return self.between(windows.history_start, windows.history_end)

    def canonical(self, prefix: str = "") -> EventLogs:
        """Add the canonical columns to each log. Errors prepend ``prefix`` to the log name."""
        return EventLogs(
            *(
                canonical_log(table, prefix + name, with_amount=name == "pays")
                for name, table in self.by_name().items()
            )
        )

    def without_extras(self, *keep_columns: str) -> EventLogs:
        """Select only the canonical columns and any ``keep_columns`` present in each log."""

        def select_columns(table: DataFrame, *columns: str) -> DataFrame:
            return table.select(
                *columns, *(name for name in keep_columns if name in table.columns)
            )

        return EventLogs(
            select_columns(self.prints, *EVENT_KEY),
            select_columns(self.taps, *EVENT_KEY),
            select_columns(self.pays, *EVENT_KEY, AMOUNT),
        )

    def pooled_with(self, other: EventLogs) -> EventLogs:
        """Union two canonical feeds, keeping duplicates and dropping extra columns."""
        pairs = zip(self.without_extras(), other.without_extras(), strict=True)
        return EventLogs(*(left.unionByName(right) for left, right in pairs))

    def stacked(self, *extra_columns: str) -> DataFrame:
        """Union these canonical logs into one DataFrame; see `stack_logs`."""
        return stack_logs(self.by_name(), *extra_columns)

    def row_counts(self) -> DataFrame:
        """Return ``log_name`` and ``row_count`` for each log."""
        counts = self.map(lambda table: table.agg(count("*").alias("row_count")))
        return union_with_source(counts.by_name(), LOG)
