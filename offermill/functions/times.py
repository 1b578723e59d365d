"""Expressions for timezone-naive event times, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, lit, to_date, weekday, when

Instant = str | date | datetime

# A date in the log file format, optionally followed by a time of day.
_LOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d)?\z"


def as_datetime(instant: Instant) -> datetime:
    """Convert an ISO string, a date (at midnight) or a timestamp to a naive ``datetime``."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    if not isinstance(instant, datetime):
        return datetime.combine(instant, time.min)
    if instant.tzinfo is not None:
        raise ValueError(f"event times have no time zone, but {instant} has one")
    return instant


def time_literal(instant: Instant | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would read a ``datetime`` as local time."""
    text = None if instant is None else as_datetime(instant).isoformat()
    return lit(text).cast("timestamp_ntz")


def parse_log_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss``. Invalid timestamps return null."""
    return when(text.rlike(_LOG_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = to_date(timestamp)
    return date_sub(day, weekday(day))


def weeks_before(week_starts: Iterable[str], cutoff: datetime) -> set[str]:
    """Return the ``week_starts`` (Mondays as ISO dates) whose week ends before the cutoff date."""
    latest_start = (cutoff.date() - timedelta(weeks=1)).isoformat()
    return {monday for monday in week_starts if monday <= latest_start}


def micros_between(start: Column, stop: Column) -> Column:
    """Return the microseconds from ``start`` to ``stop``, unaffected by daylight saving time."""
    seconds = (stop - start).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")
