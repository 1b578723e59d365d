"""The recent and history time windows used to build every dataset."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offermill.columns import DAY, TIME
from offermill.functions.times import Instant, as_datetime, time_literal
from offermill.functions.values import named

# Default window lengths in days.
RECENT_DAYS = 7
LOOKBACK_DAYS = 21

_DAY_FOLDER = re.compile(rf"/{DAY}=(\d{{4}}-\d\d-\d\d)/")


@dataclass(frozen=True)
class Windows:
    """A recent window, whose rows are labelled, and the history window that precedes it.

    ``recent`` is ``[end - recent_days, end]`` and ``history`` is
    ``[end - lookback_days, end - recent_days)``. A day is 24 hours. The bounds are literals in the
    query plan, which enables partition pruning for logs with a date column. While ``end`` is None,
    both windows are empty; `anchored` infers it from the data.
    """

    end: Instant | None = None
    recent_days: int = RECENT_DAYS
    lookback_days: int = LOOKBACK_DAYS

    def __post_init__(self) -> None:
        if not 0 <= self.recent_days <= self.lookback_days:
            raise ValueError(
                "window lengths must satisfy 0 <= recent_days <= lookback_days, "
                f"got {self.recent_days} and {self.lookback_days}"
            )
        if self.end is not None:
            object.__setattr__(self, "end", as_datetime(self.end))

    @property
    def history_start(self) -> datetime | None:
        """The inclusive start of the history window."""
        return self._before_end(self.lookback_days)

    @property
    def history_end(self) -> datetime | None:
        """The inclusive end of the history window."""
        return self.end and self.recent_start - timedelta.resolution

    @property
    def recent_start(self) -> datetime | None:
        """The inclusive start of the recent window and exclusive end of the history window."""
        return self._before_end(self.recent_days)

    def anchored(self, events: DataFrame, time_col: str = TIME) -> Windows:
        """Return windows ending at the latest time in ``events``, unless ``end`` is already set."""
        if self.end is not None:
            return self
        max_time = events.agg(F.max(named(time_col)).cast("timestamp_ntz")).first()[0]
        return replace(self, end=max_time)

    def anchored_by_day(self, events: DataFrame) -> Windows:
        """Like `anchored`, but scan a canonical log's latest ``event_day`` partition first.

        Earlier partitions are read only if that one has no events, for example after a filter.
        """
        if self.end is None and (last_day := _get_latest_partition_date(events)):
            partition_filter = (col(DAY) >= lit(last_day).try_cast("date")) | col(
                DAY
            ).isNull()
            candidate = self.anchored(events.where(partition_filter))
            if candidate.end and candidate.end.date().isoformat() >= last_day:
                return candidate
        return self.anchored(events)

    def earlier(self, days: int) -> Windows:
        """Return these windows shifted back by ``days``."""
        return replace(self, end=self._before_end(days))

    def preceding(self) -> Windows:
        """Return the training windows, which end one day before this recent window starts."""
        return self.earlier(self.recent_days + 1)

    def recent(self, time_col: str = TIME) -> Column:
        """Return a predicate for rows in the recent window."""
        return named(time_col).between(
            time_literal(self.recent_start), time_literal(self.end)
        )

    def history(self, time_col: str = TIME) -> Column:
        """Return a predicate for rows in the history window."""
        return (named(time_col) >= time_literal(self.history_start)) & self.past(
            time_col
        )

    def either(self, time_col: str = TIME) -> Column:
        """Return a predicate for rows in either window."""
        return named(time_col).between(
            time_literal(self.history_start), time_literal(self.end)
        )

    def past(self, time_col: str = TIME) -> Column:
        """Return a predicate for rows before the recent window, with no lower bound."""
        return named(time_col) < time_literal(self.recent_start)

    def _before_end(self, days: int) -> datetime | None:
        return None if self.end is None else self.end - timedelta(days=days)


def _get_latest_partition_date(events: DataFrame) -> str | None:
    """Return the latest ``event_day`` partition from the input file paths, without reading rows."""
    if (DAY, "date") not in events.dtypes:
        return None
    partition_dates = (
        day for file in events.inputFiles() for day in _DAY_FOLDER.findall(file)
    )
    return max(partition_dates, default=None)
