"""Aggregate the four activity measures (prints, taps, pays and amount paid) over time windows."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date, unix_date, when

from offermill.columns import (
    AMOUNT,
    DAY,
    EVENT_KEY,
    FEATURES,
    LABEL,
    OFFER,
    PAIR_KEY,
    TIME,
    USER,
)
from offermill.frames import block_filter_pushdown, window_by_keys, drop_null_rows
from offermill.functions.values import null_to_zero
from offermill.logs import EventLogs, is_from_log
from offermill.operators.history import attach_features
from offermill.operators.skew import (
    COPIES,
    HotKeys,
    LookupTable,
    bounded_shuffle,
    repeat_rows,
)
from offermill.windows import LOOKBACK_DAYS, Windows

MEASURES = ("print_count", "tap_count", "pay_count", "total_amount")
MEASURE_SCHEMA = (
    "print_count bigint, tap_count bigint, pay_count bigint, total_amount double"
)


def measures(
    names: Sequence[str] = MEASURES, only: Column | None = None
) -> list[Column]:
    """Return the four measure aggregates for stacked logs, restricted to rows matching ``only``."""
    condition = lit(True) if only is None else only
    counts = [
        count_if(is_from_log(log_name) & condition) for log_name in EventLogs._fields
    ]
    total_amount = null_to_zero(F.sum(when(condition, col(AMOUNT))))
    return [
        expr.alias(name)
        for name, expr in zip(names, [*counts, total_amount], strict=True)
    ]


def sum_columns(names: Sequence[str] = MEASURES) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def aggregate_daily_activity(events: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate the measures of stacked logs by day, user and offer, keeping null keys.

    Each pair is reduced to one row per calendar day regardless of its event count, so window
    functions partitioned by pair are safe on the result. A pair's rows share one partition, so
    further grouping needs no second shuffle. ``extra_aggregates`` must be insensitive to
    duplicates, like ``max``.

    The users in ``events`` are sampled first. Apply offer filters afterwards, or the sampling
    pass also has to parse every payload.
    """
    colocated = HotKeys.find(events, [USER]).gathered(
        _with_event_day(events), PAIR_KEY, [USER], sums=[AMOUNT]
    )
    measure_exprs = [
        *(when(is_from_log(name), col(COPIES)) for name in EventLogs._fields),
        col(AMOUNT),
    ]
    totals = (
        null_to_zero(F.sum(expr)).alias(name)
        for name, expr in zip(MEASURES, measure_exprs, strict=True)
    )
    return colocated.groupBy(DAY, *PAIR_KEY).agg(*totals, *extra_aggregates)


def summarize_users(
    events: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``summarize`` to the daily activity (see `aggregate_daily_activity`).

    ``summarize`` must group by user and may group by additional keys.

    A non-hot user's rows share one partition, so no second shuffle is needed. A bot or shared
    account can have a row for every offer and day, which is too much for one task. Hot users
    therefore stay distributed across partitions and are summarized separately.
    """

    def build_summary(df: DataFrame) -> DataFrame:
        return summarize(df.groupBy(DAY, *PAIR_KEY).agg(*measures()))

    dated_events = _with_event_day(events)
    hot_keys = HotKeys.find(events, [USER])
    is_hot = hot_keys.contain([USER]) if hot_keys else lit(False)
    non_hot_summary = build_summary(
        bounded_shuffle(
            dated_events.where(~is_hot), [USER], hot_keys.estimated_table_rows
        )
    )
    return (
        non_hot_summary.unionByName(build_summary(dated_events.where(is_hot)))
        if hot_keys
        else non_hot_summary
    )


def clicked_prints() -> Column:
    """Return the number of prints with a same-day tap in an `aggregate_daily_activity` row."""
    return when(col("tap_count") > 0, col("print_count")).otherwise(0)


def aggregate_history(
    logs: EventLogs, windows: Windows, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Aggregate the history window's four measures by non-null ``keys``, aliased to ``names``."""
    extra_keys = [key for key in keys if key not in EVENT_KEY]
    events = drop_null_rows(logs.history(windows).stacked(*extra_keys), *keys)
    return events.groupBy(*keys).agg(*measures(names))


def aggregate_pair_history(logs: EventLogs, windows: Windows) -> DataFrame:
    """Compute the dataset features for each user-offer pair with an event in the history window."""
    return aggregate_history(logs, windows, PAIR_KEY, FEATURES)


def build_multi_key_history(
    logs: EventLogs, key_sets: Mapping[str, Sequence[str]], windows: Windows = Windows()
) -> DataFrame:
    """Return recent prints with history features for each named set of key columns.

    The set ``name`` adds ``name_prints``, ``name_taps``, ``name_pays`` and ``name_amount``.
    """
    windows = windows.anchored(logs.prints)
    columns = dict.fromkeys(chain(EVENT_KEY, *key_sets.values()))
    df = logs.recent(windows).prints.select(*columns)
    hot_keys = HotKeys.find(df, *key_sets.values())
    for prefix, keys in key_sets.items():
        names = [f"{prefix}_{measure}" for measure in (*EventLogs._fields, AMOUNT)]
        history = aggregate_history(logs, windows, keys, names)
        if USER in keys:
            df = attach_features(df, history, keys, hot_keys)
        else:
            # Keys without the user tend to have low cardinality, so try a broadcast join.
            df = LookupTable.of(history).attach_to(df, keys, hot_keys).fillna(0, names)
    return df


def build_multi_window_history(
    logs: EventLogs, lengths: Sequence[int] = (7, 14, 21), windows: Windows = Windows()
) -> DataFrame:
    """Return recent prints with their pair's measures over several lookback windows.

    ``lengths`` are in days, and each lookback ends where the recent window starts. All lookbacks
    share one scan, one aggregation and one join.
    """
    if not lengths or min(lengths) < 1 or len(set(lengths)) < len(lengths):
        raise ValueError(f"give one or more different positive lengths, not {lengths}")
    windows = windows.anchored(logs.prints)

    def is_in_lookback(days: int) -> Column:
        return Windows(
            windows.end, windows.recent_days, windows.recent_days + days
        ).history()

    aggregates = [
        aggregate
        for days in lengths
        for aggregate in measures(
            [f"{name}_{days}d" for name in MEASURES], is_in_lookback(days)
        )
    ]
    events = drop_null_rows(
        logs.where(is_in_lookback(max(lengths))).stacked(), *PAIR_KEY
    )
    recent_prints = logs.recent(windows).prints.select(*EVENT_KEY)
    return attach_features(recent_prints, events.groupBy(*PAIR_KEY).agg(*aggregates))


def build_rolling_history(logs: EventLogs, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Label each dated print in daily logs and add rolling measures over the preceding ``days``.

    Features exclude the print's own day and later to avoid leakage, so any day can be trained on.
    """
    if days < 1:
        raise ValueError(f"the history must span at least one day, not {days}")
    activity = aggregate_daily_activity(logs.where(col(TIME).isNotNull()).stacked())
    lookback_window = (
        window_by_keys(*PAIR_KEY).orderBy(unix_date(DAY)).rangeBetween(-days, -1)
    )
    has_pair_key = col(USER).isNotNull() & col(OFFER).isNotNull()
    features = (
        null_to_zero(when(has_pair_key, F.sum(name).over(lookback_window))).alias(
            f"{name}_{days}d"
        )
        for name in MEASURES
    )
    daily_features = activity.select(
        *PAIR_KEY,
        col(DAY).cast("timestamp_ntz").alias(TIME),
        (col("tap_count") > 0).cast("int").alias(LABEL),
        *features,
        "print_count",
    )
    return repeat_rows(daily_features, "print_count", EVENT_KEY)


def _with_event_day(events: DataFrame) -> DataFrame:
    return (
        block_filter_pushdown(events, OFFER).withColumn(DAY, to_date(TIME)).drop(TIME)
    )
