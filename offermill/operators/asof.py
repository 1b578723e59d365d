"""As-of joins that match each row to the nearest earlier or later event with the same key."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_first, col, desc_nulls_first, lit, when

from offermill.columns import PAIR_KEY, TIME
from offermill.frames import union_all, drop_null_rows
from offermill.operators.ordered import RANGE_BUCKET, assign_range_buckets
from offermill.operators.skew import HotKeys, with_salt

_IS_LEFT_ROW = "_is_row"


def add_nearest_event_times(
    df: DataFrame,
    sources: Mapping[str, DataFrame],
    tolerance: timedelta,
    *,
    forward: bool = False,
    keys: Sequence[str] = PAIR_KEY,
    nulls_match: bool = False,
) -> DataFrame:
    """Add one column per source with the timestamp of its nearest event matching on ``keys``.

    The event must be at or before the row's timestamp (at or after with ``forward``) and within
    ``tolerance``; otherwise the column is null. Null timestamps never match.

    Rows and events are unioned into one timeline per key and scanned once, so the cost is linear
    in the number of rows and events per key. Hot keys are split into range buckets.
    """
    required_columns = (TIME,) if nulls_match else (*keys, TIME)
    events = (
        drop_null_rows(source, *required_columns).select(
            *keys, TIME, col(TIME).alias(name), lit(False).alias(_IS_LEFT_ROW)
        )
        for name, source in sources.items()
    )
    timeline = union_all([df.withColumn(_IS_LEFT_ROW, lit(True)), *events])
    order = [
        desc_nulls_first(TIME) if forward else asc_nulls_first(TIME),
        asc(_IS_LEFT_ROW),
    ]
    nearest_time_exprs = {
        name: F.min(name) if forward else F.max(name) for name in sources
    }

    running_window = (
        Window.partitionBy(*keys, RANGE_BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_times = (
        when(F.abs(col(name) - col(TIME)) <= lit(tolerance), col(name)).alias(name)
        for name in sources
    )
    return (
        _split_hot_keys(timeline, keys, order, nearest_time_exprs)
        .withColumns(
            {
                name: expr.over(running_window)
                for name, expr in nearest_time_exprs.items()
            }
        )
        .where(_IS_LEFT_ROW)
        .select(*df.columns, *matched_times)
    )


def _split_hot_keys(
    timeline: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    nearest_time_exprs: Mapping[str, Column],
) -> DataFrame:
    """Split hot-key timelines into range buckets.

    Each bucket starts with a null-timestamp seed row that aggregates the preceding buckets.
    """
    hot_keys = HotKeys.find(timeline, keys)
    if not hot_keys:
        return timeline.withColumn(RANGE_BUCKET, lit(0))
    # The salt breaks ties so that even duplicate rows are distributed across buckets.
    salted = with_salt(timeline.where(hot_keys.contain(keys)), "_salt", lit(True))
    bucketed = assign_range_buckets(salted, [*keys, *order, "_salt"]).drop("_salt")
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*keys, RANGE_BUCKET)
        .agg(*(expr.alias(name) for name, expr in nearest_time_exprs.items()))
        .withColumns(
            {
                name: expr.over(preceding_buckets)
                for name, expr in nearest_time_exprs.items()
            }
        )
        .withColumn(_IS_LEFT_ROW, lit(False))
    )
    non_hot_rows = timeline.where(~hot_keys.contain(keys)).withColumn(
        RANGE_BUCKET, lit(0)
    )
    return union_all([non_hot_rows, bucketed, seed_rows])
