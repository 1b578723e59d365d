"""Conversion from prints to clicks to payments: weekly funnels, ad fatigue and attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    try_divide,
    when,
)

from offermill.columns import DAY, OFFER, PAIR_KEY, TIME, USER, WEEK
from offermill.frames import window_by_keys, record
from offermill.functions.times import micros_between, week_start
from offermill.logs import EventLogs, stack_logs
from offermill.operators.activity import (
    MEASURES,
    clicked_prints,
    aggregate_daily_activity,
    summarize_users,
    sum_columns,
)
from offermill.operators.asof import add_nearest_event_times

# Grouping columns for each aggregation level of the funnel.
_GROUPING_SETS = {
    "offer_week": (OFFER, WEEK),
    "offer": (OFFER,),
    "week": (WEEK,),
    "all": (),
}


def compute_weekly_funnel(logs: EventLogs) -> DataFrame:
    """Aggregate daily logs into prints, clicks, payments, revenue and users per offer and week.

    Subtotals are included. Each level is pre-aggregated per user, so counting rows gives exact
    distinct user counts without keeping a set of users per group. Except for hot users, events
    are shuffled once, by user, and those tasks emit only group totals.
    """
    additive_cols = (*MEASURES, "clicked_prints")
    grouping_structs = [
        record(
            level=lit(level),
            **{key: when(lit(key in keys), col(key)) for key in (OFFER, WEEK)},
        )
        for level, keys in _GROUPING_SETS.items()
    ]

    def aggregate_grouping_sets(activity_df: DataFrame) -> DataFrame:
        # Unlike native grouping sets, a generator lets Spark reuse the partitioning by user.
        return (
            activity_df.withColumns(
                {WEEK: week_start(DAY), "clicked_prints": clicked_prints()}
            )
            .select(USER, *additive_cols, inline(array(*grouping_structs)))
            .groupBy(USER, "level", OFFER, WEEK)
            .agg(*sum_columns(additive_cols))
        )

    def count_active_users(count_col: str) -> Column:
        return count(when(col(count_col) > 0, col(USER)))

    user_totals_df = summarize_users(
        logs.where(col(TIME).isNotNull()).stacked(), aggregate_grouping_sets
    )
    return user_totals_df.groupBy("level", OFFER, WEEK).agg(
        *sum_columns(additive_cols),
        try_divide(F.sum("clicked_prints"), F.sum("print_count")).alias("click_rate"),
        count_active_users("print_count").alias("users_shown"),
        count_active_users("pay_count").alias("users_paying"),
    )


def compute_exposure_curves(prints_df: DataFrame, taps_df: DataFrame) -> DataFrame:
    """Compute each offer's click rate by exposure number (the nth day a user was shown the offer).

    Rates are segmented by whether the user clicked the offer on an earlier exposure day.
    """
    activity_df = aggregate_daily_activity(
        stack_logs({"prints": prints_df, "taps": taps_df})
    )
    exposures_df = activity_df.dropna(subset=[DAY, *PAIR_KEY]).where(
        col("print_count") > 0
    )
    is_clicked = col("tap_count") > 0
    pair_window = window_by_keys(*PAIR_KEY).orderBy(DAY)
    prior_clicks = count_if(is_clicked).over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = exposures_df.withColumns(
        {
            "exposure_no": row_number().over(pair_window),
            "clicked_before": prior_clicks > 0,
        }
    )
    return numbered_df.groupBy(OFFER, "exposure_no", "clicked_before").agg(
        count("*").alias("exposures"),
        count_if(is_clicked).alias("clicked_exposures"),
        (count_if(is_clicked) / count("*")).alias("click_rate"),
    )


def attribute_payments(
    logs: EventLogs, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each payment to the user-offer pair's last tap, else print, within ``lookback``."""
    logs = logs.without_extras()
    touches_df = add_nearest_event_times(
        logs.pays, {"tap": logs.taps, "print": logs.prints}, lookback
    )
    source = (
        when(col("tap").isNotNull(), "tap")
        .when(col("print").isNotNull(), "print")
        .otherwise("none")
    )
    touch_time = coalesce("tap", "print")
    return touches_df.select(
        *logs.pays.columns,
        source.alias("source"),
        touch_time.alias("touch_time"),
        micros_between(touch_time, col(TIME)).alias("lag_micros"),
    )
