"""Cross-log integrity checks for orphan events and abnormal user activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    inline,
    lit,
    when,
)

from offermill.columns import DAY, PAIR_KEY, USER
from offermill.frames import window_by_keys, record
from offermill.logs import EventLogs, stack_logs
from offermill.operators.activity import (
    clicked_prints,
    aggregate_daily_activity,
    summarize_users,
)
from offermill.operators.ordered import compute_distributions, quantile
from offermill.storage.scratch import materialize
from offermill.windows import LOOKBACK_DAYS


def count_orphan_events(
    logs: EventLogs, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count taps and payments with no matching upstream event, per check and day.

    A tap requires a print for the same user and offer on the same day. A payment requires a print
    and, in a separate check, a tap on the same day or within the preceding ``lookback_days``.
    """
    activity = aggregate_daily_activity(logs.stacked()).dropna(subset=[DAY, *PAIR_KEY])
    history_window = window_by_keys(*PAIR_KEY).orderBy(DAY)

    def days_since_last(count_column: str) -> Column:
        return datediff(
            DAY, F.max(when(col(count_column) > 0, col(DAY))).over(history_window)
        )

    def build_check(
        name: str, count_column: str, age_column: str, max_age_days: int
    ) -> Column:
        is_orphan = col(age_column).isNull() | (col(age_column) > max_age_days)
        return record(check_name=lit(name), rows=col(count_column), is_orphan=is_orphan)

    checks = array(
        build_check("tap_without_print", "tap_count", "print_age", 0),
        build_check("pay_without_print", "pay_count", "print_age", lookback_days),
        build_check("pay_without_tap", "pay_count", "tap_age", lookback_days),
    )
    orphan_rows = F.sum(when(col("is_orphan"), col("rows")).otherwise(0))
    age_columns = {
        "print_age": days_since_last("print_count"),
        "tap_age": days_since_last("tap_count"),
    }
    return (
        activity.withColumns(age_columns)
        .select(DAY, USER, inline(checks))
        .where(col("rows") > 0)
        .groupBy("check_name", DAY)
        .agg(
            F.sum("rows").alias("checked_rows"),
            orphan_rows.alias("orphan_rows"),
            (orphan_rows / F.sum("rows")).alias("orphan_share"),
            count_distinct(when(col("is_orphan"), col(USER))).alias("orphan_users"),
        )
    )


def detect_abnormal_users(
    prints: DataFrame,
    taps: DataFrame,
    *,
    iqr_multiplier: float = 3.0,
    min_prints: int = 100,
    min_click_percent: float = 1,
    max_click_percent: float = 50,
) -> DataFrame:
    """Return users in daily logs whose volume or click rate suggests a shared account or bot.

    Volume is high if it exceeds the third quartile by more than ``iqr_multiplier`` interquartile
    ranges. Click rates are checked only for users with at least ``min_prints`` prints.
    """
    events = stack_logs({"prints": prints, "taps": taps}).where(col(USER).isNotNull())
    print_count = col("print_count")
    clicked_count = col("clicked_prints")
    totals = F.sum(print_count).alias("print_count"), F.sum(clicked_prints()).alias(
        "clicked_prints"
    )
    user_totals = summarize_users(
        events, lambda daily_df: daily_df.groupBy(USER).agg(*totals)
    )
    users = materialize(user_totals.where(print_count > 0), "users")
    upper_fence = quantile(0.75) + iqr_multiplier * (quantile(0.75) - quantile(0.25))
    volume_distribution = compute_distributions(users, {"prints": print_count})
    volume_threshold, total_prints = volume_distribution.agg(
        upper_fence, F.sum("mass")
    ).first()
    has_min_prints = print_count >= min_prints
    return users.withColumns(
        {
            "print_share": print_count / lit(total_prints).cast("double"),
            "high_volume": print_count > lit(volume_threshold),
            "rarely_clicks": has_min_prints
            & (100 * clicked_count < min_click_percent * print_count),
            "mostly_clicks": has_min_prints
            & (100 * clicked_count > max_click_percent * print_count),
        }
    ).where(col("high_volume") | col("rarely_clicks") | col("mostly_clicks"))
