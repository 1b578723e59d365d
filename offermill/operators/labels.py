"""Add click labels to prints, preserving every input row and column."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from offermill.columns import EVENT_KEY, LABEL, OFFER, TIME
from offermill.frames import block_filter_pushdown
from offermill.functions.times import micros_between
from offermill.functions.values import null_to_zero
from offermill.operators.asof import add_nearest_event_times
from offermill.operators.skew import SALT, HotKeys, lookup_join


def label_clicks(
    prints: DataFrame,
    taps: DataFrame,
    *,
    nulls_match: bool = True,
    hot: HotKeys | None = None
) -> DataFrame:
    """Set ``clicked`` to 1 if a tap matches the print's user, offer and exact timestamp, else 0.

    The join is null-safe unless ``nulls_match`` is false. Taps are deduplicated.

    Unless the prints already have a `SALT` column, hot keys are salted by input partition ID. This
    avoids sorting the log and limits each salted group to the size of one input partition.
    """
    if SALT not in prints.columns:
        hot = HotKeys.find(prints, EVENT_KEY) if hot is None else hot
        if hot:
            salted = prints.withColumn(SALT, spark_partition_id())
            return label_clicks(salted, taps, nulls_match=nulls_match, hot=hot).drop(
                SALT
            )
    distinct_taps = (
        block_filter_pushdown(taps.select(*EVENT_KEY), OFFER)
        .distinct()
        .withColumn(LABEL, lit(1))
    )
    joined = lookup_join(
        prints.drop(LABEL), distinct_taps, EVENT_KEY, nulls_match=nulls_match, hot=hot
    )
    return joined.withColumn(LABEL, null_to_zero(LABEL))


def label_delayed_clicks(
    prints: DataFrame, taps: DataFrame, max_delay: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Label a print as clicked if a matching tap occurs up to ``max_delay`` after it.

    ``delay_micros`` is the time to the earliest such tap. One tap may label several prints, and
    matching on user and offer is null-safe.
    """
    matched = add_nearest_event_times(
        prints.drop(LABEL),
        {"_tap_time": taps},
        max_delay,
        forward=True,
        nulls_match=True,
    )
    tap_time = col("_tap_time")
    return matched.withColumns(
        {
            LABEL: tap_time.isNotNull().cast("int"),
            "delay_micros": micros_between(col(TIME), tap_time),
        }
    ).drop("_tap_time")
