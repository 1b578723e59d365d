"""Decompose click rates into offer attractiveness, position bias and user click propensity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit

from offermill.columns import EVENT_KEY, LABEL, OFFER, PAYLOAD, USER
from offermill.frames import record, drop_null_rows
from offermill.functions.json_text import payload_field
from offermill.models.iteration import cache_by_user, user_sum
from offermill.operators.labels import label_clicks
from offermill.operators.skew import HotKeys, LookupTable
from offermill.storage.scratch import materialize

POSITION = "position"

_OFFER_POSITION_KEYS = (OFFER, POSITION)
_FACTOR_COLUMNS = {"offer": OFFER, "position": POSITION, "user": USER}


def click_factors(
    prints: DataFrame, taps: DataFrame, iterations: int = 10
) -> DataFrame:
    """Fit a print's click rate as the product of offer, position and user factors.

    All factors start at 1. Each iteration updates offer, position and user factors in turn to
    ``(1 + clicks) / (1 + clicks expected from the other two factors)``. It scans the cached
    counts once and shuffles one row per offer and position. ``prints`` needs the payload column.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    expected_clicks = col("prints") * col("offer_factor") * col("position_factor")
    user_factor = (1 + user_sum("clicks")) / (1 + user_sum(expected_clicks))
    with cache_by_user(_count_prints_and_clicks(prints, taps)) as counts:
        fitted = counts.withColumns(
            {"position_factor": lit(1.0), "user_factor": lit(1.0)}
        )
        for _ in range(iterations):
            factors = LookupTable.of(_update_offer_position_factors(fitted))
            fitted = factors.attach_to(counts, _OFFER_POSITION_KEYS).withColumn(
                "user_factor", user_factor
            )
        return materialize(_aggregate_by_factor_level(fitted), "factors")


def _count_prints_and_clicks(prints: DataFrame, taps: DataFrame) -> DataFrame:
    """Count ``prints`` and ``clicks`` per user, offer and position."""
    position = payload_field(col(PAYLOAD), prints.schema[PAYLOAD].dataType, POSITION)
    valid_prints = drop_null_rows(
        prints.select(*EVENT_KEY, position.alias(POSITION)), *EVENT_KEY, POSITION
    )
    labelled = label_clicks(
        valid_prints, taps, nulls_match=False, hot=HotKeys.find(prints, EVENT_KEY)
    )
    return labelled.groupBy(USER, *_OFFER_POSITION_KEYS).agg(
        count("*").alias("prints"), F.sum(LABEL).alias("clicks")
    )


def _update_offer_position_factors(fitted: DataFrame) -> DataFrame:
    """Return the updated offer and position factors, one row per offer and position."""

    def compute_factor(key_column: str, other_factor: str) -> Column:
        key_window = Window.partitionBy(key_column)
        expected_clicks = F.sum(col("exposure") * col(other_factor)).over(key_window)
        return (1 + F.sum("clicks").over(key_window)) / (1 + expected_clicks)

    return (
        fitted.groupBy(*_OFFER_POSITION_KEYS)
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum(col("prints") * col("user_factor")).alias("exposure"),
            F.max("position_factor").alias("position_factor"),
        )
        .withColumn("offer_factor", compute_factor(OFFER, "position_factor"))
        .withColumn("position_factor", compute_factor(POSITION, "offer_factor"))
        .select(*_OFFER_POSITION_KEYS, "offer_factor", "position_factor")
    )


def _aggregate_by_factor_level(fitted: DataFrame) -> DataFrame:
    factor_levels = (
        record(kind=lit(kind), member=col(column), factor=col(f"{kind}_factor"))
        for kind, column in _FACTOR_COLUMNS.items()
    )
    return (
        fitted.select("prints", "clicks", inline(array(*factor_levels)))
        .groupBy("kind", "member")
        .agg(
            F.sum("prints").alias("print_count"),
            F.sum("clicks").alias("clicked_prints"),
            F.max("factor").alias("factor"),
        )
    )
