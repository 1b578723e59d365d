"""Approximate distinct counts, reach and audience overlap using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from offermill.columns import DAY, EVENT_KEY, OFFER, PAIR_KEY, TIME, USER
from offermill.frames import aggregate_to_rows, block_filter_pushdown, drop_null_rows
from offermill.functions.values import all_of, null_to_zero
from offermill.operators.cooccurrence import (
    ITEM_NO,
    generate_item_pairs,
    add_item_details,
)
from offermill.operators.ordered import add_row_numbers
from offermill.operators.skew import LookupTable
from offermill.sketches.merging import group_by_input_partition
from offermill.windows import Windows

# A sketch has 2**PRECISION one-byte registers, for a standard error of 0.6%.
PRECISION = 15


def log_cardinalities(events: DataFrame) -> DataFrame:
    """Estimate a canonical log's distinct ``users``, ``offers``, ``pairs`` and ``events``.

    Nulls are ignored, except in the ``events`` count, which treats null as a distinct value.
    """
    hashes = {
        "users": _hash_if_not_null(USER),
        "offers": _hash_if_not_null(OFFER),
        "pairs": _hash_if_not_null(*PAIR_KEY),
        # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
        "events": xxhash64(*EVENT_KEY, *(isnull(key) for key in EVENT_KEY)),
    }
    sketches = (
        hll_sketch_agg(hash_col, PRECISION).alias(name)
        for name, hash_col in hashes.items()
    )
    partial_sketches = group_by_input_partition(
        block_filter_pushdown(events, OFFER)
    ).agg(count("*").alias("rows"), *sketches)
    return aggregate_to_rows(
        partial_sketches,
        (
            {
                "measure": lit(name),
                "row_count": null_to_zero(F.sum("rows")),
                "estimate": hll_sketch_estimate(hll_union_agg(name)),
            }
            for name in hashes
        ),
    )


def estimate_offer_reach(prints: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Estimate distinct users per offer for each day and its recent and history windows.

    The log is scanned once into daily sketches, which are merged over rolling windows per offer.
    """
    daily_sketches = (
        drop_null_rows(prints, *EVENT_KEY)
        .groupBy(OFFER, to_date(TIME).alias(DAY))
        .agg(count("*").alias("print_count"), _audience_sketch())
    )
    offer_window = Window.partitionBy(OFFER).orderBy(unix_date(DAY))

    def estimate_users_between(start_offset: int, end_offset: int) -> Column:
        if start_offset > end_offset:
            return lit(0).cast("bigint")
        merged_sketch = hll_union_agg("audience").over(
            offer_window.rangeBetween(start_offset, end_offset)
        )
        return null_to_zero(hll_sketch_estimate(merged_sketch))

    return daily_sketches.select(
        OFFER,
        DAY,
        "print_count",
        hll_sketch_estimate("audience").alias("day_users"),
        estimate_users_between(-windows.recent_days, 0).alias("recent_users"),
        estimate_users_between(-windows.lookback_days, -windows.recent_days - 1).alias(
            "history_users"
        ),
    )


def estimate_audience_overlap(prints: DataFrame) -> DataFrame:
    """Estimate the audience union, intersection and Jaccard index for each pair of offers.

    The log is reduced to one sketch per offer, so after one scan the cost scales with output size.
    """
    partial_sketches = group_by_input_partition(
        drop_null_rows(prints, *PAIR_KEY), OFFER
    ).agg(_audience_sketch())
    audiences = partial_sketches.groupBy(OFFER).agg(
        hll_union_agg("audience").alias("audience")
    )
    offers = LookupTable.of(
        add_row_numbers(audiences, OFFER, ITEM_NO), usual_row_bytes=1 << PRECISION
    )
    pairs = add_item_details(
        generate_item_pairs(prints.sparkSession, offers.row_count),
        offers,
        offer=col(OFFER),
        audience=col("audience"),
        users=hll_sketch_estimate("audience"),
    )
    union_size = hll_sketch_estimate(hll_union("audience_a", "audience_b"))
    intersection_size = greatest(
        col("users_a") + col("users_b") - col("union_users"), lit(0)
    )
    return pairs.withColumn(
        "union_users", greatest(union_size, "users_a", "users_b")
    ).select(
        "offer_a",
        "offer_b",
        "union_users",
        intersection_size.alias("shared_users"),
        (intersection_size / col("union_users")).alias("jaccard"),
    )


def _hash_if_not_null(*columns: str) -> Column:
    return when(all_of(isnotnull(column) for column in columns), xxhash64(*columns))


def _audience_sketch() -> Column:
    """Build an HLL sketch of user IDs, hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(USER), PRECISION).alias("audience")
