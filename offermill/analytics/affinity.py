"""Offer affinity: audience overlap between offers, compared with the overlap expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from offermill.columns import OFFER, PAIR_KEY, USER
from offermill.frames import drop_null_rows
from offermill.operators.cooccurrence import (
    build_catalog,
    count_cooccurrences,
    add_item_details,
    build_basket_bitmasks,
)
from offermill.operators.skew import LookupTable
from offermill.storage.scratch import materialize


def build_audience_catalog(user_offers_df: DataFrame) -> LookupTable:
    """Index offers and count their ``users``. The input must have one row per user and offer."""
    return build_catalog(user_offers_df, OFFER, count("*").alias("users"))


def compute_audience_overlap(
    user_offers_df: DataFrame, catalog: LookupTable
) -> DataFrame:
    """Return both audience sizes and ``shared_users`` for each ordered offer pair sharing a user.

    Self-pairs are included.
    """
    offer_mask = col("offers")
    bitmasks_df = build_basket_bitmasks(
        catalog.attach_to(user_offers_df, [OFFER]), [USER], {"offers": lit(True)}
    )
    pairs_df = count_cooccurrences(
        bitmasks_df, [USER], offer_mask, offer_mask, catalog.row_count
    )
    enriched_df = add_item_details(
        pairs_df, catalog, offer=col(OFFER), users=col("users")
    )
    return enriched_df.withColumnRenamed("baskets", "shared_users")


def compute_offer_affinity(events_df: DataFrame) -> DataFrame:
    """Compute the exact overlap, Jaccard index and lift for each offer pair sharing a user."""
    user_offers_df = materialize(
        drop_null_rows(events_df.select(*PAIR_KEY), *PAIR_KEY).distinct(), "links"
    )
    total_users = user_offers_df.select(USER).distinct().count()
    shared_users = col("shared_users")
    users_a = col("users_a")
    users_b = col("users_b")
    pairs_df = compute_audience_overlap(
        user_offers_df, build_audience_catalog(user_offers_df)
    )
    return pairs_df.where(col("left_no") < col("right_no")).select(
        "offer_a",
        "offer_b",
        users_a,
        users_b,
        shared_users,
        (shared_users / (users_a + users_b - shared_users)).alias("jaccard"),
        (shared_users * float(total_users) / (users_a.cast("double") * users_b)).alias(
            "lift"
        ),
    )
