"""Offer recommendations using item-based collaborative filtering on taps and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log1p,
    map_from_entries,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from offermill.analytics.affinity import (
    build_audience_catalog,
    compute_audience_overlap,
)
from offermill.analytics.ranking import RANK
from offermill.columns import OFFER, PAIR_KEY, USER
from offermill.frames import (
    rank_within_group,
    record,
    get_shuffle_partitions,
    union_all,
    drop_null_rows,
)
from offermill.functions.values import null_to_zero
from offermill.logs import EventLogs, stack_logs
from offermill.operators.cooccurrence import BLOCK_ITEMS, ITEM_NO
from offermill.operators.skew import LookupTable
from offermill.storage.scratch import materialize
from offermill.windows import Windows

_EXCLUDED_SCORE = float("-inf")


def recommend(logs: EventLogs, windows: Windows = Windows(), top: int = 5) -> DataFrame:
    """Return the ``top`` untried offers for each user who tapped or paid before the recent window.

    Offers are compared by the cosine similarity of their audiences. A candidate's score sums its
    similarity to each offer the user interacted with, weighted by ``log1p`` of the event count.
    All candidates are scored, one catalog block at a time, and only each block's top candidates
    are exploded into rows.
    """
    windows = windows.anchored(logs.prints)
    events = stack_logs({"taps": logs.taps, "pays": logs.pays}).where(windows.past())
    weight = log1p(count("*")).alias("weight")
    interactions = materialize(
        drop_null_rows(events, *PAIR_KEY).groupBy(*PAIR_KEY).agg(weight), "links"
    )
    catalog = build_audience_catalog(interactions)
    block_size = max(1, min(catalog.row_count, BLOCK_ITEMS))

    # Repartition the narrow rows by user first, to avoid shuffling a block of scores per row.
    by_user = interactions.repartition(get_shuffle_partitions(logs.spark), USER)
    contributions = _build_similarity_blocks(
        interactions, catalog, block_size
    ).attach_to(by_user, [OFFER])
    if catalog.row_count > BLOCK_ITEMS:
        contributions = union_all(
            [contributions, _get_fallback_blocks(interactions, top)]
        )
    scores = (
        null_to_zero(F.sum(col("weight") * col("similarities")[index]))
        for index in range(block_size)
    )
    blocks = contributions.groupBy(USER, "block").agg(array(*scores).alias("scores"))

    candidates = F.filter(
        transform(
            "scores",
            lambda score, index: record(
                shortfall=-score,
                item_no=col("block") * BLOCK_ITEMS + index,
                score=score,
            ),
        ),
        lambda offer: (offer["score"] > _EXCLUDED_SCORE)
        & (offer[ITEM_NO] < catalog.row_count),
    )
    top_per_block = blocks.select(USER, inline(F.slice(sort_array(candidates), 1, top)))
    ranked = rank_within_group(
        top_per_block, [USER], [desc("score"), asc(ITEM_NO)], RANK, top
    )
    recommendations = catalog.select(ITEM_NO, OFFER).attach_to(ranked, [ITEM_NO])
    return recommendations.select(USER, RANK, OFFER, "score")


def _build_similarity_blocks(
    interactions: DataFrame, catalog: LookupTable, block_size: int
) -> LookupTable:
    """Build a dense array of cosine similarities for each offer and catalog block.

    Self-similarity is set to negative infinity to exclude offers a user already interacted with.
    """
    cosine = col("shared_users") / sqrt(col("users_a").cast("double") * col("users_b"))
    similarity = when(col("left_no") == col("right_no"), _EXCLUDED_SCORE).otherwise(
        cosine
    )
    similarity_by_index = map_from_entries(
        collect_list(struct(col("right_no") % BLOCK_ITEMS, similarity))
    )
    indices = sequence(lit(0).cast("bigint"), lit(block_size - 1))
    dense = transform(
        indices, lambda index: null_to_zero(try_element_at("by_place", index))
    )
    return LookupTable.of(
        compute_audience_overlap(interactions, catalog)
        .groupBy(
            col("offer_a").alias(OFFER),
            floor(col("right_no") / BLOCK_ITEMS).alias("block"),
        )
        .agg(similarity_by_index.alias("by_place"))
        .select(OFFER, "block", dense.alias("similarities")),
        usual_row_bytes=8 * block_size,
    )


def _get_fallback_blocks(interactions: DataFrame, top: int) -> DataFrame:
    """Return enough leading catalog blocks per user to contain ``top`` untried offers.

    Offers with no similarity to a user's history score 0 and are ordered by name, so any that
    can be recommended are in these blocks.
    """
    last_block = floor((col("count") + top) / BLOCK_ITEMS)
    offer_counts = interactions.groupBy(USER).count()
    return offer_counts.select(
        USER, explode(sequence(lit(0), last_block)).alias("block")
    )
