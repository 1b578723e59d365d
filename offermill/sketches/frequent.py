"""Heavy hitter detection using frequent-items sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    floor,
    inline,
    instr,
    left,
    length,
    lit,
    substr,
    substring_index,
    when,
)

from offermill.columns import OFFER, PAIR_KEY, USER
from offermill.frames import drop_null_rows
from offermill.sketches.merging import group_by_input_partition

# A sketch that tracks k items overcounts by at most _ERROR_FACTOR / k of the total row count.
_ERROR_FACTOR = 3.5 * 0.75


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find the users, offers and pairs in at least ``min_share`` of a canonical log's rows.

    There are no false negatives. Counts are overestimated by at most ``max_error`` of all rows, so
    keys within that margin below ``min_share`` may also appear. Rows with a null key are ignored.
    """
    if not 0 < max_error < min_share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, got {max_error} and {min_share}"
        )
    max_items_tracked = math.ceil(_ERROR_FACTOR / max_error)
    user, offer = col(USER), col(OFFER)
    # Prefix the pair key with the user ID's length so it can be split whatever the IDs contain.
    keys = {
        "user": user,
        "offer": offer,
        "pair": concat(length(user), lit(":"), user, offer),
    }
    sketches = (
        call_function("approx_top_k_accumulate", key, lit(max_items_tracked)).alias(
            kind
        )
        for kind, key in keys.items()
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(max_items_tracked)
    )
    candidates = call_function(
        "approx_top_k_estimate", "sketch", lit(max_items_tracked)
    )
    heavy_hitters = (
        group_by_input_partition(drop_null_rows(events, *PAIR_KEY))
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(keys), "kind", "sketch")
        .groupBy("kind")
        .agg(F.sum("rows").alias("total_prints"), merged_sketch.alias("sketch"))
        .select("kind", "total_prints", inline(candidates))
        .where(col("count") >= floor(min_share * col("total_prints")))
    )
    kind, item = col("kind"), col("item")
    user_length = substring_index(item, ":", 1).try_cast("int")
    concatenated_ids = substr(item, instr(item, ":") + 1)
    pair_user = left(concatenated_ids, user_length)
    pair_offer = substr(concatenated_ids, user_length + 1)
    return heavy_hitters.select(
        kind,
        when(kind == "user", item).when(kind == "pair", pair_user).alias(USER),
        when(kind == "offer", item).when(kind == "pair", pair_offer).alias(OFFER),
        col("count").alias("estimate"),
        "total_prints",
    )
