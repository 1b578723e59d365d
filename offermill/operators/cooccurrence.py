"""Count item co-occurrences across baskets without enumerating each basket's item pairs.

Items are indexed, and each basket is encoded as one 64-bit mask per block of 64 items. Each item
then adds the bits of its basket's mask to 64 counters, which are aggregated map-side.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    when,
)

from offermill.operators.ordered import add_row_numbers
from offermill.operators.skew import HotKeys, LookupTable

ITEM_NO = "item_no"
BLOCK_ITEMS = 64


def build_catalog(df: DataFrame, item_col: str, *aggregates: Column) -> LookupTable:
    """Build a lookup of distinct items with ``aggregates`` and a sorted, zero-based ``item_no``."""
    items = (
        df.groupBy(item_col).agg(*aggregates)
        if aggregates
        else df.select(item_col).distinct()
    )
    return LookupTable.of(add_row_numbers(items, item_col, ITEM_NO))


def generate_item_pairs(spark: SparkSession, item_count: int) -> DataFrame:
    """Generate all item pairs with ``left_no < right_no``, for results that need a row per pair."""
    lower_indices = explode(sequence(lit(0), col("id") - 1))
    items = spark.range(1, max(item_count, 1))
    return items.select(lower_indices.alias("left_no"), col("id").alias("right_no"))


def add_item_details(
    pairs: DataFrame, catalog: LookupTable, **details: Column
) -> DataFrame:
    """Add catalog ``details`` to pairs, suffixed ``_a`` for the left item, ``_b`` for the right."""
    for join_key, suffix in (("left_no", "a"), ("right_no", "b")):
        columns = (expr.alias(f"{name}_{suffix}") for name, expr in details.items())
        items = catalog.select(col(ITEM_NO).alias(join_key), *columns)
        # An item is in at most one pair per other item, however often it occurs in the logs.
        pairs = items.attach_to(pairs, [join_key], hot=HotKeys())
    return pairs


def build_basket_bitmasks(
    df: DataFrame, basket_keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Aggregate rows with an ``item_no`` to one row per basket and ``block`` of items.

    Each entry in ``conditions`` becomes a bitmask of the items with a matching row. Duplicates
    are combined before the shuffle, so a high-volume basket costs no more than one containing
    every item.
    """
    item_bit = F.expr(f"shiftleft(1L, cast({ITEM_NO} % {BLOCK_ITEMS} AS int))")
    block = F.expr(f"{ITEM_NO} div {BLOCK_ITEMS}").alias("block")
    masks = (
        bit_or(when(condition, item_bit).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return df.groupBy(*basket_keys, block).agg(*masks)


def count_cooccurrences(
    bitmasks: DataFrame,
    basket_keys: Sequence[str],
    left_mask: Column,
    right_mask: Column,
    item_count: int,
) -> DataFrame:
    """Count baskets with item ``left_no`` in ``left_mask`` and ``right_no`` in ``right_mask``.

    ``bitmasks`` comes from `build_basket_bitmasks`. The count column is ``baskets``; pairs that
    never co-occur are omitted.
    """
    left_columns = (col("block").alias("left_block"), left_mask.alias("left_mask"))
    right_columns = (col("block").alias("right_block"), right_mask.alias("right_mask"))
    if item_count <= BLOCK_ITEMS:
        block_pairs = bitmasks.select(*left_columns, *right_columns)
    else:
        left_df = bitmasks.select(*basket_keys, *left_columns)
        right_df = bitmasks.select(*basket_keys, *right_columns)
        # The self-join fans out for baskets that span many blocks, so repartition the result.
        block_pairs = left_df.join(right_df, list(basket_keys)).repartition(
            *basket_keys, "left_block"
        )

    mask_width = max(1, min(item_count, BLOCK_ITEMS))
    bit_positions = explode(sequence(lit(0), lit(mask_width - 1)))
    counters = (
        F.sum(bit_get("right_mask", lit(position))) for position in range(mask_width)
    )
    return (
        block_pairs.where((col("left_mask") != 0) & (col("right_mask") != 0))
        .withColumn("place", bit_positions)
        .where(bit_get("left_mask", "place") == 1)
        .groupBy(_item_no("left_block").alias("left_no"), "right_block")
        .agg(array(*counters).alias("counters"))
        .select(
            "left_no", "right_block", posexplode("counters").alias("place", "baskets")
        )
        .where(col("baskets") > 0)
        .select("left_no", _item_no("right_block").alias("right_no"), "baskets")
    )


def _item_no(block_col: str) -> Column:
    return col(block_col) * BLOCK_ITEMS + col("place")
