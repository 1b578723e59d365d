"""Range-partition documents into equal-size shards by histogram sort (Kale and Krishnan, 1993).

Boundaries are computed on a narrow table of keys and byte sizes. Each pass counts the exact bytes
below a set of probe keys, and the next pass refines the probes where a boundary is still outside
its tolerance. The documents are then shuffled once. The same passes split each shard into
partitions (the ``piece`` column), so its rows can be sorted and numbered by many tasks in parallel.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from offermill.frames import get_shuffle_partitions
from offermill.functions.values import named
from offermill.llm.tables import stored_with_total, text_or_empty

_PROBES_PER_BOUNDARY = 32
_PIECE_TOLERANCE = 0.25
_ID_MASK = (1 << 24) - 1


class _Histogram(NamedTuple):
    """Non-empty key buckets between probes, with cumulative totals before each and overall."""

    lowest: list[int]
    highest: list[int]
    bytes_below: np.ndarray
    rows_below: np.ndarray


def document_size() -> Column:
    """Return the text size in UTF-8 bytes, plus one for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def content_order() -> Column:
    """Return a deterministic pseudo-random sort key that keeps identical texts adjacent.

    The low bits come from the document ID, so a boundary can split a large group of duplicates.
    """
    text_hash = xxhash64(text_or_empty())
    id_hash = xxhash64("doc_id")
    return text_hash.bitwiseAND(~_ID_MASK) + id_hash.bitwiseAND(_ID_MASK)


def assign_shards(
    documents: DataFrame,
    shards: int = 8,
    order: Column | None = None,
    tolerance: float = 0.002,
    partition_bytes: int = 1 << 30,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing existing columns with those names.

    Shards are contiguous ranges of the integer sort key ``order`` (default: `content_order`), with
    nulls first. ``slot`` is a row's zero-based position in its shard. Each boundary deviates from
    its target by at most ``tolerance``, a fraction of the shard size in bytes. Rows with the same
    key are never split, so if one text or duplicated row exceeds the tolerance, the boundary snaps
    to its nearest edge and shards may be empty.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("there must be a shard, and the tolerance cannot be negative")
    spark = documents.sparkSession
    order = content_order() if order is None else order.cast("long")
    keyed_df = documents.select(
        struct(*map(named, documents.drop("size", "shard", "slot").columns)).alias(
            "row"
        ),
        coalesce(order, lit(-(1 << 63))).alias("key"),
        document_size().alias("size"),
    )
    sizes, total_bytes = stored_with_total(
        keyed_df.select("key", "size"), "sizes", col("size")
    )
    partitions_per_shard = -(
        -max(get_shuffle_partitions(spark), total_bytes // partition_bytes) // shards
    )
    partition_ids = np.arange(shards * partitions_per_shard)
    tolerance_bytes = (
        np.where(
            partition_ids % partitions_per_shard,
            _PIECE_TOLERANCE / partitions_per_shard,
            tolerance,
        )
        * total_bytes
        / shards
    )
    histogram, split_indices = _refine_histogram(
        sizes, partition_ids * (total_bytes / len(partition_ids)), tolerance_bytes
    )

    row_offsets = histogram.rows_below[split_indices]
    layout = pa.table(
        {
            "piece": partition_ids.astype(np.int32),
            "shard": (partition_ids // partitions_per_shard).astype(np.int32),
            "first_slot": row_offsets
            - row_offsets[partition_ids - partition_ids % partitions_per_shard],
        }
    )
    splitters = [
        histogram.lowest[i] for i in split_indices[1:] if i < len(histogram.lowest)
    ]
    row_index = (
        row_number().over(Window.partitionBy("piece").orderBy("key", "row.doc_id")) - 1
    )
    return (
        keyed_df.withColumn("piece", _range_index(splitters))
        .repartitionById(len(partition_ids), "piece")
        .join(broadcast(spark.createDataFrame(layout)), "piece", "left")
        .select("row.*", "size", "shard", (col("first_slot") + row_index).alias("slot"))
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to a new folder, one file per partition, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _refine_histogram(
    sizes: DataFrame, targets: np.ndarray, tolerance_bytes: np.ndarray
) -> tuple[_Histogram, np.ndarray]:
    """Return a histogram with an edge near each target byte offset, and those edges' indices."""
    probes: set[int] = set()
    while True:
        histogram = _build_histogram(sizes, sorted(probes))
        if not histogram.lowest:
            return histogram, np.zeros(len(targets), np.int64)
        offsets = histogram.bytes_below
        buckets = np.searchsorted(offsets, targets, "right") - 1
        split_indices = buckets + (
            offsets[buckets + 1] - targets < targets - offsets[buckets]
        )
        buckets_to_refine = {
            bucket
            for bucket in buckets[
                np.abs(offsets[split_indices] - targets) > tolerance_bytes
            ].tolist()
            if histogram.lowest[bucket] < histogram.highest[bucket]
        }
        if not buckets_to_refine:
            return histogram, split_indices
        probes = {
            edge for bucket in buckets for edge in histogram.lowest[bucket : bucket + 2]
        }
        for bucket in buckets_to_refine:
            low = histogram.lowest[bucket]
            high = histogram.highest[bucket]
            probes.update(
                range(high, low, -max((high - low) // _PROBES_PER_BOUNDARY, 1))
            )


def _build_histogram(sizes: DataFrame, probes: list[int]) -> _Histogram:
    bucket_stats = (
        sizes.groupBy(_range_index(probes).alias("range"))
        .agg(
            F.min("key").alias("lowest"),
            F.max("key").alias("highest"),
            F.sum("size").alias("bytes"),
            count("*").alias("rows"),
        )
        .toArrow()
        .sort_by("range")
        .to_pydict()
    )
    prefix_sums = (np.cumsum([0, *bucket_stats[name]]) for name in ("bytes", "rows"))
    return _Histogram(bucket_stats["lowest"], bucket_stats["highest"], *prefix_sums)


def _range_index(edges: list[int]) -> Column:
    """Return a row's bucket index: the number of sorted ``edges`` at or below its ``key``."""
    sorted_edges = np.array(edges, np.int64)

    @arrow_udf("int")
    def bucketize(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(sorted_edges, keys.to_numpy(), "right").astype(np.int32)
        )

    return bucketize("key") if edges else lit(0)
