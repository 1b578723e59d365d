"""Cluster users by the distribution of their taps across offers."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from offermill.columns import OFFER, PAIR_KEY, USER
from offermill.frames import drop_null_rows
from offermill.models.vectors import sparse_vector
from offermill.operators.cooccurrence import ITEM_NO, build_catalog
from offermill.operators.skew import LookupTable
from offermill.storage.scratch import materialize


def segment_by_taps(
    taps: DataFrame, num_segments: int = 6, iterations: int = 30, seed: int = 1
) -> DataFrame:
    """Return ``tap_count``, k-means ``segment`` and centroid ``distance`` for each user with taps.

    A user's profile holds each offer's share of their taps. It has one entry per offer, so its
    size is bounded by the catalog regardless of the user's tap count.
    """
    counts = materialize(
        drop_null_rows(taps, *PAIR_KEY).groupBy(*PAIR_KEY).count(), "tap-counts"
    )
    catalog = build_catalog(counts, OFFER)
    shares = transform("entries.count", lambda count: count / col("tap_count"))
    profiles = materialize(
        catalog.attach_to(counts, [OFFER])
        .groupBy(USER)
        .agg(
            F.sum("count").alias("tap_count"),
            sort_array(collect_list(struct(ITEM_NO, "count"))).alias("entries"),
        )
        .select(
            USER,
            "tap_count",
            col(f"entries.{ITEM_NO}").alias(ITEM_NO),
            shares.alias("share"),
        )
        .withColumn(
            "features", sparse_vector(catalog.row_count, col(ITEM_NO), col("share"))
        )
        # Seeded k-means initialization is only reproducible with a deterministic row order.
        .sortWithinPartitions(USER),
        "profiles",
    )
    if catalog.row_count == 0:
        return _with_centroid_distances(profiles.withColumn("segment", lit(0)))
    kmeans = KMeans(
        k=num_segments, maxIter=iterations, seed=seed, predictionCol="segment"
    )
    return _with_centroid_distances(kmeans.fit(profiles).transform(profiles))


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute distances to centroids of the final assignments, not those of the last iteration."""
    entries = assignments.select(
        USER, "tap_count", "segment", inline(arrays_zip(ITEM_NO, "share"))
    )
    segment_window = Window.partitionBy("segment")
    share, centroid = col("share"), col("centre")
    # Each profile sums to 1, so a segment's shares sum to its user count.
    centroids = LookupTable.of(
        entries.groupBy("segment", ITEM_NO)
        .agg(F.sum(share).alias("share"))
        .select(
            "segment",
            ITEM_NO,
            (share / F.round(F.sum(share).over(segment_window))).alias("centre"),
        )
        .withColumn("squared_length", F.sum(centroid * centroid).over(segment_window))
    )
    tapped_sq_dist = F.sum((share - centroid) * (share - centroid))
    untapped_sq_dist = greatest(
        F.max("squared_length") - F.sum(centroid * centroid), lit(0.0)
    )
    return (
        centroids.attach_to(entries, ["segment", ITEM_NO])
        .groupBy(USER, "tap_count", "segment")
        .agg(sqrt(tapped_sq_dist + untapped_sq_dist).alias("distance"))
    )
