"""Check generic operators against brute-force results and verify partition balance under skew."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from offermill.columns import EVENT_SCHEMA
from offermill.frames import create_literal_df
from offermill.operators import ordered
from offermill.operators.asof import add_nearest_event_times
from offermill.operators.cooccurrence import count_cooccurrences, build_basket_bitmasks
from offermill.operators.skew import (
    BROADCAST_ROWS,
    HotKeys,
    LookupTable,
    lookup_join,
    prefilter_by_batch_keys,
    repeat_rows,
    with_salt,
)
from tests.support import assert_same_rows, get_physical_plan, session_settings


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, as_if_large, nulls_match, keep_unmatched
):
    keys = ["hot"] * 90 + [None] * 60 + ["hot but absent"] * 30 + ["cold", "absent"]
    values = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    df = create_literal_df(spark, enumerate(keys), "id int, key string")
    assert len(HotKeys.find(df, ["key"]).hashes) == 3
    lookup_df = create_literal_df(spark, values.items(), "key string, value int")
    joined_df = lookup_join(
        df, lookup_df, ["key"], nulls_match=nulls_match, keep_unmatched=keep_unmatched
    )
    expected = [
        (row_id, key, values.get(key) if key or nulls_match else None)
        for row_id, key in enumerate(keys)
    ]
    assert_same_rows(joined_df, [row for row in expected if keep_unmatched or row[2]])


def test_salted_join_distributes_duplicates_from_single_partition(spark, as_if_large):
    df = spark.range(0, 6400, numPartitions=1).select((col("id") < 0).alias("key"))
    lookup_df = create_literal_df(spark, [(False, 1)], "key boolean, value int")
    assert largest_task_share(lookup_join(df, lookup_df, ["key"], hot=HotKeys())) == 1
    assert largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.4


def test_salting_is_deterministic_when_retry_reorders_rows(spark):
    rows = [
        ("a", None, {"k": 1}),
        (None, "a", {"k": 1}),
        ("a", None, {"k": 2}),
        ("b", "b", None),
    ] * 9

    def make_salted_df(input_rows):
        df = create_literal_df(
            spark, input_rows, "x string, y string, z map<string,int>"
        ).coalesce(1)
        return with_salt(df, "salt", col("z").isNotNull()).repartition("salt")

    assert_same_rows(
        *(
            make_salted_df(input_rows).withColumn("z", col("z.k"))
            for input_rows in (rows, rows[::-1])
        )
    )


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_large):
    df = create_literal_df(spark, [(1,)] * 640, "key int")
    lookup_df = create_literal_df(spark, [(1, "x")], "key bigint, value string")
    joined_df = lookup_join(df, lookup_df, ["key"], hot=HotKeys.find(df, ["key"]))
    assert_same_rows(joined_df, [(1, "x")] * 640)
    assert largest_task_share(joined_df) < 0.5


def test_hot_key_detection_scales_with_shuffle_partitions_without_cap(
    spark, as_if_large
):
    df = spark.range(90_000).select((col("id") % 3000).alias("key"))
    assert not HotKeys.find(df, ["key"])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert len(HotKeys.find(df, ["key"]).hashes) == 3000


def test_wide_lookup_size_is_checked_before_collecting(spark):
    def make_lookup(width):
        return LookupTable.of(
            spark.range(40).withColumn("text", repeat(lit("x"), width))
        )

    assert not make_lookup(1 << 20).is_small
    assert make_lookup(1 << 14).is_small and "FileScan" in get_physical_plan(
        make_lookup(1 << 14).rows
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, as_if_large, limit, is_broadcast
):
    with session_settings(spark, {BROADCAST_ROWS: str(limit)}):
        lookup = LookupTable.of(spark.range(10).withColumn("twice", 2 * col("id")))
    joined_df = lookup.attach_to(spark.range(9, 11), ["id"])
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, [(9, 18), (10, None)])


def test_broadcast_prefilter_applies_only_to_small_batches(spark):
    stored_df = spark.range(-5, 5)
    assert_same_rows(
        prefilter_by_batch_keys(stored_df, spark.range(3, 9), ["id"]), [(3,), (4,)]
    )
    assert prefilter_by_batch_keys(stored_df, spark.range(10**7), ["id"]) is stored_df


def test_repeat_rows_distributes_large_counts_across_partitions(spark, as_if_large):
    counts = {"huge": 1001, "one": 1, "none": 0}
    expanded_df = repeat_rows(
        create_literal_df(spark, counts.items(), "key string, n bigint"), "n", ["key"]
    )
    assert Counter(key for (key,) in expanded_df.collect()) == Counter(counts)
    assert largest_task_share(expanded_df) < 0.4


def test_repeat_rows_avoids_shuffle_for_small_counts(spark):
    counts_df = spark.range(0, 100, numPartitions=1).withColumn("n", col("id") % 3)
    assert largest_task_share(repeat_rows(counts_df, "n", ["id"])) == 1


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_across_time_buckets(spark, as_if_large, forward):
    rng = random.Random(2)
    tolerance = timedelta(minutes=400)

    def make_event(minute_offsets):
        timestamp = rng.choice(
            [None]
            + [datetime(2024, 1, 1) + timedelta(minutes=rng.choice(minute_offsets))] * 9
        )
        return rng.choice(["hot"] * 30 + ["cold", None]), "a", timestamp

    rows = [make_event([500] * 1000 + list(range(1000))) for _ in range(400)]
    events = [make_event([100, 500, 900]) for _ in range(12)] + [
        (None, "a", datetime(2024, 1, 1, 8, 20))
    ]

    def find_nearest_time(user, offer, timestamp):
        if user is None or timestamp is None:
            return None
        start, end = (
            (timestamp, timestamp + tolerance)
            if forward
            else (timestamp - tolerance, timestamp)
        )
        candidates = [
            ts
            for event_user, _, ts in events
            if event_user == user and ts and start <= ts <= end
        ]
        return (min if forward else max)(candidates, default=None)

    sources = {"nearest": create_literal_df(spark, events, EVENT_SCHEMA)}
    result_df = add_nearest_event_times(
        create_literal_df(spark, rows, EVENT_SCHEMA),
        sources,
        tolerance,
        forward=forward,
    )
    assert_same_rows(result_df, [(*row, find_nearest_time(*row)) for row in rows])


def test_quantiles_and_auc_are_exact_across_range_partitions(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (1e9 + rng.choice([0, rng.random()]), rng.random() < 0.3) for _ in range(301)
    ]
    df = create_literal_df(spark, rows, "x double, hit boolean")
    probabilities = [0, 0.013, 0.5, 0.777, 1]
    distribution = ordered.compute_distributions(
        df, {"x": col("x")}, {"yes": col("hit"), "no": ~col("hit")}
    )
    *quantiles, auc = distribution.agg(
        *map(ordered.quantile, probabilities), ordered.auc("yes", "no")
    ).first()
    pos_neg_pairs = product(
        (x for x, label in rows if label), (x for x, label in rows if not label)
    )
    assert quantiles == pytest.approx(
        np.quantile([x for x, _ in rows], probabilities), abs=1e-6
    )
    assert auc == pytest.approx(
        np.mean([(pos > neg) + (pos == neg) / 2 for pos, neg in pos_neg_pairs])
    )


def test_rows_are_numbered_in_byte_order_without_gaps(spark, as_if_large):
    names = ["", "B", "a", "～", "🎁", *map(str, range(40))]
    numbered_df = ordered.add_row_numbers(
        create_literal_df(spark, zip(names), "name string"), "name", "no"
    )
    assert_same_rows(
        numbered_df.select("no", "name"), enumerate(sorted(names, key=str.encode))
    )


@pytest.mark.parametrize("items", [64, 150])
def test_cooccurrence_counts_match_brute_force(spark, items):
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(items)) for _ in range(500)]
    rows += [(0, item) for item in range(items)] * 3
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    expected = Counter(
        pair for itemset in baskets.values() for pair in product(itemset, itemset)
    )
    df = create_literal_df(spark, rows, "basket int, item_no bigint")
    bitmasks_df = build_basket_bitmasks(df, ["basket"], {"held": lit(True)})
    counts_df = count_cooccurrences(
        bitmasks_df, ["basket"], col("held"), col("held"), items
    )
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])
