"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from offermill.columns import DATASET_COLUMNS
from offermill.plans.expected_sql import RAW_DATASET
from offermill.sketches import expected_sql, queries
from offermill.sketches.distinct import estimate_audience_overlap, log_cardinalities
from offermill.sketches.frequent import find_heavy_hitters
from tests.support import fetch_sql_rows


@pytest.fixture(params=["medium_dir", "unruly_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(estimates_df, data_dir, sql):
    """Return (estimated, exact) pairs keyed on the first two columns; the key sets must match."""
    estimated, exact = (
        {row[:2]: row[2:] for row in rows}
        for rows in (estimates_df.collect(), fetch_sql_rows(data_dir, sql))
    )
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def approx_estimate(expected, scale=None):
    scale = expected if scale is None else scale
    return pytest.approx(expected, abs=max(2, 0.05 * scale) if scale else 0)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.approx_log_cardinalities, expected_sql.EXACT_CARDINALITIES),
        (queries.approx_offer_reach, expected_sql.EXACT_REACH),
    ],
    ids=["cardinalities", "reach"],
)
def test_distinct_counts(spark, folder, query, sql):
    for (row_count, *estimates), (
        exact_row_count,
        *exact_counts,
    ) in pair_estimates_with_exact(query(spark, folder), folder, sql):
        assert row_count == exact_row_count
        assert estimates == [approx_estimate(count) for count in exact_counts]


def test_audience_overlap(spark, folder):
    overlap_df = queries.approx_audience_overlap(spark, folder)
    for (union, intersection, jaccard), (
        exact_union,
        exact_intersection,
    ) in pair_estimates_with_exact(overlap_df, folder, expected_sql.EXACT_OVERLAP):
        assert (union, intersection) == (
            approx_estimate(exact_union),
            approx_estimate(exact_intersection, exact_union),
        )
        assert 0 <= intersection <= union and jaccard == intersection / union


def test_heavy_hitters(spark, folder):
    estimated = {
        row[:3]: row[3:] for row in queries.approx_heavy_keys(spark, folder).collect()
    }
    exact = {
        row[:3]: row[3:]
        for row in fetch_sql_rows(folder, expected_sql.EXACT_KEY_COUNTS)
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        assert exact[key] == (pytest.approx(estimate, abs=0.0005 * total), total)
        assert exact[key][0] >= 0.001 * total


def test_feature_quantiles(spark, folder):
    dataset_rows = fetch_sql_rows(folder, RAW_DATASET)
    estimates = queries.approx_feature_quantiles(spark, folder).collect()
    assert len(estimates) == 20
    for feature, percentile, row_count, estimate in estimates:
        assert row_count == len(dataset_rows) and (estimate is None) == (row_count == 0)
        if row_count:
            values = sorted(
                round(row[DATASET_COLUMNS.index(feature)], 2) for row in dataset_rows
            )
            min_rank = bisect_left(values, round(estimate, 2)) + 1
            max_rank = bisect_right(values, round(estimate, 2))
            tolerance = 0.001 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= row_count * percentile / 100
                <= max_rank + tolerance
            )


def test_estimates_stay_within_tolerance_at_high_cardinality(spark):
    row_id = col("id")
    prints_df = spark.range(400_000, numPartitions=8).select(
        (row_id % 300_000).cast("string").alias("user_id"),
        when(row_id < 200_000, "a").otherwise("b").alias("value_prop_id"),
        lit(None).cast("timestamp_ntz").alias("timestamp"),
    )
    counts = dict(log_cardinalities(prints_df).select("measure", "estimate").collect())
    assert counts == {
        "users": approx_estimate(300_000),
        "offers": 2,
        "pairs": approx_estimate(400_000),
        "events": approx_estimate(400_000),
    }
    assert estimate_audience_overlap(prints_df).first()[2:4] == (
        approx_estimate(300_000),
        approx_estimate(100_000, 300_000),
    )
    assert sorted(
        row["value_prop_id"] for row in find_heavy_hitters(prints_df).collect()
    ) == ["a", "b"]
