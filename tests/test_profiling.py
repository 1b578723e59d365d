"""Tests for profiling, validating and comparing DataFrames that differ from the event logs."""

import logging
import math
from decimal import Decimal

import pytest

from offermill.columns import DATASET_SCHEMA
from offermill.frames import create_literal_df
from offermill.quality import profiling
from offermill.quality.comparison import (
    compare_datasets,
    compare_values,
    diff_datasets,
    compute_distribution_drift,
)
from offermill.quality.report import format_decimal, build_summary_lines
from offermill.quality.validation import check_schema, compute_validation_findings
from tests.support import assert_same_rows, at


def test_duplicate_count_ignores_map_order_and_treats_nan_as_null(spark):
    rows = [
        ({"a": 1, "b": 2}, None),
        ({"b": 2, "a": 1}, math.nan),
        ({"a": 2}, 1.0),
        (None, None),
    ]
    df = create_literal_df(spark, rows, "`odd.name` map<string,int>, copies double")
    assert_same_rows(profiling.quality_metrics(df), [(4, 2, 4, 3, 1)])


def test_maps_inside_arrays_and_structs_compare_by_content(spark):
    tag_maps = [{"a": 1, "b": 2}, {"b": 2, "a": 1}, None]
    rows = [*(([{"tags": tags}],) for tags in tag_maps), ([None],)]
    df = create_literal_df(spark, rows, "items array<struct<tags:map<string,int>>>")
    assert profiling.quality_metrics(df).first()["duplicate_rows"] == 1


def test_logical_sizes_recurse_into_arrays_maps_and_structs(spark):
    row = (["é", None, "ab"], {"k": 1}, {"flag": True, "n": None})
    df = create_literal_df(
        spark,
        [row, (None,) * 3],
        "a array<string>, m map<string,int>, s struct<flag:boolean,n:bigint>",
    )
    sizes = profiling.logical_sizes(df).select(
        "column_name", "column_bytes", "bytes_per_row"
    )
    assert_same_rows(sizes, [("a", 4, 5.0), ("m", 5, 5.0), ("s", 1, 5.0)])


def test_describe_includes_only_numeric_columns(spark):
    rows = [("x", 1, Decimal("2.5"), None), ("y", 4, None, math.nan)]
    df = create_literal_df(
        spark, rows, "name string, value smallint, `a.b` decimal(4,1), none double"
    )
    assert_same_rows(
        profiling.describe(df),
        [
            ("value", 2, 2.5, math.sqrt(4.5), 1.0, 1.75, 2.5, 3.25, 4.0),
            ("a.b", 1, 2.5, None, 2.5, 2.5, 2.5, 2.5, 2.5),
            ("none", 0, *[None] * 7),
        ],
    )
    assert profiling.describe(df.select("name")).isEmpty()


def test_feature_statistics_skip_missing_columns(spark):
    df = create_literal_df(spark, [(1, 9), (2, 9)], "tap_count_3w bigint, other int")
    assert_same_rows(
        profiling.describe_features(df),
        [("tap_count_3w", 1.5, math.sqrt(0.5), 1.0, 2.0, 1.5)],
    )


def test_every_validation_rule_detects_violations(spark):
    rows = [
        (None, None, None, None, -1, -1, -1, -0.01),
        ("", "", at("01-01"), 2, None, 0, 0, -0.004),
    ]
    findings = compute_validation_findings(
        create_literal_df(spark, rows, DATASET_SCHEMA)
    ).collect()
    assert [row["violations"] for row in findings] == [1, 1, 1, 2, 1, 1, 1, 1]
    assert {row["status"] for row in findings} == {"warn"}


def test_schema_check_warns_on_type_mismatch_and_fails_on_missing_column(spark, caplog):
    df = spark.range(1)
    assert check_schema(df, {"id": "string"}).first()["table_passes"]
    assert not check_schema(df, {"id": "int", "ID": "int"}).first()["table_passes"]
    assert [record.levelno for record in caplog.records] == [
        logging.WARNING,
        logging.ERROR,
    ]


def test_report_omits_sections_for_missing_columns(spark):
    df = create_literal_df(spark, [(1, 1), (1, 0), (2, 0)], "user_id int, clicked int")
    users_only = build_summary_lines(df.select("user_id"))
    clicks_only = build_summary_lines(df.select("clicked"))
    assert "Unique users: 2" in users_only and "CLICK STATISTICS:" not in users_only
    assert "Click rate: 33.33%" in clicks_only and "USER STATISTICS:" not in clicks_only


@pytest.mark.parametrize(
    ("number", "text"),
    [
        (0.125, "0.13"),
        (1.005, "1.01"),
        (-0.001, "0.00"),
        (1234.5, "1234.50"),
        (None, "nan"),
    ],
)
def test_report_numbers_are_rounded_half_up(number, text):
    assert format_decimal(number) == text


def test_different_numeric_types_are_compared_by_mean_but_not_by_value(spark):
    left_df = create_literal_df(spark, [(1, "a"), (3, "b")], "n bigint, key string")
    right_df = create_literal_df(spark, [(2.5, "a")], "n double, key string")
    diffs = {
        row[:2]: row["gap"] for row in compare_datasets(left_df, right_df).collect()
    }
    assert (diffs["mean", "n"], diffs["std", "n"], diffs["columns", "*"]) == (
        0.5,
        None,
        0,
    )
    assert [row[:3] for row in compare_values(left_df, right_df).collect()] == [
        ("key", 2, 1)
    ]


def test_diff_reports_removed_rows_and_ignores_floating_point_error(spark):
    common_values = ("u", None, at("01-01"), 0, 1, 0, 2)
    old_df = create_literal_df(
        spark,
        [(*common_values, 0.3), ("gone", "a", at("01-01"), 1, 2, 3, 4, 5.0)],
        DATASET_SCHEMA,
    )
    new_df = create_literal_df(spark, [(*common_values, 0.1 + 0.2)], DATASET_SCHEMA)
    assert_same_rows(
        diff_datasets(old_df, new_df),
        [("gone", "a", at("01-01"), "removed", -1, -1, -2, -3, -4, -5.0)],
    )


def test_drift_is_null_when_one_dataset_is_empty(spark):
    drift = compute_distribution_drift(spark.range(0), spark.range(3), ["id"])
    assert_same_rows(drift, [("id", 0, 3, None, 1.0, None, None)])
