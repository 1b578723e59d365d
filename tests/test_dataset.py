"""Tests for training dataset logic on hand-written rows, and for its physical plan."""

import logging
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from offermill import (
    Feature,
    MissingColumnError,
    Windows,
    add_history,
    build_dataset,
    canonical_log,
)
from offermill.columns import AMOUNT, FEATURES, LABEL, OFFER, PAIR_KEY
from offermill.frames import create_literal_df
from offermill.operators.activity import (
    build_multi_key_history,
    build_multi_window_history,
    build_rolling_history,
)
from offermill.operators.history import features_from_config
from offermill.plans.dataset import enrich_recent_prints
from offermill.sources.folder import load_feed
from tests.support import assert_same_rows, at, make_log, make_logs, get_physical_plan

# With an end date of 01-30, the recent window is [01-23, 01-30] and history is [01-09, 01-23).
PRINTS = [
    *(
        ("u1", "a", day)
        for day in ("01-08", "01-09", "01-22", "01-23", "01-30", "01-30")
    ),
    ("u2", "b", "01-25"),
    ("u3", None, "01-10"),
    ("u3", None, "01-26"),
    ("u4", "a", None),
]
TAPS = [
    *(("u1", "a", day) for day in ("01-09", "01-09", "01-30", "01-30")),
    ("u2", "b", "01-31"),
    ("u3", None, "01-26"),
]
PAYS = [
    ("u1", "a", "01-08", 1000.0),
    ("u1", "a", "01-09", 10.5),
    ("u1", "a", "01-15", None),
    ("u1", "a", "01-22", 4.25),
    ("u1", "a", "01-23", 500.0),
    ("u9", "z", "01-15", 7.0),
]
DATASET = [
    ("u1", "a", at("01-23"), 0, 2, 2, 3, 14.75),
    ("u1", "a", at("01-30"), 1, 2, 2, 3, 14.75),
    ("u1", "a", at("01-30"), 1, 2, 2, 3, 14.75),
    ("u2", "b", at("01-25"), 0, 0, 0, 0, 0.0),
    ("u3", None, at("01-26"), 1, 0, 0, 0, 0.0),
]


@pytest.fixture
def logs(spark):
    return make_logs(spark, PRINTS, TAPS, PAYS)


def test_handles_window_boundaries_duplicates_and_null_keys(logs):
    assert_same_rows(build_dataset(logs), DATASET)


def test_null_safe_join_can_be_disabled(logs):
    assert (
        build_dataset(logs, nulls_match=False).where(col(OFFER).isNull()).first()[LABEL]
        == 0
    )


def test_labels_are_unaffected_by_duplicate_taps_and_repartitioning(logs):
    dup_logs = logs._replace(taps=logs.taps.union(logs.taps)).map(
        lambda df: df.repartition(5)
    )
    assert_same_rows(
        build_dataset(dup_logs).drop(*FEATURES), [row[:4] for row in DATASET]
    )


def test_recent_events_set_labels_but_are_excluded_from_history(spark):
    prints = [
        ("u1", "a", "05-09"),
        ("u2", "b", "05-08"),
        ("u1", "a", "05-07"),
        ("u3", "c", "05-06"),
    ]
    logs = make_logs(spark, prints, prints[:2], [("u1", "a", "05-05", 100.0)])
    expected = [
        (user, offer, at(day), int(day >= "05-08"), 0, 0, 0, 0.0)
        for user, offer, day in prints
    ]
    assert_same_rows(build_dataset(logs), expected)


def test_ignores_taps_and_pays_after_latest_print(spark):
    logs = make_logs(
        spark,
        [("u", "a", "05-01")],
        [("u", "a", "05-01 00:00:00.000001")],
        [("u", "a", "06-01", 9.0)],
    )
    assert_same_rows(build_dataset(logs), [("u", "a", at("05-01"), 0, 0, 0, 0, 0.0)])


def test_window_end_and_lengths_are_configurable(logs):
    dataset = build_dataset(logs, Windows("2024-01-23", recent_days=0, lookback_days=1))
    assert_same_rows(dataset, [("u1", "a", at("01-23"), 0, 1, 0, 1, 4.25)])


def test_rejects_lookback_shorter_than_recent_window():
    with pytest.raises(ValueError, match="window lengths"):
        Windows(recent_days=8, lookback_days=7)


def test_preserves_extra_print_columns_and_their_nulls(logs):
    with_note = logs._replace(
        prints=logs.prints.withColumn("note", lit(None).cast("int"))
    )
    assert_same_rows(
        enrich_recent_prints(with_note).select("note"), [(None,)] * len(DATASET)
    )


def test_plan_pushes_down_date_filters_parses_once_and_avoids_python_udfs(
    spark, small_dir
):
    dataset = build_dataset(load_feed(spark, small_dir), Windows("2024-03-17"))
    plan = get_physical_plan(dataset)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 5
    assert all(
        "GreaterThanOrEqual(" in scan and "landed_on" not in scan for scan in scans
    )
    assert plan.count("regexp_extract_all") == 4
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


@pytest.mark.parametrize(
    ("columns", "values", "offer"),
    [
        ("value_prop_id string, value_prop string", (None, "second"), None),
        ("value_prop int, event_data string", (7, '{"value_prop":"third"}'), "7"),
        ("event_data string", ('{"value_prop":"text"}',), "text"),
        ("event_data map<string,string>", ({"value_prop": "map"},), "map"),
        ("event_data map<string,string>", ({"other": "x"},), None),
        ("event_data struct<value_prop:string>", ({"value_prop": "struct"},), "struct"),
        ("event_data struct<Value_Prop:string>", ({"Value_Prop": "x"},), None),
    ],
)
def test_resolves_offer_from_first_existing_column(spark, columns, values, offer):
    df = create_literal_df(
        spark, [(1, "2024-01-01", *values)], f"user_id int, day string, {columns}"
    )
    row = canonical_log(df, "prints").first()
    assert (row["user_id"], row[OFFER], row["timestamp"]) == ("1", offer, at("01-01"))


@pytest.mark.parametrize(
    ("log", "column"), [("prints", "user_id"), ("taps", OFFER), ("pays", AMOUNT)]
)
def test_missing_column_error_includes_log_name(logs, log, column):
    invalid_logs = logs._replace(**{log: getattr(logs, log).drop(column)})
    with pytest.raises(
        MissingColumnError, match=f"{log} needs a column called {column}"
    ):
        invalid_logs.canonical()


def test_features_from_config_count_all_rows_but_exclude_null_and_nan_from_mean(spark):
    pays = make_log(spark, [*PAYS, ("u1", "a", "01-16", math.nan)], ", amount double")
    keys_df = make_log(spark, [("u1", "a", None), ("u2", "a", None)]).select(*PAIR_KEY)
    features = features_from_config(
        {"n": {"agg_func": "count"}, "avg": {"agg_func": "mean", "column": AMOUNT}}
    )
    enriched = add_history(keys_df, pays, "2024-01-09", "2024-01-23", features)
    assert_same_rows(enriched, [("u1", "a", 4, 7.375), ("u2", "a", 0, 0.0)])


def test_empty_window_returns_zeros_and_logs_warning(logs, caplog):
    with caplog.at_level(logging.WARNING):
        enriched = add_history(
            logs.prints,
            logs.pays,
            "2030-01-01",
            "2031-01-01",
            Feature("paid", "sum", AMOUNT),
        )
    assert_same_rows(enriched.select("paid"), [(0.0,)] * len(PRINTS))
    assert "No rows in" in caplog.text


@pytest.mark.parametrize(
    ("aggregate", "column"), [("median", AMOUNT), ("sum", None), ("mean", None)]
)
def test_feature_rejects_unsupported_aggregate_or_missing_column(aggregate, column):
    with pytest.raises(ValueError, match="paid"):
        Feature("paid", aggregate, column)


@pytest.mark.parametrize(
    "features",
    [
        [],
        [Feature("n"), Feature("n")],
        [Feature("timestamp")],
        [Feature("s", "sum", "nothing")],
    ],
)
def test_features_require_unique_names_and_existing_columns(logs, features):
    with pytest.raises(ValueError):
        add_history(logs.prints, logs.pays, "2024-01-01", "2024-02-01", features)


def test_two_week_window_matches_dataset_features(logs):
    history = build_multi_window_history(logs, lengths=[14, 15])
    assert_same_rows(
        history.select(*history.columns[:7]), [row[:3] + row[4:] for row in DATASET]
    )
    assert history.agg(F.max("total_amount_15d")).first()[0] == 1014.75


def test_history_can_be_keyed_by_any_shared_column(logs):
    region = when(col("user_id").isin("u1", "u2", "u9"), "north")
    history = build_multi_key_history(
        logs.map(lambda df: df.withColumn("region", region)), {"area": ["region"]}
    )
    expected = [("north", 2, 2, 4, 21.75)] * 4 + [(None, 0, 0, 0, 0.0)]
    assert_same_rows(
        history.select(
            "region", "area_prints", "area_taps", "area_pays", "area_amount"
        ),
        expected,
    )


def test_rolling_history_excludes_current_day_and_has_no_float_drift(spark):
    prints = [("u", "a", day) for day in ("01-02", "01-03", "01-04", "01-05")]
    logs = make_logs(
        spark, prints, pays=[("u", "a", "01-01", 1e17), ("u", "a", "01-02", 0.1)]
    )
    amounts = (
        build_rolling_history(logs, days=2)
        .orderBy("timestamp")
        .select("total_amount_2d")
    )
    assert [amount for (amount,) in amounts.collect()] == [1e17, 1e17, 0.1, 0.0]
