"""Check reports and cleaned dataset builds on small feeds against hand-computed results."""

import json
import logging
import math
from datetime import date

import pytest

from offermill import MissingColumnError, read_dataset
from offermill.analytics import queries as analytics
from offermill.columns import FEATURES
from offermill.plans import queries as plans
from offermill.plans.cleaning import (
    build_without_abnormal_users,
    build_without_resent_rows,
)
from offermill.quality import queries as quality
from offermill.sources.folder import load_stored_feed
from tests.support import assert_same_rows, at, make_logs
from tests.unruly import write_empty_data_dir, write_table


def day(day_of_month):
    """Return the given day of January 2024, passing None through. January 1 is a Monday."""
    return day_of_month and date(2024, 1, day_of_month)


def event(user, offer, event_day, landed=None):
    return (
        day(event_day),
        json.dumps({"value_prop": offer}),
        user,
        day(landed or event_day),
    )


def pay(user, offer, pay_day, total=1.0, landed=None):
    return day(pay_day), total, user, offer, day(landed or pay_day)


@pytest.fixture
def feed(tmp_path):
    """Return a factory that writes the given tables to a data directory, leaving the rest empty."""

    def write_feed(**tables):
        data_dir = write_empty_data_dir(tmp_path)
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", name, rows)
        return data_dir

    return write_feed


def test_funnel_starts_weeks_on_monday_and_separates_null_offers_from_subtotals(
    spark, feed
):
    data_dir = feed(
        prints=[event("u", "a", 7)] * 2
        + [event("v", None, 8), event("u", "a", None, 8)],
        taps=[event("u", "a", 7)],
        pays=[pay("u", "a", 8, 2.5), pay(None, "a", 8, math.nan)],
    )
    assert_same_rows(
        analytics.offer_funnel_rollup(spark, data_dir),
        [
            ("offer_week", "a", day(1), 2, 1, 0, 0.0, 2, 1.0, 1, 0),
            ("offer_week", "a", day(8), 0, 0, 2, 2.5, 0, None, 0, 1),
            ("offer_week", None, day(8), 1, 0, 0, 0.0, 0, 0.0, 1, 0),
            ("offer", "a", None, 2, 1, 2, 2.5, 2, 1.0, 1, 1),
            ("offer", None, None, 1, 0, 0, 0.0, 0, 0.0, 1, 0),
            ("week", None, day(1), 2, 1, 0, 0.0, 2, 1.0, 1, 0),
            ("week", None, day(8), 1, 0, 2, 2.5, 0, 0.0, 1, 1),
            ("all", None, None, 3, 1, 2, 2.5, 2, 2 / 3, 2, 1),
        ],
    )


def test_exposures_count_distinct_days_and_prior_clicks_exclude_current_day(
    spark, feed
):
    prints = [event("u", "a", event_day) for event_day in (1, 1, 3, 9)]
    prints += [event("v", "a", 2), event(None, "a", 2)]
    data_dir = feed(
        prints=prints, taps=[event("u", "a", 2), event("u", "a", 3), event("v", "a", 2)]
    )
    assert_same_rows(
        analytics.click_rate_by_exposure(spark, data_dir),
        [
            ("a", 1, False, 2, 1, 0.5),
            ("a", 2, False, 1, 1, 1.0),
            ("a", 3, True, 1, 0, 0.0),
        ],
    )


def test_attribution_prefers_tap_at_seven_day_boundary_over_newer_print(spark, feed):
    pay_times = [at("01-08"), at("01-08 00:00:00.000001"), at("01-20")]
    data_dir = feed(
        flat_taps=[("u", "a", at("01-01"), None)],
        flat_prints=[("u", "a", at("01-08"), None)],
        flat_pays=[("u", "a", pay_time, 1.0) for pay_time in pay_times],
    )
    assert_same_rows(
        analytics.attribute_pays_to_taps(spark, data_dir).drop(
            "user_id", "value_prop_id", "amount"
        ),
        [
            (pay_times[0], "tap", at("01-01"), 7 * 86_400 * 10**6),
            (pay_times[1], "print", at("01-08"), 1),
            (pay_times[2], "none", None, None),
        ],
    )


def test_ranking_breaks_ties_and_is_evaluated_against_recent_taps(spark, feed):
    prints = [event("u", offer, 9) for offer in ("a", "a", "c", "B")]
    data_dir = feed(
        prints=[*prints, event("u", "A", 8), event("u", "A", 23), event("u", "x", 30)],
        taps=[
            event("u", "t", 22),
            event("u", "t", 23),
            event("u", "x", 30),
            event("v", "t", 30),
        ],
        pays=[pay("u", "p", 9)],
    )
    assert_same_rows(
        analytics.rank_offers_per_user(spark, data_dir),
        [("u", 1, "p", 0, 0, 1), ("u", 2, "t", 0, 1, 0), ("u", 3, "B", 1, 0, 0)],
    )
    rank_2_discount = 1 / math.log2(3)
    single_hit_metrics = (
        2,
        0.5,
        0.25,
        0.25,
        rank_2_discount / (1 + rank_2_discount) / 2,
    )
    assert_same_rows(
        analytics.evaluate_history_ranking(spark, data_dir),
        [
            (1, 2, 0.0, 0.0, 0.0, 0.0),
            (2, *single_hit_metrics),
            (3, *single_hit_metrics),
        ],
    )


def test_click_signal_counts_auc_ties_as_half_and_has_null_correlation_for_constants(
    spark, feed
):
    recent_events = [event(user, "a", 30) for user in "uvw"]
    data_dir = feed(
        prints=[*recent_events, event("u", "a", 10), event("v", "a", 10)],
        taps=recent_events[:1],
    )
    constant_feature_rows = [(name, 0.0, 0.0, None, 0.5) for name in FEATURES[1:]]
    assert_same_rows(
        analytics.feature_click_signal(spark, data_dir),
        [("print_count_3w", 1.0, 0.5, 0.5, 0.75), *constant_feature_rows],
    )


def test_affinity_counts_distinct_users_and_omits_pairs_without_overlap(spark, feed):
    user_offer_pairs = ["ua", "ua", "uB", "va", "wc", (None, "B"), ("x", None)]
    data_dir = feed(
        taps=[event(user, offer, None, 1) for user, offer in user_offer_pairs]
    )
    assert_same_rows(
        analytics.offer_cotap_affinity(spark, data_dir), [("B", "a", 1, 2, 1, 0.5, 1.5)]
    )


def test_integrity_check_matches_pays_to_prints_within_three_weeks_inclusive(
    spark, feed
):
    data_dir = feed(
        prints=[event("u", "a", 1)],
        taps=[event("u", "a", 2)] * 2,
        pays=[pay("u", "a", 22), pay("u", "a", 23), pay("v", "a", 23)],
    )
    assert_same_rows(
        quality.check_cross_log_integrity(spark, data_dir),
        [
            ("tap_without_print", day(2), 2, 2, 1.0, 1),
            ("pay_without_print", day(22), 1, 0, 0.0, 0),
            ("pay_without_print", day(23), 2, 2, 1.0, 2),
            ("pay_without_tap", day(22), 1, 0, 0.0, 0),
            ("pay_without_tap", day(23), 2, 1, 0.5, 1),
        ],
    )


def test_users_just_past_thresholds_are_flagged_and_removed(spark, feed, tmp_path):
    counts_by_user = {
        "one": (100, 1),
        "none": (100, 0),
        "half": (100, 50),
        "most": (100, 51),
    }
    counts_by_user |= {"few": (99, 0), "busy": (101, 10), None: (500, 0)}
    prints = [
        event(user, "a", 1 if i < click_count else 2)
        for user, (print_count, click_count) in counts_by_user.items()
        for i in range(print_count)
    ]
    taps = [event(user, "a", 1) for user in counts_by_user]
    data_dir = feed(prints=prints, taps=taps, pays=[pay("most", "b", 1)])
    assert_same_rows(
        quality.flag_abnormal_users(spark, data_dir),
        [
            ("none", 100, 0, 100 / 600, False, True, False),
            ("most", 100, 51, 100 / 600, False, False, True),
            ("busy", 101, 10, 101 / 600, True, False, False),
        ],
    )
    output_dir = tmp_path / "out"
    build_without_abnormal_users(load_stored_feed(spark, data_dir), str(output_dir))
    user_counts_df = (
        read_dataset(spark, str(output_dir / "dataset")).groupBy("user_id").count()
    )
    assert_same_rows(
        user_counts_df, [("one", 100), ("half", 100), ("few", 99), (None, 500)]
    )
    removed_users_df = spark.read.parquet(str(output_dir / "removed_users")).where(
        "mostly_clicks"
    )
    assert_same_rows(removed_users_df, [("most", 100, 1, 1, 1.0, False, False, True)])
    assert json.loads((output_dir / "effect.json").read_text())["dataset_info"] == {
        "with_abnormal_users": {"rows": 1100, "click_rate_percent": 100 * 112 / 1100},
        "without_abnormal_users": {"rows": 799, "click_rate_percent": 100 * 51 / 799},
    }


def test_daily_volumes_at_50_and_150_percent_of_baseline_are_not_anomalies(spark, feed):
    volumes = [4] * 7 + [2, 6, 1, 7, 0, 4]
    prints = [
        event("u", "a", event_day)
        for event_day, count in enumerate(volumes, 1)
        for _ in range(count)
    ]
    daily_df = quality.daily_volume_anomalies(spark, feed(prints=prints)).where(
        "log_name = 'prints'"
    )
    statuses = [row["status"] for row in sorted(daily_df.collect())]
    assert statuses == ["unknown"] * 7 + ["ok", "ok", "low", "high", "missing", "ok"]


def test_counts_and_drops_resent_rows_but_keeps_duplicates_within_delivery(
    spark, feed, tmp_path, caplog
):
    original = pay("u", "a", 10, None, landed=17)
    resent = pay("u", "a", 10, math.nan, landed=18)
    pays = [
        original,
        original,
        resent,
        pay("U", "a", 10, None, 18),
        pay("u", "a", None, landed=19),
    ]
    data_dir = feed(prints=[event("u", "a", 30)], pays=pays)
    assert_same_rows(
        quality.delivery_audit(spark, data_dir)
        .where("log_name = 'pays'")
        .drop("log_name"),
        [
            (day(17), 2, 1, 1, 0, 2, 0, 7),
            (day(18), 2, 1, 0, 1, 2, 2, 8),
            (day(19), 1, 1, 0, 0, 0, 0, None),
        ],
    )
    with caplog.at_level(logging.INFO, "offermill"):
        dataset_df = plans.drop_resent_rows(spark, data_dir)
    assert_same_rows(dataset_df, [("u", "a", at("01-30"), 0, 0, 0, 2, 0.0)])
    assert "Dropped 1 of 5 pays" in caplog.text
    with pytest.raises(MissingColumnError, match="landed_on"):
        build_without_resent_rows(make_logs(spark), str(tmp_path / "out"))


def test_dataset_diff_reflects_only_rows_arriving_after_release(spark, feed):
    on_time_prints = [event("u", "a", 16), event("v", "a", 16)]
    data_dir = feed(
        prints=[*on_time_prints, event("w", "a", 9, 17), event("x", "a", 30)],
        taps=[event("u", "a", 16, 17), event("v", "a", 16, 16)],
        pays=[pay("u", "a", 8, 2.5, landed=20), pay("v", "a", 9, landed=20)],
    )
    assert_same_rows(
        plans.diff_dataset_after_late_rows(spark, data_dir),
        [
            ("u", "a", at("01-16"), "changed", 0, 1, 0, 0, 1, 2.5),
            ("w", "a", at("01-09"), "added", 1, 0, 0, 0, 0, 0.0),
        ],
    )
