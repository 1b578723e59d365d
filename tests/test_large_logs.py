"""Tests that full-log jobs minimize shuffles and bound the data held by each task."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, input_file_name, lit, spark_partition_id
from pyspark.sql.readwriter import DataFrameWriter

from offermill import Windows
from offermill.analytics.funnel import compute_exposure_curves, compute_weekly_funnel
from offermill.incremental.activity import DailyActivity
from offermill.operators import skew
from offermill.operators.activity import (
    aggregate_daily_activity,
    build_rolling_history,
    summarize_users,
)
from offermill.operators.labels import label_clicks
from offermill.plans.backfill import stage_backfill_logs
from offermill.plans.cleaning import (
    build_without_abnormal_users,
    build_without_resent_rows,
)
from offermill.quality.deliveries import count_delivery_duplicates
from offermill.quality.integrity import detect_abnormal_users, count_orphan_events
from tests.support import (
    assert_same_rows,
    at,
    make_logs,
    get_physical_plan,
    session_settings,
    with_row_counter,
)


@pytest.fixture
def logs(spark):
    """Logs for 30 users, each with a print on two days and a tap and payment on the first day."""
    first_day = [(f"u{user}", "ab"[user % 2], "01-01") for user in range(30)]
    second_day = [(user, offer, "01-09") for user, offer, _ in first_day]
    return make_logs(
        spark, first_day + second_day, first_day, [(*event, 2.0) for event in first_day]
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def landing(logs, landing_date):
    return logs.map(lambda df: df.withColumn("landed_on", lit(landing_date)))


def test_daily_activity_shuffles_once_and_scales_partitions_with_input(spark, logs):
    with session_settings(spark, {skew.HOT_KEY_ROWS: "20", skew.TASK_ROWS: "10"}):
        base_df = aggregate_daily_activity(logs.stacked())
        doubled_df = aggregate_daily_activity(logs.pooled_with(logs).stacked())
    assert count_shuffles(get_physical_plan(doubled_df)) == 1
    assert [df.rdd.getNumPartitions() for df in (base_df, doubled_df)] == [12, 24]


def test_hot_user_events_are_pre_aggregated(spark, as_if_large):
    pays = make_logs(
        spark, pays=[("hot", "a", None, 0.5)] * 400 + [("u", "a", None, 1.0)] * 2
    ).pays
    keys = ["user_id"]
    result_df = skew.HotKeys.find(pays, keys).gathered(
        pays, keys, keys, sums=["amount"]
    )
    expected = [("hot", 200.0, 400), ("u", 1.0, 1), ("u", 1.0, 1)]
    assert_same_rows(result_df.select("user_id", "amount", skew.COPIES), expected)


@pytest.mark.parametrize(("most_bytes", "shuffled_logs"), [(1 << 20, 0), (1, 3)])
def test_abnormal_user_removal_shuffles_each_log_at_most_once(
    spark, logs, tmp_path, monkeypatch, written_plans, most_bytes, shuffled_logs
):
    monkeypatch.setattr(skew, "_DEFAULT_BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", most_bytes)
    bot_logs = make_logs(spark, [("r1", "a", "01-09"), ("r2", "a", "01-09")] * 50)
    result = build_without_abnormal_users(logs.pooled_with(bot_logs), str(tmp_path))
    assert result.input_rows == {"prints": 60, "taps": 30, "pays": 30}
    user_join_pattern = re.compile(r"SortMergeJoin \[user_id#\d+\],")
    joined_paths = [
        path for path, plan in written_plans.items() if user_join_pattern.search(plan)
    ]
    assert len(joined_paths) == shuffled_logs and all(
        "/marked-" in path for path in joined_paths
    )


def test_label_clicks_distributes_hot_keys_without_sorting_log(spark, as_if_large):
    logs = make_logs(spark, [("hot", "a", "01-01")] * 640, [("hot", "a", "01-01")])
    labelled_df = label_clicks(logs.prints.repartition(32), logs.taps)
    assert "Sort [CASE" not in get_physical_plan(labelled_df)
    partition_totals = (
        labelled_df.groupBy(spark_partition_id()).agg(F.sum("clicked")).collect()
    )
    clicks = [count for _, count in partition_totals]
    assert sum(clicks) == 640 and max(clicks) <= 320


def test_weekly_funnel_shuffles_events_once_then_only_aggregates(logs):
    funnel = compute_weekly_funnel(logs)
    assert count_shuffles(get_physical_plan(funnel)) == 2
    expected = [("all", None, None, 60, 30, 30, 60.0, 30, 0.5, 30, 30)]
    assert_same_rows(funnel.where("level = 'all'"), expected)


def test_merge_shuffles_existing_partitions_once(spark, logs, tmp_path, written_plans):
    activity = DailyActivity(spark, str(tmp_path))
    for landing_date in (date(2024, 1, 10), date(2024, 1, 11)):
        batch = logs._make(df.withColumn("landed_on", lit(landing_date)) for df in logs)
        activity.merge(batch, landing_date)
    *_, merge_plan = written_plans.values()
    assert count_shuffles(merge_plan) == 2
    actual_df = activity.read().select("print_count", "last_landed_on")
    assert_same_rows(actual_df, [(2, date(2024, 1, 11))] * 60)


def test_merge_avoids_redundant_scans_of_batch_and_existing_partitions(
    spark, logs, tmp_path
):
    print_reads, stored_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    instrumented_logs = logs._replace(prints=with_row_counter(logs.prints, print_reads))
    activity = DailyActivity(spark, str(tmp_path))
    original_read = activity.table.read
    activity.table.read = lambda days: with_row_counter(
        original_read(days), stored_reads
    )
    for day, batch_scans, stored_scans in [(10, 2, 0), (11, 3, 2)]:
        print_reads.value = stored_reads.value = 0
        activity.merge(
            landing(instrumented_logs, date(2024, 1, day)), date(2024, 1, day)
        )
        assert (print_reads.value, stored_reads.value) == (
            60 * batch_scans,
            60 * stored_scans,
        )


def test_merge_splits_large_partition_and_writes_small_one_as_single_file(
    spark, tmp_path, as_if_large
):
    large_day = [(f"u{user}", "a", "01-09") for user in range(1000)]
    small_day = [(f"u{user}", "a", "01-01") for user in range(20)]
    activity = DailyActivity(spark, str(tmp_path))
    with session_settings(spark, {skew.TASK_ROWS: "130"}):
        for landing_date, prints in {
            date(2024, 1, 10): small_day,
            date(2024, 1, 11): small_day + large_day,
        }.items():
            activity.merge(
                landing(make_logs(spark, prints), landing_date), landing_date
            )
    rows_per_file = (
        activity.read().groupBy("event_day", input_file_name()).count().collect()
    )
    assert [count for day, _, count in rows_per_file if day.day == 1] == [20]
    large_day_counts = [count for day, _, count in rows_per_file if day.day == 9]
    assert (
        len(large_day_counts) == 8
        and sum(large_day_counts) == 1000
        and max(large_day_counts) < 170
    )


def test_rolling_history_bounds_partition_size(spark, logs):
    with session_settings(spark, {skew.HOT_KEY_ROWS: "20", skew.TASK_ROWS: "10"}):
        history = build_rolling_history(logs)
    exchange_pattern = (
        r"Exchange hashpartitioning\(user_id#\d+, value_prop_id#\d+, (\d+)\)"
    )
    assert set(re.findall(exchange_pattern, get_physical_plan(history))) == {"12"}
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(history)
    assert_same_rows(
        history.select("clicked", "total_amount_21d"), [(1, 0.0), (0, 2.0)] * 30
    )


def test_exposure_numbering_needs_no_extra_shuffle(logs):
    curves = compute_exposure_curves(logs.prints, logs.taps)
    assert count_shuffles(get_physical_plan(curves)) == 2
    expected = [(1, False, 15, 15, 1.0), (2, True, 15, 0, 0.0)] * 2
    assert_same_rows(curves.drop("value_prop_id"), expected)


def test_staged_partitions_are_sorted_by_offer_and_user(logs):
    files = stage_backfill_logs(logs, [Windows("2024-01-09")]).prints.inputFiles()
    assert len(files) == 2
    for file in files:
        rows = pq.ParquetFile(file.removeprefix("file://")).read().to_pylist()
        sort_keys = [(row["value_prop_id"], row["user_id"]) for row in rows]
        assert len(sort_keys) == 30 and sort_keys == sorted(sort_keys)


def test_orphan_count_shuffles_user_offer_pairs_once(logs):
    orphans = count_orphan_events(logs)
    assert len(re.findall(r"Exchange .*value_prop_id", get_physical_plan(orphans))) == 1
    assert_same_rows(orphans.select("checked_rows", "orphan_rows"), [(30, 0)] * 3)


def test_delivery_duplicates_are_counted_and_flagged_in_one_shuffle(logs):
    landing_dates = [date(2024, 1, 10), date(2024, 1, 10), date(2024, 1, 11)]
    duplicates_df = count_delivery_duplicates(
        logs.prints.withColumn("landed_on", explode(lit(landing_dates)))
    )
    assert count_shuffles(get_physical_plan(duplicates_df)) == 1
    assert_same_rows(
        duplicates_df.select("_copies", "_is_new"), [(2, True), (1, False)] * 60
    )


@pytest.mark.parametrize(
    ("end", "expected"),
    [
        (None, [(None, None, at("01-30 10:00:00.000001"), 1, 0, 0, 0, 0.0)] * 30),
        ("2024-01-10", [("u", "a", at("01-10"), 0, 0, 0, 2, 5.0)]),
    ],
)
def test_redelivery_is_idempotent_for_null_keys_and_duplicate_rows(
    spark, tmp_path, as_if_large, end, expected
):
    null_key_event = (None, None, "01-30 10:00:00.000001")
    prints = [null_key_event] * 30 + [("u", "a", "01-10"), ("u", "a", None)]
    logs = make_logs(
        spark,
        prints,
        [null_key_event, ("u", "a", "03-01")],
        [("u", "a", "01-01", 2.5)] * 2,
    )
    landing_dates = explode(lit([date(2024, 3, 1), date(2024, 3, 2)]))
    resent_logs = logs.map(lambda df: df.withColumn("landed_on", landing_dates))
    result = build_without_resent_rows(resent_logs, str(tmp_path), Windows(end))
    assert result.input_rows == {"prints": 32, "taps": 2, "pays": 2}
    assert_same_rows(result.dataset, expected)


def test_user_aggregation_shuffles_once(spark, logs, written_plans):
    combined_logs = logs.pooled_with(make_logs(spark, [("robot", "a", "01-09")] * 140))
    flagged_df = detect_abnormal_users(combined_logs.prints, combined_logs.taps)
    assert [
        count_shuffles(plan)
        for path, plan in written_plans.items()
        if "/users-" in path
    ] == [1]
    assert_same_rows(flagged_df, [("robot", 140, 0, 0.7, True, True, False)])


def test_rolling_history_scales_input_splits_with_log_size(spark, logs, tmp_path):
    settings = {
        skew.HOT_KEY_ROWS: "20",
        skew.TASK_ROWS: "5",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    for scale_factor in (1, 4):
        path = str(tmp_path / str(scale_factor))
        replicated_df = (
            logs.prints.crossJoin(spark.range(scale_factor)).drop("id").coalesce(1)
        )
        replicated_df.write.option("maxRecordsPerFile", 5).parquet(path)
        with session_settings(spark, settings):
            stored_logs = make_logs(spark)._replace(prints=spark.read.parquet(path))
            assert build_rolling_history(stored_logs).count() == 60 * scale_factor
            rows_per_split = (
                stored_logs.prints.groupBy(spark_partition_id()).count().collect()
            )
        assert max(count for _, count in rows_per_split) <= 15


def test_daily_activity_of_bot_with_many_offers_stays_distributed(
    spark, logs, as_if_large, written_plans
):
    bot_events = [("robot", f"offer{offer}", "01-09") for offer in range(340)]
    combined_logs = logs.pooled_with(make_logs(spark, bot_events, bot_events[:200]))
    flagged_df = detect_abnormal_users(combined_logs.prints, combined_logs.taps)
    assert_same_rows(flagged_df, [("robot", 340, 200, 0.85, True, False, True)])
    (plan,) = (plan for path, plan in written_plans.items() if "/users-" in path)
    assert re.search(
        r"hashpartitioning\(event_day#\d+, user_id#\d+, value_prop_id#", plan
    )

    partition_counts = summarize_users(
        combined_logs.stacked(),
        lambda daily_df: daily_df.groupBy("user_id", spark_partition_id()).count(),
    )
    bot_row_counts = [
        count for user, _, count in partition_counts.collect() if user == "robot"
    ]
    assert sum(bot_row_counts) == 340 and max(bot_row_counts) <= 170
