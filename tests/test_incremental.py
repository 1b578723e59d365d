"""Tests that batching, reruns and interruptions do not change the output of incremental jobs."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, year

from offermill import Windows, build_dataset
from offermill.incremental.activity import DailyActivity
from offermill.incremental.deliveries import filter_by_landing_date
from offermill.incremental.expected_sql import DAILY_ACTIVITY
from offermill.incremental.refresh import IncrementalDataset
from offermill.incremental.snapshot import FeatureSnapshot
from offermill.sources.folder import load_feed
from tests.support import assert_matches_sql, assert_same_rows, interrupt, make_logs
from tests.unruly import LAST_DAY


@pytest.fixture
def logs(spark, unruly_dir):
    return load_feed(spark, unruly_dir)


def test_merge_is_idempotent_resumable_and_partition_scoped(
    spark, logs, unruly_dir, tmp_path
):
    def load_activity():
        return DailyActivity(spark, str(tmp_path))

    load_activity().merge(logs, date(2024, 3, 10))
    old_files = load_activity().table.read({"2024-02-05"}).inputFiles()
    interrupted = load_activity()
    interrupted.table.commit = interrupt
    with pytest.raises(InterruptedError):
        interrupted.merge(logs, LAST_DAY)
    for cutoff in (LAST_DAY, LAST_DAY, date(2024, 3, 10)):
        load_activity().merge(logs, cutoff)
    assert_matches_sql(load_activity().read(), unruly_dir, DAILY_ACTIVITY)
    assert (
        old_files
        and load_activity().table.read({"2024-02-05"}).inputFiles() == old_files
    )


def test_merge_handles_null_keys_duplicates_far_future_dates_and_empty_batches(
    spark, tmp_path
):
    pairs = [(None, None), (None, "a"), ("a", None), ("", "a")]
    pays = [(*pair, "01-01", amount) for pair in pairs for amount in (1.5, 1.5, None)]
    logs = make_logs(spark, [("u", "a", None)], [("far", "a", "01-01")], pays)
    far_future_ts = lit("+12024-01-01").cast("timestamp_ntz")
    logs = logs._replace(taps=logs.taps.withColumn("timestamp", far_future_ts))
    landed_on = explode(lit([date(2024, 1, 2), date(2024, 1, 4)]))
    activity = DailyActivity(spark, str(tmp_path))
    for day in range(1, 6):
        activity.merge(
            logs.map(lambda df: df.withColumn("landed_on", landed_on)),
            date(2024, 1, day),
        )
    assert_same_rows(
        activity.read().withColumn("event_day", year("event_day")),
        [
            *((2024, *pair, 0, 0, 6, 6.0, date(2024, 1, 4)) for pair in pairs),
            (12024, "far", "a", 0, 2, 0, 0.0, date(2024, 1, 4)),
        ],
    )


def test_each_incremental_refresh_matches_full_build(spark, logs, tmp_path):
    prev_cutoff = None
    for cutoff in (date(2024, 2, 20), date(2024, 3, 13), LAST_DAY):
        dataset = IncrementalDataset(spark, str(tmp_path))
        dataset.refresh(filter_by_landing_date(logs, prev_cutoff, cutoff), cutoff)
        assert_same_rows(
            dataset.read(), build_dataset(filter_by_landing_date(logs, None, cutoff))
        )
        prev_cutoff = cutoff
    assert min(dataset.activity.partitions) == "2024-02-26"


def test_interrupted_refresh_publishes_nothing_until_retried(spark, logs, tmp_path):
    interrupted = IncrementalDataset(spark, str(tmp_path))
    interrupted.dataset.commit = interrupt
    with pytest.raises(InterruptedError):
        interrupted.refresh(logs, LAST_DAY)
    resumed = IncrementalDataset(spark, str(tmp_path))
    assert resumed.read().isEmpty()
    for _ in range(2):
        resumed.refresh(logs, LAST_DAY)
    assert_same_rows(resumed.read(), build_dataset(logs))


def test_snapshot_advance_is_atomic_and_idempotent(spark, tmp_path):
    prints = [
        ("leaves", "a", "01-08"),
        ("stays", "a", "01-15"),
        ("grows", "a", "01-15"),
        ("enters", "a", "01-22"),
    ]
    logs = make_logs(
        spark, prints, pays=[("grows", "a", "01-22", 0.1), ("grows", "a", "01-22", 0.2)]
    )
    windows = Windows("2024-01-30")
    interrupted = FeatureSnapshot(spark, str(tmp_path))
    interrupted.initialize(logs, windows.earlier(1))
    interrupted.entries.commit = interrupt
    with pytest.raises(InterruptedError):
        interrupted.advance(logs, windows)

    snapshot = FeatureSnapshot(spark, str(tmp_path))
    assert {row["user_id"] for row in snapshot.read().collect()} == {
        "leaves",
        "stays",
        "grows",
    }
    changes = [
        ("leaves", "a", "delete", None, None, None, None),
        ("stays", "a", "keep", 1, 0, 0, 0.0),
        ("grows", "a", "update", 1, 0, 2, 0.3),
        ("enters", "a", "insert", 1, 0, 0, 0.0),
    ]
    for _ in range(2):
        assert_same_rows(snapshot.advance(logs, windows), changes, tolerance=0)
        assert_same_rows(snapshot.read(), [row[:2] + row[3:] for row in changes[1:]])
