"""Incremental jobs that process the deliveries in a data folder and write to scratch storage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from offermill.incremental.activity import DailyActivity
from offermill.incremental.deliveries import list_delivery_dates
from offermill.incremental.refresh import IncrementalDataset
from offermill.incremental.snapshot import FeatureSnapshot
from offermill.sources.folder import load_feed
from offermill.storage.scratch import scratch_path
from offermill.windows import Windows


def merge_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the activity table, merge the last two deliveries and return the result."""
    logs = load_feed(spark, sf_dir)
    activity = DailyActivity(spark, scratch_path(spark, "activity"))
    for end_date in list_delivery_dates(logs)[-3:]:
        activity.merge(logs, end_date)
    return activity.read()


def refresh_dataset_incrementally(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the dataset, refresh it for each of the last two days and return the result."""
    logs = load_feed(spark, sf_dir)
    dataset = IncrementalDataset(spark, scratch_path(spark, "refreshed"))
    if dates := list_delivery_dates(logs):
        for days_back in (2, 1, 0):
            dataset.refresh(logs, dates[-1] - timedelta(days=days_back))
    return dataset.read()


def upsert_feature_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Advance the prior day's feature snapshot to the latest print day and return the changes."""
    logs = load_feed(spark, sf_dir)
    windows = Windows().anchored(logs.prints)
    snapshot = FeatureSnapshot(spark, scratch_path(spark, "snapshot"))
    snapshot.initialize(logs, windows.earlier(1))
    return snapshot.advance(logs, windows)
