"""Incremental dataset refresh from daily deliveries, without rescanning historical logs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from offermill.columns import (
    DATASET_SCHEMA,
    DAY,
    EVENT_KEY,
    FEATURES,
    LABEL,
    OFFER,
    PAIR_KEY,
    TIME,
    USER,
)
from offermill.frames import window_by_keys
from offermill.functions.times import time_literal, week_start, weeks_before
from offermill.functions.values import null_to_zero
from offermill.incremental.activity import ACTIVITY_SCHEMA
from offermill.incremental.deliveries import filter_by_landing_date
from offermill.logs import EventLogs
from offermill.operators.activity import MEASURES, aggregate_daily_activity
from offermill.operators.skew import repeat_rows
from offermill.storage.tables import VersionedTable
from offermill.windows import Windows


class IncrementalDataset:
    """A dataset maintained incrementally from daily logs, equivalent to a full rebuild.

    The daily activity it may still depend on is stored alongside it. Each run appends its
    delivery, including late-arriving rows, and drops weeks outside the lookback window.
    """

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows = Windows()
    ) -> None:
        self._lengths = replace(windows, end=None)
        self.activity = VersionedTable(
            spark, f"{path}/activity", ACTIVITY_SCHEMA, week_start(DAY)
        )
        self.dataset = VersionedTable(spark, f"{path}/dataset", DATASET_SCHEMA)

    def refresh(self, logs: EventLogs, end_date: date) -> None:
        """Ingest the canonical rows that landed since the last run, up to ``end_date``.

        The activity is committed first. If a run then stops before publishing the dataset,
        a retry performs only the publish step.
        """
        watermark = end_date.isoformat()
        if self.dataset.has_applied(watermark):
            return
        new_logs = filter_by_landing_date(logs, self.activity.position, end_date)
        windows = self._windows_with(new_logs)
        self._absorb(new_logs, watermark, windows)
        dataset = build_dataset_from_activity(self.activity.read(), windows)
        self.dataset.replace(dataset, self.activity.position)

    def read(self) -> DataFrame:
        """Read the dataset as of the last completed run."""
        return self.dataset.read()

    def _windows_with(self, new_logs: EventLogs) -> Windows:
        print_activity = self.activity.read().where(col("print_count") > 0)
        stored_times = print_activity.select(col(DAY).cast("timestamp_ntz").alias(TIME))
        return self._lengths.anchored(
            stored_times.unionByName(new_logs.prints.select(TIME))
        )

    def _absorb(self, new_logs: EventLogs, watermark: str, windows: Windows) -> None:
        # The window end never decreases, so data before this cutoff is safe to drop.
        cutoff = windows.history_start
        is_retained = col(TIME).isNotNull()
        expired = set()
        if cutoff is not None:
            is_retained = col(TIME) >= time_literal(cutoff)
            expired = weeks_before(self.activity.partitions, cutoff)
        self.activity.commit(
            aggregate_daily_activity(new_logs.where(is_retained).stacked()),
            watermark,
            drop=expired,
        )


def build_dataset_from_activity(activity: DataFrame, windows: Windows) -> DataFrame:
    """Build the dataset from daily activity, which may have one row per pair, day and delivery.

    The label and features share one shuffle by pair key; the date range bounds the rows per key.
    """
    in_range = activity.withColumn(TIME, col(DAY).cast("timestamp_ntz")).where(
        windows.either()
    )
    pair_window = window_by_keys(*PAIR_KEY).orderBy(DAY)
    same_day_window = pair_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_history = windows.history() & col(USER).isNotNull() & col(OFFER).isNotNull()
    features = (
        null_to_zero(F.sum(when(is_history, col(measure))).over(pair_window)).alias(
            feature
        )
        for measure, feature in zip(MEASURES, FEATURES, strict=True)
    )
    clicked = (F.sum("tap_count").over(same_day_window) > 0).cast("int").alias(LABEL)
    labeled = in_range.select(*EVENT_KEY, clicked, *features, "print_count").where(
        windows.recent()
    )
    return repeat_rows(labeled, "print_count", EVENT_KEY)
