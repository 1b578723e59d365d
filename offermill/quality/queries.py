"""Data quality checks, profiles and comparisons that run on a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offermill.columns import DATASET_COLUMNS, LOG
from offermill.frames import create_literal_df, union_with_source
from offermill.logs import EventLogs
from offermill.plans.dataset import build_dataset, label_recent_prints
from offermill.quality import profiling
from offermill.quality.comparison import (
    compare_layouts,
    compare_values,
    compute_distribution_drift,
)
from offermill.quality.deliveries import audit_deliveries, detect_volume_anomalies
from offermill.quality.integrity import detect_abnormal_users, count_orphan_events
from offermill.quality.quarantine import quarantine_events
from offermill.quality.report import write_summary_report
from offermill.quality.validation import (
    FINDING_SCHEMA,
    check_schema,
    compute_validation_findings,
    log_violations,
)
from offermill.session import run_per_key
from offermill.sources.folder import (
    FLAT_PREFIX,
    load_feed,
    load_log,
    load_table,
    load_stored_feed,
)
from offermill.storage.scratch import scratch_path
from offermill.windows import LOOKBACK_DAYS, Windows

LOG_TABLES = ("prints", "taps", "pays", "flat_prints", "flat_taps", "flat_pays")

_EXPECTED_KEY = {
    "user_id": "string",
    "value_prop_id": "string",
    "timestamp": "timestamp",
}
_EXPECTED_EVENT = {**_EXPECTED_KEY, "event_data": "struct"}
_EXPECTED_PAY = {**_EXPECTED_KEY, "amount": "double"}


def check_log_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each log's stored schema against the canonical schema."""
    findings = {
        name: check_schema(
            load_table(spark, sf_dir, name),
            _EXPECTED_PAY if name.endswith("pays") else _EXPECTED_EVENT,
            name,
        )
        for name in LOG_TABLES
    }
    return union_with_source(findings, "table_name")


def dataset_validation_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current dataset's violation counts per rule, logging violations as warnings."""
    findings = compute_validation_findings(
        build_dataset(load_feed(spark, sf_dir))
    ).collect()
    return create_literal_df(spark, log_violations(findings), FINDING_SCHEMA)


def quarantine_invalid_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return raw events with a missing key, invalid date or invalid amount."""
    return quarantine_events(
        load_stored_feed(spark, sf_dir), scratch_path(spark, "validated")
    )


def check_cross_log_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orphan events per day: taps without a print, and pays without a print or tap."""
    return count_orphan_events(load_feed(spark, sf_dir))


def flag_abnormal_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag shared accounts and bots in the raw feed."""
    return detect_abnormal_users(
        load_log(spark, sf_dir, "prints"), load_log(spark, sf_dir, "taps")
    )


def daily_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each raw log's daily volume with the preceding week to detect anomalies."""
    return detect_volume_anomalies(load_feed(spark, sf_dir))


def delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, duplicate, resent and late-arriving rows in each delivery of the raw feed."""
    return audit_deliveries(load_stored_feed(spark, sf_dir))


def log_quality_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each log's size and its duplicate and incomplete row counts."""
    return _profile_tables(spark, sf_dir, profiling.quality_metrics)


def missing_value_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile missing values per column for each log."""
    return _profile_tables(spark, sf_dir, profiling.missing_values)


def column_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the uncompressed size per column for each log."""
    return _profile_tables(spark, sf_dir, profiling.logical_sizes)


def numeric_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for the payment logs' numeric columns."""
    return _profile_tables(spark, sf_dir, profiling.describe, ("pays", "flat_pays"))


def feature_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, stddev, min, max and median of the current dataset's features."""
    return profiling.describe_features(build_dataset(load_feed(spark, sf_dir)))


def dataset_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary metrics for the current dataset."""
    return profiling.overview(
        label_recent_prints(load_feed(spark, sf_dir)), len(DATASET_COLUMNS)
    )


def dataset_column_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each column of the current dataset according to its data type."""
    return profiling.summarize_columns(build_dataset(load_feed(spark, sf_dir))).drop(
        "total_rows"
    )


def dataset_summary_report(
    spark: SparkSession, sf_dir: str, generated_at: str = "2024-04-08 00:00:00"
) -> DataFrame:
    """Write the current dataset's summary report and return one row per line."""
    path = f"{scratch_path(spark, 'report')}/summary.txt"
    return write_summary_report(
        build_dataset(load_feed(spark, sf_dir)), path, generated_at
    )


def compare_table_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the columns and sizes of the raw and flat logs."""
    return _compare_per_log(
        compare_layouts,
        load_stored_feed(spark, sf_dir),
        load_stored_feed(spark, sf_dir, FLAT_PREFIX),
    )


def compare_feed_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the values of the raw and flat feeds, both normalized to the canonical schema."""
    raw_logs = load_feed(spark, sf_dir)
    flat_logs = load_feed(spark, sf_dir, FLAT_PREFIX)
    return _compare_per_log(
        compare_values, raw_logs.without_extras(), flat_logs.without_extras()
    )


def feature_drift_between_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure label and feature drift against the dataset from three weeks earlier."""
    logs = load_feed(spark, sf_dir)
    windows = Windows().anchored(logs.prints)
    baseline_df, current_df = (
        build_dataset(logs, run_windows)
        for run_windows in (windows.earlier(LOOKBACK_DAYS), windows)
    )
    return compute_distribution_drift(baseline_df, current_df)


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame], DataFrame],
    table_names: tuple[str, ...] = LOG_TABLES,
) -> DataFrame:
    profiles = run_per_key(
        spark, table_names, lambda name: profile_fn(load_table(spark, data_dir, name))
    )
    return union_with_source(profiles, "table_name")


def _compare_per_log(
    compare_fn: Callable[[DataFrame, DataFrame], DataFrame],
    left: EventLogs,
    right: EventLogs,
) -> DataFrame:
    return union_with_source(
        dict(zip(EventLogs._fields, map(compare_fn, left, right))), LOG
    )
