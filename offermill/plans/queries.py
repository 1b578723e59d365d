"""Entry points that run the dataset jobs on a data directory and write to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, to_date

from offermill.columns import EVENT_KEY, LANDING_DATE, PAYLOAD
from offermill.functions.json_text import json_integer
from offermill.functions.times import Instant
from offermill.functions.values import round_to_cents
from offermill.plans.backfill import backfill, read_runs, get_weekly_end_times
from offermill.plans.build import (
    publish_release,
    run_build,
    run_build_from_lines,
    run_labelling,
)
from offermill.plans.cleaning import (
    build_without_abnormal_users,
    build_without_resent_rows,
)
from offermill.plans.dataset import build_dataset, compute_window_coverage
from offermill.plans.reconcile import compute_late_row_changes
from offermill.sources.event_table import EventMapping, split_event_table
from offermill.sources.folder import (
    FLAT_PREFIX,
    feed_paths,
    line_paths,
    load_feed,
    load_log,
    load_table,
)
from offermill.sources.lines import read_log_lines
from offermill.sources.readers import read_logs
from offermill.storage.scratch import scratch_path
from offermill.windows import Windows


def build_feature_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the main job: build, validate and write the training dataset from the raw feed."""
    logs = read_logs(spark, feed_paths(sf_dir))
    return run_build(logs, scratch_path(spark, "dataset")).dataset


def backfill_dataset_for_date(
    spark: SparkSession, sf_dir: str, end: Instant = "2024-03-17 00:00:00"
) -> DataFrame:
    """Build the raw feed's dataset as of ``end``, ignoring later events."""
    logs = read_logs(spark, feed_paths(sf_dir))
    return run_build(logs, scratch_path(spark, "dataset"), Windows(end)).dataset


def build_dataset_from_flat_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the flat feed's dataset, matching taps to prints at microsecond precision."""
    logs = read_logs(spark, feed_paths(sf_dir, FLAT_PREFIX), layout="flat")
    return run_build(logs, scratch_path(spark, "dataset")).dataset


def build_dataset_typed_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the raw feed's dataset as one CSV file, using map payloads; null keys never match."""
    logs = read_logs(spark, feed_paths(sf_dir), layout="typed")
    export_path = f"{scratch_path(spark, 'export')}/dataset.csv"
    return run_build(logs, export_path, single_file=True, nulls_match=False).dataset


def build_dataset_mixed_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one dataset from the union of the raw and flat feeds."""
    combined_logs = load_feed(spark, sf_dir).pooled_with(
        load_feed(spark, sf_dir, FLAT_PREFIX)
    )
    return run_build(combined_logs, scratch_path(spark, "dataset")).dataset


def build_dataset_from_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the text feed's dataset, excluding malformed lines."""
    lines = read_log_lines(spark, line_paths(sf_dir))
    return run_build_from_lines(lines, scratch_path(spark, "build")).dataset


def build_dataset_from_event_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a daily-grain dataset from the mixed ``events`` table, using ``k % 7`` as the offer."""
    offer_index = json_integer(col("props"), "k") % 7
    mapping = EventMapping(
        kind=col("event_type"),
        user=col("user_id"),
        offer=concat(lit("vp_"), offer_index.cast("string")),
        time=to_date("ts"),
        amount=round_to_cents("value"),
    )
    return build_dataset(
        split_event_table(load_table(spark, sf_dir, "events"), mapping)
    )


def drop_resent_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the raw feed's dataset after deduplicating rows across deliveries."""
    logs = read_logs(spark, feed_paths(sf_dir))
    return build_without_resent_rows(logs, scratch_path(spark, "dataset")).dataset


def build_dataset_without_abnormal_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the raw feed's dataset, excluding shared accounts and bots."""
    logs = read_logs(spark, feed_paths(sf_dir))
    return build_without_abnormal_users(logs, scratch_path(spark, "cleaned")).dataset


def publish_dataset_with_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the flat feed's dataset with its report and metadata; return the metadata."""
    logs = read_logs(spark, feed_paths(sf_dir, FLAT_PREFIX), layout="flat")
    return publish_release(logs, scratch_path(spark, "release"))


def window_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the window bounds a build would use now and each raw log's row counts within them."""
    return compute_window_coverage(load_feed(spark, sf_dir))


def label_all_prints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add click labels to raw prints of all dates, keeping the payload and landing date."""
    prints = load_log(spark, sf_dir, "prints").select(*EVENT_KEY, PAYLOAD, LANDING_DATE)
    return run_labelling(
        prints, load_log(spark, sf_dir, "taps"), scratch_path(spark, "labelled")
    )


def backfill_weekly_datasets(
    spark: SparkSession, sf_dir: str, weeks: int = 5
) -> DataFrame:
    """Backfill the raw feed's weekly datasets, going back from the latest print date."""
    logs = load_feed(spark, sf_dir)
    output = scratch_path(spark, "runs")
    backfill(logs, output, get_weekly_end_times(Windows().anchored(logs.prints), weeks))
    return read_runs(spark, output)


def diff_dataset_after_late_rows(
    spark: SparkSession, sf_dir: str, age_days: int = 14
) -> DataFrame:
    """Return the changes late-arriving rows make to the dataset released ``age_days`` days ago."""
    logs = load_feed(spark, sf_dir)
    return compute_late_row_changes(
        logs, Windows().anchored(logs.prints).earlier(age_days)
    )
