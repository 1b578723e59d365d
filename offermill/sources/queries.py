"""Ingestion jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offermill.columns import DAY, LOG
from offermill.frames import union_with_source
from offermill.sources.folder import line_paths, load_stored_feed
from offermill.sources.ingest import ingest_lines, store_events
from offermill.sources.lines import read_lines, read_log_lines
from offermill.sources.parsing import parse_logs, build_load_report
from offermill.storage.scratch import scratch_path


def ingest_json_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid print and tap lines as canonical rows, quarantining malformed lines."""
    paths = line_paths(sf_dir)
    lines = {
        "prints": read_lines(spark, paths.prints),
        "taps": read_lines(spark, paths.taps),
    }
    return union_with_source(
        ingest_lines(lines, scratch_path(spark, "loaded")), LOG
    ).drop(DAY)


def ingest_pay_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid payment lines as canonical rows, quarantining malformed lines."""
    lines = read_lines(spark, line_paths(sf_dir).pays)
    return ingest_lines({"pays": lines}, scratch_path(spark, "loaded"))["pays"].drop(
        DAY
    )


def source_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the parsing outcomes for each log file."""
    return build_load_report(parse_logs(read_log_lines(spark, line_paths(sf_dir))))


def normalize_event_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw feed as one canonical table, partitioned by log and day, and return it."""
    return store_events(load_stored_feed(spark, sf_dir), scratch_path(spark, "events"))


def source_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count of each raw log, failing if a required column is missing."""
    return load_stored_feed(spark, sf_dir).canonical().row_counts()
