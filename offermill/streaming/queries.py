"""Queries that run each streaming job on a folder's available data, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from offermill.columns import LANDING_DATE
from offermill.logs import canonical_log, stack_logs
from offermill.sources.folder import (
    FLAT_PREFIX,
    feed_paths,
    line_paths,
    load_feed,
    table_path,
)
from offermill.storage.scratch import scratch_path
from offermill.streaming.features import LiveHistory, PrintEnricher
from offermill.streaming.ingest import DistinctEvents, LogFileIngest
from offermill.streaming.labels import LiveClickLabels
from offermill.streaming.landing import stream_lines, stream_logs, stream_table
from offermill.streaming.metrics import DailyOfferMetrics, QualityMonitor
from offermill.streaming.scoring import PrintScorer


def stream_ingest_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the text feed file by file and return its canonical events."""
    job = LogFileIngest(spark, scratch_path(spark, "ingest"), file_id_type="bigint")
    return job.catch_up(stream_lines(spark, line_paths(sf_dir)))


def stream_distinct_taps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the taps in the flat feed."""
    job = DistinctEvents(spark, scratch_path(spark, "distinct"))
    return job.catch_up(_stream_log(spark, sf_dir, "flat_taps"))


def stream_click_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each timestamped print in the flat feed, from separate print and tap streams."""
    streams = {
        name: _stream_log(spark, sf_dir, FLAT_PREFIX + name)
        for name in ("prints", "taps")
    }
    return LiveClickLabels(spark, scratch_path(spark, "labels")).catch_up(
        stack_logs(streams)
    )


def stream_daily_offer_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily metrics per offer from the raw rows that landed within three days."""
    job = DailyOfferMetrics(spark, scratch_path(spark, "metrics"))
    return job.catch_up(stream_logs(spark, feed_paths(sf_dir)).stacked(LANDING_DATE))


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invalid row counts and alerts per log and landing date for the raw feed."""
    job = QualityMonitor(spark, scratch_path(spark, "monitor"))
    return job.catch_up(stream_logs(spark, feed_paths(sf_dir)).stacked(LANDING_DATE))


def stream_history_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each flat-feed pair's measures over the three weeks up to its latest event."""
    job = LiveHistory(spark, scratch_path(spark, "history"))
    return job.catch_up(stream_logs(spark, feed_paths(sf_dir, FLAT_PREFIX)).stacked())


def stream_enrich_prints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each print in the flat feed with stored features from the two preceding weeks."""
    job = PrintEnricher(spark, scratch_path(spark, "enriched"))
    job.store_features(load_feed(spark, sf_dir, FLAT_PREFIX))
    return job.catch_up(_stream_log(spark, sf_dir, "flat_prints"))


def stream_score_prints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score recent flat-feed prints on arrival with a saved model trained on the previous week."""
    job = PrintScorer(spark, scratch_path(spark, "scored"))
    job.train(load_feed(spark, sf_dir, FLAT_PREFIX))
    return job.catch_up(_stream_log(spark, sf_dir, "flat_prints"))


def _stream_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return canonical_log(stream_table(spark, table_path(data_dir, name)), name)
