"""Offer report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offermill.analytics.affinity import compute_offer_affinity
from offermill.analytics.funnel import (
    attribute_payments,
    compute_exposure_curves,
    compute_weekly_funnel,
)
from offermill.analytics.ranking import evaluate_ranking, rank_by_history
from offermill.analytics.signal import compute_feature_signal
from offermill.plans.dataset import build_dataset
from offermill.sources.folder import FLAT_PREFIX, load_feed, load_log
from offermill.windows import Windows


def offer_funnel_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the raw feed's funnel per offer and week, with subtotals."""
    return compute_weekly_funnel(load_feed(spark, sf_dir))


def click_rate_by_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each offer's click rate across repeated exposures."""
    return compute_exposure_curves(
        load_log(spark, sf_dir, "prints"), load_log(spark, sf_dir, "taps")
    )


def attribute_pays_to_taps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each payment in the flat feed to a tap or print in the preceding seven days."""
    return attribute_payments(load_feed(spark, sf_dir, FLAT_PREFIX))


def rank_offers_per_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top three offers, ranked by historical activity."""
    return rank_by_history(load_feed(spark, sf_dir))


def evaluate_history_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the history-based ranking against taps in the recent window."""
    logs = load_feed(spark, sf_dir)
    windows = Windows().anchored(logs.prints)
    return evaluate_ranking(rank_by_history(logs, windows), logs.recent(windows).taps)


def feature_click_signal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well each feature of the current dataset separates clicks from non-clicks."""
    return compute_feature_signal(build_dataset(load_feed(spark, sf_dir)))


def offer_cotap_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the affinity between offers tapped by the same users."""
    return compute_offer_affinity(load_log(spark, sf_dir, "taps"))
