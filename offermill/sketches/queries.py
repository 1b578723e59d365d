"""Sketch-based approximate queries that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offermill.columns import LOG
from offermill.frames import union_with_source
from offermill.plans.dataset import build_dataset
from offermill.sketches.distinct import (
    estimate_audience_overlap,
    log_cardinalities,
    estimate_offer_reach,
)
from offermill.sketches.frequent import find_heavy_hitters
from offermill.sketches.quantiles import estimate_feature_quantiles
from offermill.sources.folder import load_feed, load_log


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of the current dataset's features."""
    return estimate_feature_quantiles(build_dataset(load_feed(spark, sf_dir)))


def approx_log_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct users, offers, pairs and events in each raw log."""
    return union_with_source(
        load_feed(spark, sf_dir).map(log_cardinalities).by_name(), LOG
    )


def approx_offer_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the users reached by each offer per day, recent window and history window."""
    return estimate_offer_reach(load_log(spark, sf_dir, "prints"))


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the users, offers and pairs that account for at least 0.2% of the prints."""
    return find_heavy_hitters(load_log(spark, sf_dir, "prints"))


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of offers."""
    return estimate_audience_overlap(load_log(spark, sf_dir, "prints"))
