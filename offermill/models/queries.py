"""Queries that fit the models on a data folder's raw feed, writing artifacts to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from offermill.models.audience import compute_lookalike_scores
from offermill.models.click import backtest, run_scoring, run_training
from offermill.models.factors import click_factors
from offermill.models.ranker import rank_shown_offers
from offermill.models.recommend import recommend
from offermill.models.segments import segment_by_taps
from offermill.models.spend import forecast_spend
from offermill.models.strengths import offer_strengths
from offermill.sources.folder import load_feed, load_log
from offermill.storage.scratch import scratch_path
from offermill.windows import Windows


def train_click_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a click model on the current dataset, save it and return its coefficients."""
    return run_training(load_feed(spark, sf_dir), scratch_path(spark, "model")).terms(
        spark
    )


def score_recent_prints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each recent print's click probability with a model trained on the previous week."""
    logs = load_feed(spark, sf_dir)
    model_path = scratch_path(spark, "model")
    windows = Windows().anchored(logs.prints)
    run_training(logs, model_path, windows.preceding())
    return run_scoring(logs, model_path, scratch_path(spark, "scores"), windows)


def backtest_click_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the click model on the last three periods against a constant baseline."""
    return backtest(load_feed(spark, sf_dir))


def learn_offer_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the offers shown to each user on each recent day by predicted click probability."""
    return rank_shown_offers(load_feed(spark, sf_dir))


def recommend_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five untried offers to every user who has tapped or paid."""
    return recommend(load_feed(spark, sf_dir))


def predict_recent_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each active user's recent-window spend and the amount predicted from their history."""
    return forecast_spend(load_feed(spark, sf_dir))


def segment_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster users with taps into six segments by offer preference."""
    return segment_by_taps(load_log(spark, sf_dir, "taps"))


def fit_click_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the click rate factor for each offer, screen position and user."""
    return click_factors(
        load_log(spark, sf_dir, "prints"), load_log(spark, sf_dir, "taps")
    )


def fit_offer_strengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each offer's strength from pairwise comparisons."""
    return offer_strengths(
        load_log(spark, sf_dir, "prints"), load_log(spark, sf_dir, "taps")
    )


def expand_offer_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every user with taps by similarity to the buyers of the most purchased offer."""
    return compute_lookalike_scores(
        load_log(spark, sf_dir, "taps"), load_log(spark, sf_dir, "pays")
    )
