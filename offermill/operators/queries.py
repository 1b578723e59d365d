"""Queries that run the labelling and history operators on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from offermill.columns import AMOUNT, EVENT_KEY, OFFER, USER
from offermill.operators.activity import (
    build_multi_key_history,
    build_multi_window_history,
    build_rolling_history,
)
from offermill.operators.history import Feature, add_history, build_history_features
from offermill.operators.labels import label_delayed_clicks
from offermill.sources.folder import load_feed, load_log, load_table
from offermill.windows import Windows


def configured_history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each flat print with its pair's payment count, sum and mean over a fixed period."""
    return add_history(
        load_log(spark, sf_dir, "flat_prints").select(*EVENT_KEY),
        load_log(spark, sf_dir, "flat_pays"),
        start="2024-03-01 00:00:00",
        stop="2024-03-29 12:00:00",
        features=[
            Feature("pay_count"),
            Feature("amount_sum", "sum", AMOUNT),
            Feature("amount_mean", "mean", AMOUNT),
        ],
    )


def history_on_custom_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest year's line items with history features by supplier and return flag.

    The features cover the two years before that year.
    """
    keys = ["l_suppkey", "l_returnflag"]
    features = [
        Feature("history_count"),
        Feature("price_sum", "sum", "l_extendedprice"),
        Feature("quantity_mean", "mean", "l_quantity"),
    ]
    enriched = build_history_features(
        load_table(spark, sf_dir, "lineitem"),
        features,
        Windows(recent_days=365, lookback_days=1095),
        keys=keys,
        time="l_shipdate",
    )
    feature_names = [feature.name for feature in features]
    return enriched.select(
        "l_orderkey", "l_linenumber", *keys, "l_shipdate", *feature_names
    )


def history_by_user_and_by_offer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recent prints with separate user-level and offer-level history features."""
    return build_multi_key_history(
        load_feed(spark, sf_dir), {"user": [USER], "offer": [OFFER]}
    )


def multi_window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recent prints with their pair's history over 7-, 14- and 21-day lookback windows."""
    return build_multi_window_history(load_feed(spark, sf_dir), lengths=(7, 14, 21))


def rolling_history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dated print with its label and rolling features over the preceding 21 days."""
    return build_rolling_history(load_feed(spark, sf_dir))


def label_clicks_with_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each flat print using the taps in the following 30 minutes."""
    prints = load_log(spark, sf_dir, "flat_prints").select(*EVENT_KEY)
    return label_delayed_clicks(prints, load_log(spark, sf_dir, "flat_taps"))
