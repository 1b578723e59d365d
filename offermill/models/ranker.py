"""Learning to rank the offers shown to a user each day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, to_date, when

from offermill.analytics.ranking import RANK
from offermill.columns import DAY, LABEL, OFFER, PAIR_KEY, TIME, USER
from offermill.frames import window_by_keys, rank_within_group
from offermill.functions.values import null_to_zero
from offermill.logs import EventLogs
from offermill.models.click import ClickModel
from offermill.operators.activity import aggregate_daily_activity
from offermill.operators.skew import LookupTable
from offermill.storage.scratch import materialize
from offermill.windows import Windows

RANKING_FEATURES = (
    "offer_clicks_per_mille",
    "pair_lift_percent",
    "pair_shown",
    "pair_paid",
)

# Smoothing pseudo-counts: prior exposures shrink an offer's click rate toward the global rate,
# and prior clicks shrink a user-offer pair's lift toward 1.
_PRIOR_EXPOSURES = 20
_PRIOR_CLICKS = 1


def rank_shown_offers(
    logs: EventLogs, windows: Windows = Windows(lookback_days=42)
) -> DataFrame:
    """Rank the offers shown to each user on each recent day by descending click probability.

    The model is trained on the preceding window. Its features are the offer's click rate, the
    user's lift over that rate, and how often they saw and paid for the offer. Recent-window events
    never leak into the model; cold-start users and offers fall back to the priors.
    """
    windows = windows.anchored(logs.prints)
    train_windows = windows.preceding()
    events = logs.where(windows.either() | train_windows.either()).stacked()
    activity = aggregate_daily_activity(events).dropna(subset=PAIR_KEY)
    daily_flags = materialize(
        activity.select(
            *PAIR_KEY,
            col(DAY).cast("timestamp_ntz").alias(TIME),
            (col("print_count") > 0).cast("int").alias("shown"),
            (col("tap_count") > 0).cast("int").alias(LABEL),
            (col("pay_count") > 0).cast("int").alias("paid"),
        ),
        "pair-days",
    )
    model = ClickModel.fit(
        _build_exposure_features(daily_flags, train_windows), RANKING_FEATURES
    )
    scored = _build_exposure_features(daily_flags, windows).select(
        USER, to_date(TIME).alias(DAY), OFFER, LABEL, model.probability().alias("score")
    )
    return rank_within_group(scored, [USER, DAY], [desc("score"), asc(OFFER)], RANK)


def _build_exposure_features(daily_flags: DataFrame, windows: Windows) -> DataFrame:
    """Return recent daily user-offer exposures with features from the history window."""
    offer_stats = LookupTable.of(
        daily_flags.where(windows.history())
        .groupBy(OFFER)
        .agg(F.sum("shown").alias("offer_shown"), F.sum(LABEL).alias("offer_clicked"))
    )
    totals = offer_stats.rows.agg(
        null_to_zero(F.sum("offer_shown")), null_to_zero(F.sum("offer_clicked"))
    )
    total_shown, total_clicked = totals.first()
    offer_clicks = null_to_zero("offer_clicked") + _PRIOR_EXPOSURES * (
        total_clicked + 1
    ) / (total_shown + 2)
    offer_ctr = offer_clicks / (null_to_zero("offer_shown") + _PRIOR_EXPOSURES)

    pair_window = window_by_keys(*PAIR_KEY)
    pair_totals = {
        f"pair_{name}": null_to_zero(
            F.sum(when(windows.history(), col(name))).over(pair_window)
        )
        for name in ("shown", LABEL, "paid")
    }
    expected_clicks = col("pair_shown") * offer_ctr
    lift = (col("pair_clicked") + _PRIOR_CLICKS) / (expected_clicks + _PRIOR_CLICKS)
    return (
        offer_stats.attach_to(daily_flags.where(windows.either()), [OFFER])
        .withColumns(pair_totals)
        .where(windows.recent() & (col("shown") == 1))
        .withColumns(
            {
                "offer_clicks_per_mille": 1000 * offer_ctr,
                "pair_lift_percent": 100 * lift,
            }
        )
    )
