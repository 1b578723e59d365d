"""Forecast each active user's spend in the recent window."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, when

from offermill.columns import AMOUNT, USER
from offermill.functions.values import round_to_cents, clip, null_to_zero, signed_log
from offermill.logs import EventLogs
from offermill.models.vectors import dense_vector
from offermill.operators.activity import MEASURES, measures
from offermill.storage.scratch import materialize
from offermill.windows import Windows


def forecast_spend(
    logs: EventLogs, windows: Windows = Windows(), penalty: float = 0.001
) -> DataFrame:
    """Return ``actual_amount`` and ``predicted_amount`` for each user active in the history window.

    A ridge regression, trained on the preceding windows, predicts log spend from a user's four
    log-scaled history measures. The log scale keeps outlier payments from dominating, so the
    forecast is a typical amount rather than a mean.
    """
    windows = windows.anchored(logs.prints)
    examples = materialize(_build_user_examples(logs, windows.preceding()), "spenders")
    forecast = expm1(_fit_log_spend(examples, penalty)).alias("predicted_amount")
    return _build_user_examples(logs, windows).select(USER, "actual_amount", forecast)


def _build_user_examples(logs: EventLogs, windows: Windows) -> DataFrame:
    history = logs.history(windows)
    events = history._replace(pays=logs.pays.where(windows.either())).stacked()
    recent_spend = null_to_zero(F.sum(when(windows.recent(), col(AMOUNT))))
    return (
        events.where(col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            *measures(only=windows.history()),
            round_to_cents(recent_spend).alias("actual_amount")
        )
        .where(col("print_count") + col("tap_count") + col("pay_count") > 0)
    )


def _fit_log_spend(examples: DataFrame, penalty: float) -> Column:
    """Fit log spend and return a prediction expression clipped to [0, max training target]."""
    features = [signed_log(col(name)) for name in MEASURES]
    target = greatest(signed_log(col("actual_amount")), lit(0.0))
    max_target = examples.agg(F.max(target)).first()[0]
    if not max_target:
        return lit(0.0)
    training = examples.select(
        target.alias("label"), dense_vector(features).alias("features")
    )
    model = LinearRegression(regParam=penalty, solver="normal").fit(training)
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients.toArray(), features)
    )
    return clip(sum(terms, lit(model.intercept)), 0.0, max_target)
