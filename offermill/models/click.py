"""An interpretable click model: logistic regression on log-scaled features, saved as JSON."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, log1p, when

from offermill.columns import EVENT_KEY, FEATURES, LABEL
from offermill.frames import create_literal_df
from offermill.functions.values import clip, named, null_to_zero, signed_log
from offermill.logs import EventLogs
from offermill.models.vectors import dense_vector
from offermill.operators import ordered
from offermill.plans.backfill import stage_backfill_logs
from offermill.plans.dataset import build_dataset
from offermill.session import run_concurrently
from offermill.storage.files import HadoopPath
from offermill.storage.scratch import materialize
from offermill.storage.sinks import write_table
from offermill.windows import Windows

# Clip log odds to this magnitude so that a probability never rounds to 0 or 1.
_MAX_LOG_ODDS = 30.0
_BACKTEST_SCHEMA = (
    "fold int, test_end date, train_rows bigint, test_rows bigint, test_clicks bigint, "
    "baseline_log_loss double, model_log_loss double, auc double"
)


@dataclass(frozen=True)
class ClickModel:
    """Logistic model whose log odds are ``intercept`` plus a weighted sum of `signed_log` features.

    If either class is missing from the training data, all coefficients are None and scores are 0.5.
    """

    intercept: float | None
    weights: Mapping[str, float | None]
    training_rows: int = 0
    training_clicks: int = 0

    @classmethod
    def fit(
        cls,
        dataset: DataFrame,
        features: Sequence[str] = FEATURES,
        penalty: float = 0.0005,
    ) -> ClickModel:
        """Minimize the mean log loss on ``dataset`` plus ``penalty`` times the squared weights.

        Duplicate rows are first aggregated into one weighted row. Most rows share their features
        with many others, so each optimizer iteration scans a much smaller table.
        """
        examples = materialize(
            dataset.groupBy(LABEL, *map(named, features)).agg(
                count("*").alias("_copies")
            ),
            "examples",
        )
        row_weight = col("_copies")
        totals = examples.agg(
            null_to_zero(F.sum(row_weight)),
            null_to_zero(F.sum(row_weight * col(LABEL))),
        )
        rows, clicks = totals.first()
        if clicks in (0, rows):
            return cls(None, dict.fromkeys(features), rows, clicks)
        feature_vector = dense_vector(signed_log(named(name)) for name in features)
        model = LogisticRegression(
            labelCol=LABEL,
            weightCol="_copies",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-8,
        ).fit(examples.select(LABEL, row_weight, feature_vector.alias("features")))
        weights = dict(
            zip(features, map(float, model.coefficients.toArray()), strict=True)
        )
        return cls(model.intercept, weights, rows, clicks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickModel:
        """Load a model written by `save`."""
        return cls(**json.loads(HadoopPath(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, overwriting any existing one."""
        HadoopPath(spark, path).write_text(json.dumps(asdict(self), indent=2) + "\n")

    def probability(self) -> Column:
        """Compute the click probability from the feature columns, strictly within (0, 1)."""
        if self.intercept is None:
            return lit(0.5)
        terms = (
            weight * signed_log(named(name)) for name, weight in self.weights.items()
        )
        log_odds = clip(sum(terms, lit(self.intercept)), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        return 1 / (1 + exp(-log_odds))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per coefficient, with the training row and click counts."""
        coefficients = {"intercept": self.intercept, **self.weights}
        rows = (
            (*entry, self.training_rows, self.training_clicks)
            for entry in coefficients.items()
        )
        schema = (
            "term string, weight double, training_rows bigint, training_clicks bigint"
        )
        return create_literal_df(spark, rows, schema)


def log_loss(probability: Column) -> Column:
    """Return an aggregate for the mean log loss (base e) of ``probability`` on labelled rows."""
    return avg(-log(when(col(LABEL) == 1, probability).otherwise(1 - probability)))


def evaluate(model: ClickModel, dataset: DataFrame) -> Row:
    """Return a dataset's ``rows`` and ``clicks``, and the model's ``log_loss`` and exact ``auc``."""
    scores = ordered.compute_distributions(
        dataset,
        {"score": model.probability()},
        {"clicks": col(LABEL) == 1, "others": col(LABEL) == 0},
    )
    score = col(ordered.VALUE)
    log_likelihood = col("clicks") * log(score) + col("others") * log1p(-score)
    return scores.agg(
        null_to_zero(F.sum("rows")).alias("rows"),
        null_to_zero(F.sum("clicks")).alias("clicks"),
        (-F.sum(log_likelihood) / F.sum("rows")).alias("log_loss"),
        ordered.auc("clicks", "others").alias("auc"),
    ).first()


def run_training(
    logs: EventLogs, model_path: str, windows: Windows = Windows()
) -> ClickModel:
    """Fit a model on the dataset for ``windows`` and save it to the file ``model_path``."""
    model = ClickModel.fit(build_dataset(logs, windows))
    model.save(logs.spark, model_path)
    return model


def run_scoring(
    logs: EventLogs, model_path: str, output: str, windows: Windows = Windows()
) -> DataFrame:
    """Write and return the recent prints with their label and a saved model's ``score``."""
    score = ClickModel.load(logs.spark, model_path).probability().alias("score")
    return write_table(
        build_dataset(logs, windows).select(*EVENT_KEY, LABEL, score), output
    )


def backtest(
    logs: EventLogs, folds: int = 3, windows: Windows = Windows()
) -> DataFrame:
    """Backtest the model on successive recent windows, training each fold on the preceding window.

    The baseline always predicts the smoothed training click rate. One fold's training set is the
    next one's test set, so each dataset is built once.
    """
    periods = [windows.anchored(logs.prints)]
    if periods[0].end is None:
        return create_literal_df(logs.spark, [], _BACKTEST_SCHEMA)
    for _ in range(folds):
        periods.append(periods[-1].preceding())
    staged = stage_backfill_logs(logs, periods)

    def build_examples(period: Windows) -> DataFrame:
        return materialize(
            build_dataset(staged, period).select(LABEL, *FEATURES), "fold"
        )

    datasets = run_concurrently(
        logs.spark, [partial(build_examples, period) for period in periods]
    )

    def run_fold(fold: int) -> tuple:
        model = ClickModel.fit(datasets[fold + 1])
        rows, clicks, loss, auc = evaluate(model, datasets[fold])
        click_rate = (model.training_clicks + 1) / (model.training_rows + 2)
        log_likelihood = clicks * math.log(click_rate) + (rows - clicks) * math.log1p(
            -click_rate
        )
        baseline = -log_likelihood / rows if rows else None
        return (
            fold,
            periods[fold].end.date(),
            model.training_rows,
            rows,
            clicks,
            baseline,
            loss,
            auc,
        )

    results = run_concurrently(
        logs.spark, [partial(run_fold, fold) for fold in range(folds)]
    )
    return create_literal_df(logs.spark, results, _BACKTEST_SCHEMA)
