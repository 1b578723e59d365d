"""Streaming click model jobs: scoring incoming prints and retraining as labels arrive."""

import json
import logging
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, to_date

from offermill.columns import (
    EVENT_KEY,
    EVENT_SCHEMA,
    FEATURE_SCHEMA,
    PAIR_KEY,
    STACKED_SCHEMA,
    TIME,
)
from offermill.frames import create_literal_df
from offermill.functions.times import week_start, weeks_before
from offermill.logs import EventLogs
from offermill.models.click import ClickModel, log_loss, run_training
from offermill.operators.activity import aggregate_pair_history
from offermill.operators.history import attach_features
from offermill.operators.skew import prefilter_by_batch_keys
from offermill.plans.dataset import build_dataset
from offermill.session import run_concurrently
from offermill.storage.files import HadoopPath
from offermill.storage.sinks import write_table
from offermill.storage.tables import AppendTable, VersionedTable
from offermill.streaming.job import StreamJob
from offermill.windows import Windows

log = logging.getLogger(__name__)

# A day needs at least this fraction of a typical day's print count to anchor the windows.
_MIN_DAY_FRACTION = 0.1
_DECISION_SCHEMA = (
    "batch_id bigint, window_end timestamp_ntz, training_rows bigint, holdout_rows bigint, "
    "champion_log_loss double, challenger_log_loss double, published boolean, model_version int"
)


class PrintScorer(StreamJob):
    """Appends each incoming print with its features and click probability.

    `train` saves the model, features and windows, which are loaded whenever the stream starts, so
    a resumed stream scores consistently until `train` is called again. Prints are scored from the
    start of the recent window, with no upper bound; earlier prints contribute to the features.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._windows_file = HadoopPath(spark, f"{folder}/windows.json")
        self._model_path = f"{folder}/model.json"
        self._features_path = f"{folder}/features"
        self._model: ClickModel | None = None
        self._features: DataFrame | None = None
        schema = f"{EVENT_SCHEMA}, {FEATURE_SCHEMA}, score double"
        self.scores = AppendTable(spark, f"{folder}/scores", schema)

    @property
    def is_trained(self) -> bool:
        """Whether `train` has completed for this folder."""
        return self._windows_file.exists()

    def train(self, logs: EventLogs, windows: Windows = Windows()) -> None:
        """Train on the preceding windows; save the model and history features for ``windows``."""
        windows = windows.anchored(logs.prints)
        run_concurrently(
            self.spark,
            [
                lambda: run_training(logs, self._model_path, windows.preceding()),
                lambda: write_table(
                    aggregate_pair_history(logs, windows), self._features_path
                ),
            ],
        )
        self._windows_file.write_text(json.dumps(asdict(windows), default=str))

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.is_trained:
            raise RuntimeError("train the scorer before starting the stream")
        windows = Windows(**json.loads(self._windows_file.read_text()))
        self._model = ClickModel.load(self.spark, self._model_path)
        self._features = self.spark.read.parquet(self._features_path)
        should_score = ~windows.past() if windows.end else col(TIME).isNotNull()
        return stream.where(should_score).select(*EVENT_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        enriched = attach_features(
            batch, prefilter_by_batch_keys(self._features, batch, PAIR_KEY)
        )
        self.scores.append(
            enriched.withColumn("score", self._model.probability()), batch_id
        )

    def read(self) -> DataFrame:
        return self.scores.read()


class ClickModelUpdater(StreamJob):
    """Retrains the click model on a stream of stacked logs and publishes it if log loss improves.

    After each batch the training and holdout datasets are rebuilt from the stored events, so late
    taps correct their labels. A challenger is trained on the preceding windows, then compared with
    the champion on the recent window, which neither has seen. Version 0 is the untrained model.

    The windows end on the latest day with enough volume. Prints dated later are stored but ignored
    until the windows reach them. Wall-clock time is never used, so replays are deterministic.
    """

    def __init__(
        self, spark: SparkSession, folder: str, windows: Windows = Windows()
    ) -> None:
        super().__init__(spark, folder)
        self._lengths = windows
        self.events = VersionedTable(
            spark, f"{folder}/events", STACKED_SCHEMA, week_start(TIME)
        )
        self.decisions = VersionedTable(spark, f"{folder}/decisions", _DECISION_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col(TIME).isNotNull())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.decisions.has_applied(batch_id):
            return
        self.events.commit(batch, batch_id, drop=self._expired_weeks())
        logs = EventLogs.unstack(self.events.read())
        windows = self._windows_of(logs.prints)
        challenger = ClickModel.fit(build_dataset(logs, windows.preceding()))
        version, champion = self.model_in_use()
        losses = (log_loss(model.probability()) for model in (champion, challenger))
        holdout_metrics = (
            build_dataset(logs, windows).agg(F.count("*"), *losses).first()
        )
        holdout_rows, champion_loss, challenger_loss = holdout_metrics
        should_publish = (
            challenger.intercept is not None
            and holdout_rows > 0
            and challenger_loss < champion_loss
        )
        if should_publish:
            version += 1
            challenger.save(self.spark, self._model_path(version))
            log.info(
                "Publishing model %d: log loss %.5f, was %.5f",
                version,
                challenger_loss,
                champion_loss,
            )
        decision = (
            batch_id,
            windows.end,
            challenger.training_rows,
            *holdout_metrics,
            should_publish,
            version,
        )
        # The saved model becomes active only once this commit succeeds.
        self.decisions.commit(
            create_literal_df(self.spark, [decision], _DECISION_SCHEMA), batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per batch with the evaluation metrics and resulting active version."""
        return self.decisions.read()

    def model_in_use(self) -> tuple[int, ClickModel]:
        """Return the latest published version and its model."""
        version = self.decisions.read().agg(F.max("model_version")).first()[0]
        if not version:
            return 0, ClickModel(intercept=None, weights={})
        return version, ClickModel.load(self.spark, self._model_path(version))

    def _model_path(self, version: int) -> str:
        return f"{self.folder}/models/{version}.json"

    def _windows_of(self, prints: DataFrame) -> Windows:
        """Return windows ending on the latest day with enough print volume.

        The median daily count is weighted by volume, so many sparse days do not lower the threshold.
        """
        daily_stats = (
            prints.groupBy(to_date(TIME)).agg(F.count("*"), F.max(TIME)).collect()
        )
        if not daily_stats:
            return replace(self._lengths, end=None)
        counts = [count for _, count, _ in daily_stats]
        weighted_median = np.quantile(
            counts, 0.5, weights=counts, method="inverted_cdf"
        )
        end = max(
            max_time
            for _, count, max_time in daily_stats
            if count >= _MIN_DAY_FRACTION * weighted_median
        )
        return replace(self._lengths, end=end)

    def _expired_weeks(self) -> set[str]:
        """Return the weekly partitions older than every window used for the last decision."""
        (end,) = self.decisions.read().agg(max_by("window_end", "batch_id")).first()
        if end is None:
            return set()
        retention_cutoff = replace(self._lengths, end=end).preceding().history_start
        return weeks_before(self.events.partitions, retention_cutoff)
