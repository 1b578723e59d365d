"""Base class and shared lifecycle for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from offermill.columns import PAIR_KEY
from offermill.frames import cached
from offermill.storage.scratch import scratch_scope


def pair_bucket(num_buckets: int) -> Column:
    """Hash a row's user and offer into one of ``num_buckets`` buckets."""
    return pmod(xxhash64(*PAIR_KEY), lit(num_buckets))


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, so `process` must
    be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one cached micro-batch to the stored tables.

        After a stateful operator this must read the whole batch, or the state is not committed.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        With a ``trigger_interval`` such as ``"5 minutes"``, it runs until stopped. Otherwise it
        processes all available data and terminates.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process_cached)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _process_cached(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark), cached(batch):
            self.process(batch, batch_id)
